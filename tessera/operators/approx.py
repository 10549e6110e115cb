"""Approximate summaries: distinct counts, quantiles, heavy hitters, medians.

These use Spark's mergeable sketches (HyperLogLog++ and Greenwald-Khanna
quantile summaries), so each task summarises its rows and only the small
sketches are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.degrees import in_degree


def distinct_vertices(edges: DataFrame, src: str = "node", dst: str = "link", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL ids among both endpoints."""
    ends = edges.select(F.explode(F.array(src, dst)).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("vertices"))


def in_degree_quantiles(
    edges: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 1.0), accuracy: int = 10_000
) -> DataFrame:
    """One row per probability: an in-degree at about that rank (rank error at
    most 1/accuracy of the number of vertices)."""
    deg = in_degree(edges)
    row = deg.agg(F.percentile_approx("total", list(qs), accuracy).alias("v")).first()
    values = row["v"] or [None] * len(qs)
    return edges.sparkSession.createDataFrame(
        [(float(q), None if v is None else int(v)) for q, v in zip(qs, values)], "q double, in_degree bigint"
    )


def heavy_targets(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets receiving at least ``share`` of all counted edges, with their
    in-degree.  The per-target counts are exact (one combined aggregation), which
    also satisfies any error bound a sketch would give."""
    counted = edges.where(F.col("node").isNotNull() & F.col("link").isNotNull())
    m = counted.count()
    return in_degree(counted).where(F.col("total") >= F.lit(m * share)).select("id", "total")


def key_median(df: DataFrame, key: str = "key", value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Approximate median of the non-NULL, non-NaN values per key."""
    v = F.col(value)
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    return clean.groupBy(key).agg(F.percentile_approx(value, 0.5, accuracy).alias("median"))

"""Degree counts over a directed edge list (``node`` -> ``link`` by default).

Rows with a NULL endpoint are not edges.  Repeated rows and self-loops count.
Each count is one aggregation with map-side combining, so a vertex that
receives a tenth of all edges still costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.ordering import with_position
from tessera.sources.sinks import materialize


def counted_edges(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    return edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())


def in_degree(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    """(id, total): incoming edges per target vertex, vertices without any absent."""
    return (
        edges.where(F.col(dst).isNotNull())
        .groupBy(F.col(dst).alias("id"))
        .agg(F.count(src).alias("total"))
        .where(F.col("total") > 0)
    )


def out_degree(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    """(id, total): outgoing edges per source vertex."""
    return counted_edges(edges, src, dst).groupBy(F.col(src).alias("id")).agg(F.count(F.lit(1)).alias("total"))


def ranked(degrees: DataFrame) -> DataFrame:
    """Highest total first, ties by ascending id."""
    return degrees.orderBy(F.col("total").desc(), F.col("id").asc())


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """(in_degree, vertices): how many vertices have each degree."""
    return degrees.groupBy(F.col("total").alias("in_degree")).agg(F.count(F.lit(1)).alias("vertices"))


def top_k(degrees: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` rows of the ranking with their 1-based rank.  Spark
    keeps only the best ``k`` per task (TakeOrderedAndProject), so only
    ``k`` rows per task travel."""
    best = degrees.orderBy(F.col("total").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("id").asc())
    return best.select(F.row_number().over(w).cast("bigint").alias("rank"), "id", "total")


def ranked_with_position(degrees: DataFrame) -> DataFrame:
    """Every vertex of the ranking with its 1-based rank, computed without
    gathering the ranking into one task."""
    return with_position(degrees, [F.col("total").desc(), F.col("id").asc()], "rank")


def vertex_degrees(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    """(id, out_edges, in_edges) for every endpoint of a counted edge."""
    e = counted_edges(edges, src, dst)
    ends = e.select(
        F.explode(
            F.array(
                F.struct(F.col(src).alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col(dst).alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.o").cast("bigint").alias("out_edges"), F.sum("e.i").cast("bigint").alias("in_edges")
    )


def edge_triplets_with_in_degree(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    """Every counted edge row with both endpoints' in-degrees (0 when none).
    The degree table has one row per vertex.  It is computed first, because
    adaptive execution splits a busy vertex only in a join whose sides are not
    themselves grouped by the join key."""
    e = counted_edges(edges, src, dst)
    deg = materialize(e.groupBy(F.col(dst).alias("_v")).agg(F.count(F.lit(1)).alias("_d")))
    a = deg.select(F.col("_v").alias(src), F.col("_d").alias("node_in"))
    b = deg.select(F.col("_v").alias(dst), F.col("_d").alias("link_in"))
    return e.join(a, src, "left").join(b, dst, "left").select(
        src,
        dst,
        "weight",
        F.coalesce("node_in", F.lit(0)).cast("bigint").alias("node_in"),
        F.coalesce("link_in", F.lit(0)).cast("bigint").alias("link_in"),
    )

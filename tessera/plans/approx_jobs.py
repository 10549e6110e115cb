"""Approximate summaries of the edge list and the key/value measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import approx as AP
from tessera.sources.tables import read_table


def approx_distinct_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated number of distinct vertices touched by the edge list."""
    return AP.distinct_vertices(read_table(spark, sf_dir, "link_edges").select("node", "link"))


def approx_in_degree_quantiles(spark: SparkSession, sf_dir: str, qs=(0.5, 0.9, 0.99, 1.0)) -> DataFrame:
    """Approximate quantiles of the in-degree distribution."""
    return AP.in_degree_quantiles(read_table(spark, sf_dir, "link_edges").select("node", "link"), qs)


def approx_heavy_targets(spark: SparkSession, sf_dir: str, share: float = 0.01) -> DataFrame:
    """Targets receiving at least ``share`` of all edges."""
    return AP.heavy_targets(read_table(spark, sf_dir, "link_edges").select("node", "link"), share)


def approx_key_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median value per key."""
    return AP.key_median(read_table(spark, sf_dir, "key_values").select("key", "value"))


# The heavy targets as plain SQL (DuckDB dialect); the job's counts are
# exact, so the rows must agree.
HEAVY_TARGETS_SQL = """
WITH e AS (SELECT node, link FROM link_edges WHERE node IS NOT NULL AND link IS NOT NULL)
SELECT link AS id, count(*) AS total FROM e GROUP BY link
HAVING count(*) >= 0.01 * (SELECT count(*) FROM e)
"""

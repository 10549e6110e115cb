"""Degree rankings and edge-list summaries over ``link_edges``.

``link_edges`` rows are directed edges ``node -> link``; a row with a NULL
endpoint is not an edge.  Repeated rows and self-loops count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import joined, parenthesised
from tessera.operators import degrees as D
from tessera.session import work_dir
from tessera.sources.catalog import load_append, recreate_text_table
from tessera.sources.sinks import materialize, write_lines
from tessera.sources.tables import read_table

# Counting incoming edges per target in SQL, over a table named by parameter.
IN_DEGREE_SQL = """
SELECT link, count(node) AS total_link
FROM IDENTIFIER(:edge_table)
WHERE link IS NOT NULL
GROUP BY link
HAVING count(node) > 0
ORDER BY total_link DESC, link ASC
"""


def _edges(spark: SparkSession, sf_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, sf_dir, "link_edges").select(*(cols or ("node", "link")))


def in_degree_ranking(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incoming edges per target, highest first (ties by id), written as
    ``id,total`` lines in rank order."""
    out_dir = out_dir or work_dir(spark, "in_degree_ranking")
    ranking = materialize(D.ranked(D.in_degree(_edges(spark, sf_dir))))
    write_lines(ranking, out_dir, joined(",", F.col("id"), F.col("total")))
    return ranking


def in_degree_table(
    spark: SparkSession, sf_dir: str, table: str = "link_edge_table", folder: str | None = None
) -> DataFrame:
    """Recreate a text catalog table of (node, link), append the edges, and
    rank targets with one SQL query naming the table by parameter.  Running it
    again recreates the table, so counts never double."""
    folder = folder or work_dir(spark, "in_degree_table")
    recreate_text_table(spark, table, "node BIGINT, link BIGINT", folder)
    load_append(spark, table, _edges(spark, sf_dir))
    return spark.sql(IN_DEGREE_SQL, args={"edge_table": table})


def out_degree_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outgoing edges per source, highest first (ties by id)."""
    return D.ranked(D.out_degree(_edges(spark, sf_dir)))


def in_degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of target vertices per in-degree value."""
    return D.degree_distribution(D.in_degree(_edges(spark, sf_dir)))


def top_k_in_degree(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` targets with the most incoming edges, with their rank."""
    return D.top_k(D.in_degree(_edges(spark, sf_dir)), k)


def ranked_in_degree_lines(
    spark: SparkSession, sf_dir: str, sep: str = ",", out_dir: str | None = None
) -> DataFrame:
    """The in-degree ranking as text: ``id<sep>total`` and ``(id,total)``
    per rank; the ``line`` texts are written in rank order."""
    out_dir = out_dir or work_dir(spark, "ranked_in_degree_lines")
    ranked = D.ranked_with_position(D.in_degree(_edges(spark, sf_dir)))
    lines = ranked.select(
        "rank",
        joined(sep, F.col("id"), F.col("total")).alias("line"),
        parenthesised(F.col("id"), F.col("total")).alias("paren"),
    )
    write_lines(lines.orderBy("rank"), out_dir, F.col("line"))
    return lines


def vertex_set_from_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vertex set of the edge list with out- and in-degree per vertex."""
    return D.vertex_degrees(_edges(spark, sf_dir))


def edge_triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every edge row with the in-degrees of both endpoints."""
    return D.edge_triplets_with_in_degree(_edges(spark, sf_dir, "node", "link", "weight"))


# ---------------------------------------------------------------------------
# The same results as plain SQL over the tables (DuckDB dialect), used by the
# tests to check the jobs above.

IN_DEGREE_RANKING_SQL = """
SELECT link AS id, count(node) AS total
FROM link_edges WHERE link IS NOT NULL
GROUP BY link HAVING count(node) > 0
ORDER BY total DESC, id
"""

IN_DEGREE_TABLE_SQL = """
SELECT link, count(node) AS total_link
FROM link_edges WHERE link IS NOT NULL
GROUP BY link HAVING count(node) > 0
ORDER BY total_link DESC, link
"""

OUT_DEGREE_RANKING_SQL = """
SELECT node AS id, count(*) AS total
FROM link_edges WHERE node IS NOT NULL AND link IS NOT NULL
GROUP BY node ORDER BY total DESC, id
"""

IN_DEGREE_DISTRIBUTION_SQL = """
SELECT total AS in_degree, count(*) AS vertices
FROM (SELECT link, count(node) AS total FROM link_edges WHERE link IS NOT NULL
      GROUP BY link HAVING count(node) > 0)
GROUP BY total
"""

TOP_K_IN_DEGREE_SQL = """
SELECT row_number() OVER (ORDER BY total DESC, id) AS rank, id, total
FROM (SELECT link AS id, count(node) AS total FROM link_edges WHERE link IS NOT NULL
      GROUP BY link HAVING count(node) > 0)
ORDER BY total DESC, id LIMIT 100
"""

RANKED_IN_DEGREE_LINES_SQL = """
SELECT row_number() OVER (ORDER BY total DESC, id) AS rank,
       CAST(id AS VARCHAR) || ',' || CAST(total AS VARCHAR) AS line,
       '(' || CAST(id AS VARCHAR) || ',' || CAST(total AS VARCHAR) || ')' AS paren
FROM (SELECT link AS id, count(node) AS total FROM link_edges WHERE link IS NOT NULL
      GROUP BY link HAVING count(node) > 0)
"""

VERTEX_SET_FROM_EDGES_SQL = """
WITH e AS (SELECT node, link FROM link_edges WHERE node IS NOT NULL AND link IS NOT NULL),
ends AS (SELECT node AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT link, 0, 1 FROM e)
SELECT id, sum(o)::BIGINT AS out_edges, sum(i)::BIGINT AS in_edges FROM ends GROUP BY id
"""

EDGE_TRIPLETS_SQL = """
WITH e AS (SELECT node, link, weight FROM link_edges WHERE node IS NOT NULL AND link IS NOT NULL),
d AS (SELECT link AS v, count(*) AS c FROM e GROUP BY link)
SELECT e.node, e.link, e.weight, coalesce(a.c, 0) AS node_in, coalesce(b.c, 0) AS link_in
FROM e LEFT JOIN d a ON a.v = e.node LEFT JOIN d b ON b.v = e.link
"""

"""Importance and clustering of vertices, and export of a partitioned graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import adjacency as A
from tessera.operators import importance, pieces
from tessera.operators import traversal as T
from tessera.operators import triangles as TR
from tessera.plans.graph_jobs import BFS_PARTITION_VERTICES_SQL
from tessera.session import join_path, work_dir
from tessera.sources.tables import read_table


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(id, rank): every vertex of the edge list by the importance of the
    vertices that link to it, within 1 % of the exact value."""
    return importance.pagerank(read_table(spark, sf_dir, "link_edges").select("node", "link"))


def triangle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(id, neighbours, triangles, clustering) of every vertex of the edge list."""
    return TR.triangle_counts(read_table(spark, sf_dir, "link_edges").select("node", "link"))


def partition_export(
    spark: SparkSession, sf_dir: str, rounds: int = 8, n_seeds: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Partition the adjacency graph from its smallest ids and write one piece
    per partition under ``<out>/pieces``, with copies of the vertices that its
    edges lead to, so that later jobs can work on one partition alone."""
    out_dir = out_dir or work_dir(spark, "partition_export")
    lists = A.distinct_rows(read_table(spark, sf_dir, "vertex_adjacency").select("id", "adjacent"))
    reached = T.bfs(A.to_edges(lists), T.smallest_ids(lists.select("id"), n_seeds), join_path(out_dir, "state"), rounds)
    folder = join_path(out_dir, "pieces")
    pieces.write_pieces(pieces.partition_pieces(lists, T.per_vertex(A.vertex_set(lists), reached)), folder)
    return pieces.read_pieces(spark, folder)


TRIANGLE_COUNTS_SQL = """
WITH e AS (SELECT node AS a, link AS b FROM link_edges WHERE node IS NOT NULL AND link IS NOT NULL),
p AS (SELECT a, b FROM e WHERE a <> b UNION SELECT b, a FROM e WHERE a <> b),
n AS (SELECT a AS id, count(*) AS n FROM p GROUP BY a),
t AS (SELECT x.a AS id, count(*) // 2 AS t FROM p AS x JOIN p AS y ON x.b = y.a JOIN p AS z ON y.b = z.a AND z.b = x.a GROUP BY x.a)
SELECT v.id, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN n > 1 THEN 2 * coalesce(t, 0) / (n * (n - 1)) END AS clustering
FROM (SELECT a AS id FROM e UNION SELECT b FROM e) AS v LEFT JOIN n USING (id) LEFT JOIN t USING (id)
"""

PARTITION_EXPORT_SQL = f"""
WITH l AS ({BFS_PARTITION_VERTICES_SQL}),
r AS (SELECT DISTINCT ON (id) id, adjacent FROM vertex_adjacency),
e AS (SELECT DISTINCT id AS src, unnest(adjacent) AS dst FROM r)
SELECT l.label, l.id, true AS own, r.adjacent FROM l LEFT JOIN r USING (id)
UNION ALL
SELECT DISTINCT a.label, b.id, false, NULL::BIGINT[]
FROM e JOIN l AS a ON a.id = e.src JOIN l AS b ON b.id = e.dst WHERE a.label IS DISTINCT FROM b.label
"""

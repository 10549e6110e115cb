"""Jobs over whole text files: table loads by path, and a partition seeded from
the first lines of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import joined
from tessera.operators import adjacency as A
from tessera.operators import traversal as T
from tessera.operators.ordering import first_n
from tessera.plans.text_jobs import ADJACENCY_LINES_SQL
from tessera.session import join_path, work_dir
from tessera.sources import landed as L
from tessera.sources.catalog import load_text_files, recreate_text_table
from tessera.sources.sinks import materialize, write_lines
from tessera.sources.tables import read_table


def edge_table_from_files(
    spark: SparkSession, paths: list[str], table: str = "edges_from_files", folder: str | None = None
) -> DataFrame:
    """Recreate catalog table ``table (node, link)`` and load text files of
    ``node,link`` lines into it: the first of ``paths`` replaces the table's rows,
    the others add to them.  Every line is a row; a field that is no whole number
    is NULL.  A second run gives the same rows, because the table starts anew."""
    recreate_text_table(spark, table, "node BIGINT, link BIGINT", folder or work_dir(spark, "edge_table_from_files"))
    rows = lambda lines: L.edge_rows(lines).select("node", "link")
    if paths:
        load_text_files(spark, table, paths[0], rows, overwrite=True)
    if paths[1:]:
        load_text_files(spark, table, paths[1:], rows)
    return spark.table(table)


def partition_seeded_by_files(
    spark: SparkSession, sf_dir: str, rounds: int = 12, seeds_per_file: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Partition landed adjacency text from the vertices on the first
    ``seeds_per_file`` good lines of every file, and write the sizes as
    ``label<TAB>size`` lines.  Ids are digits only, because -1 stands for
    unassigned vertices."""
    out_dir = out_dir or work_dir(spark, "partition_seeded_by_files")
    landed = read_table(spark, sf_dir, "landed_lines")
    lists = materialize(L.read_adjacency_strict(landed.where(~F.contains("line", F.lit("-")))).rows)
    seeds = first_n(lists.select("file_name", "line_no", "id"), ["file_name"], ["line_no"], seeds_per_file)
    reached = T.bfs(A.to_edges(lists), seeds.select("id").distinct(), join_path(out_dir, "state"), rounds)
    sizes = materialize(T.partition_sizes(A.vertex_set(lists), reached))
    write_lines(sizes, join_path(out_dir, "sizes"), joined("\t", F.col("label"), F.col("size")))
    return sizes


PARTITION_SEEDED_BY_FILES_SQL = f"""
WITH RECURSIVE adj AS (
  SELECT * FROM ({ADJACENCY_LINES_SQL}) SEMI JOIN (SELECT file_name, line_no FROM landed_lines WHERE line NOT LIKE '%-%')
  USING (file_name, line_no)),
edges AS (SELECT DISTINCT id AS src, unnest(adjacent) AS dst FROM adj),
vertices AS (SELECT id FROM adj UNION SELECT dst FROM edges),
seeds AS (SELECT DISTINCT id FROM (SELECT id, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k FROM adj) WHERE k <= 5),
walk(id, label, depth) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, w.label, w.depth + 1 FROM walk w JOIN edges e ON w.id = e.src WHERE w.depth < 12
),
best AS (SELECT id, arg_max(label, (-depth, label)) AS label FROM walk GROUP BY id)
SELECT coalesce(b.label, -1)::BIGINT AS label, count(*) AS size
FROM vertices v LEFT JOIN best b ON v.id = b.id GROUP BY 1
"""

"""Jobs over landed text lines (``landed_lines``: dataset, file_name,
line_no, line), from typed reads and validation to whole text-to-text jobs,
plus restart-safe table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import joined
from tessera.operators import adjacency as A
from tessera.operators import aggregates as AG
from tessera.operators import clustering as C
from tessera.operators import degrees as D
from tessera.operators import traversal as T
from tessera.operators.ordering import with_position
from tessera.session import join_path, work_dir
from tessera.sources import landed as L
from tessera.sources.catalog import drop_external_table, incremental_load
from tessera.sources.sinks import materialize, write_lines
from tessera.sources.tables import read_table


def _landed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "landed_lines")


def _quarantine(read: L.StrictRead, path: str) -> None:
    read.rejected.write.parquet(path)


def edge_lines_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every edge line as (node, link), unreadable fields NULL."""
    return L.read_edges_lenient(_landed(spark, sf_dir))


def employee_lines_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every employee line as untyped (ename, dno, address) text fields."""
    return L.read_employees_lenient(_landed(spark, sf_dir))


def department_lines_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every department line as untyped (dname, dno) text fields."""
    return L.read_departments_lenient(_landed(spark, sf_dir))


def pair_lines_strict(
    spark: SparkSession, sf_dir: str, fail_on_reject: bool = False, quarantine_dir: str | None = None
) -> DataFrame:
    """Accepted key/value lines typed as (key INT, value DOUBLE); rejected
    lines go to a quarantine folder, or fail the run with ``fail_on_reject``."""
    read = L.read_pairs_strict(_landed(spark, sf_dir))
    if fail_on_reject:
        read.fail_if_rejected()
    _quarantine(read, quarantine_dir or work_dir(spark, "pair_lines_rejected"))
    return read.rows


def point_lines(spark: SparkSession, sf_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted point lines as (x, y); rejected ones quarantined."""
    read = L.read_points_strict(_landed(spark, sf_dir), "points")
    _quarantine(read, quarantine_dir or work_dir(spark, "point_lines_rejected"))
    return read.rows


def _centroid_list(landed: DataFrame) -> L.StrictRead:
    read = L.read_points_strict(landed, "centroids")
    ordered = with_position(read.rows, [F.col("file_name"), F.col("line_no")], "pos")
    return L.StrictRead(ordered.select((F.col("pos") - 1).alias("cid"), "x", "y"), read.rejected)


def centroid_lines(spark: SparkSession, sf_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted centroid lines as (cid, x, y), cid = 0-based position by
    (file_name, line_no); rejected ones quarantined."""
    read = _centroid_list(_landed(spark, sf_dir))
    _quarantine(read, quarantine_dir or work_dir(spark, "centroid_lines_rejected"))
    return read.rows


def adjacency_lines(spark: SparkSession, sf_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted adjacency lines as (id, adjacent); rejected ones quarantined."""
    read = L.read_adjacency_strict(_landed(spark, sf_dir))
    _quarantine(read, quarantine_dir or work_dir(spark, "adjacency_lines_rejected"))
    return read.rows


def landed_lines_quarantine(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected line of every dataset with its reason, written as a
    Parquet quarantine table."""
    out_dir = out_dir or work_dir(spark, "landed_lines_quarantine")
    L.quarantine(_landed(spark, sf_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def landed_lines_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: lines, accepted, and each rejection reason's count."""
    return L.validation_report(_landed(spark, sf_dir))


def in_degree_from_text(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lenient read of landed edge text, in-degree per target, ranked, written
    as ``id,total`` lines."""
    out_dir = out_dir or work_dir(spark, "in_degree_from_text")
    ranking = materialize(D.ranked(D.in_degree(L.read_edges_lenient(_landed(spark, sf_dir)))))
    write_lines(ranking, out_dir, joined(",", F.col("id"), F.col("total")))
    return ranking


def key_average_from_text(
    spark: SparkSession, sf_dir: str, fail_on_reject: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Strict read of landed key/value text (rejects quarantined, or a failed
    run with ``fail_on_reject``), mean per key, ``key<TAB>avg`` lines."""
    out_dir = out_dir or work_dir(spark, "key_average_from_text")
    read = L.read_pairs_strict(_landed(spark, sf_dir))
    if fail_on_reject:
        read.fail_if_rejected()
    _quarantine(read, join_path(out_dir, "rejected"))
    avg = materialize(AG.key_average(read.rows))
    write_lines(avg, join_path(out_dir, "avg"), joined("\t", F.col("key"), F.col("avg")))
    return avg


def employee_department_join_from_text(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lenient untyped read of landed employee and department text, joined on
    the number as text ('01' is not '1'; NULL or empty never matches), written
    as ``ename,dname,address`` lines."""
    out_dir = out_dir or work_dir(spark, "employee_department_join_from_text")
    landed = _landed(spark, sf_dir)
    e = L.read_employees_lenient(landed).where(F.col("dno").isNotNull() & (F.col("dno") != ""))
    d = L.read_departments_lenient(landed).where(F.col("dno").isNotNull() & (F.col("dno") != ""))
    pairs = materialize(
        e.select("ename", "dno", "address").join(d.select("dname", "dno"), "dno").select("ename", "dname", "address")
    )
    write_lines(pairs, out_dir, joined(",", F.col("ename"), F.col("dname"), F.col("address")))
    return pairs


def kmeans_from_text(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed point and centroid text to one Lloyd step, new centroids written
    as ``x,y`` lines.  An empty centroid list is an error."""
    out_dir = out_dir or work_dir(spark, "kmeans_from_text")
    landed = _landed(spark, sf_dir)
    points = L.read_points_strict(landed, "points")
    cents_read = _centroid_list(landed)
    _quarantine(points, join_path(out_dir, "rejected_points"))
    _quarantine(cents_read, join_path(out_dir, "rejected_centroids"))
    cents = C.collect_centroids(cents_read.rows)
    result = materialize(C.step(points.rows.select("x", "y"), cents))
    write_lines(result.orderBy("cid"), join_path(out_dir, "centroids"), joined(",", F.col("x"), F.col("y")))
    return result


def bfs_partition_from_text(spark: SparkSession, sf_dir: str, rounds: int = 8, out_dir: str | None = None) -> DataFrame:
    """Landed adjacency text to partition sizes: accepted lines give edges (an
    id may have several lines), the ten smallest ids seed an eight-round
    breadth-first partition, snapshotted per round, and the sizes are
    written as ``label<TAB>size`` lines."""
    out_dir = out_dir or work_dir(spark, "bfs_partition_from_text")
    read = L.read_adjacency_strict(_landed(spark, sf_dir))
    _quarantine(read, join_path(out_dir, "rejected"))
    rows = read.rows.select("id", "adjacent")
    edges = A.to_edges(rows)
    vertices = A.vertex_set(rows)
    seeds = T.smallest_ids(rows.select("id"), 10)
    reached = T.bfs(edges, seeds, join_path(out_dir, "state"), rounds)
    sizes = materialize(T.partition_sizes(vertices, reached))
    write_lines(sizes, join_path(out_dir, "sizes"), joined("\t", F.col("label"), F.col("size")))
    return sizes


def adjacency_upsert(
    spark: SparkSession, sf_dir: str, table: str = "vertex_adjacency_current", table_dir: str | None = None
) -> DataFrame:
    """Merge landed adjacency lines into the vertex table: for each id with
    valid lines, the line with the greatest (file_name, line_no) replaces its
    list; new ids are added.  The catalog table ``table`` points at the current
    version folder; the merge writes the next version beside it (never
    overwriting what it reads) and then repoints the table, so readers switch
    at once.  Invalid lines are reported in ``<table_dir>/ignored``."""
    table_dir = table_dir or work_dir(spark, "adjacency_upsert")
    v0 = join_path(table_dir, "version-0")
    A.distinct_rows(read_table(spark, sf_dir, "vertex_adjacency").select("id", "adjacent")).write.parquet(v0)
    _point_table(spark, table, v0)
    read = L.read_adjacency_strict(_landed(spark, sf_dir))
    read.rejected.write.parquet(join_path(table_dir, "ignored"))
    updates = read.rows.select("id", "adjacent", F.struct("file_name", "line_no").alias("version"))
    merged = A.upsert(spark.table(table), updates)
    v1 = join_path(table_dir, "version-1")
    merged.write.parquet(v1)
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET LOCATION '{v1}'", args={"t": table})
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _point_table(spark: SparkSession, table: str, location: str) -> None:
    """Declare ``table`` over ``location``."""
    drop_external_table(spark, table)
    spark.sql(f"CREATE TABLE IDENTIFIER(:t) USING parquet LOCATION '{location}'", args={"t": table})


def edge_table_incremental_load(
    spark: SparkSession, sf_dir: str, table_dir: str | None = None, loads_per_commit: int = 64, stop_after_commits: int = 3
) -> DataFrame:
    """Append the edge list load by load into a table, stop after a few
    commits, then restart: committed loads are skipped and the rest appended,
    so every row lands exactly once."""
    table_dir = table_dir or work_dir(spark, "edge_table_incremental_load")
    src = read_table(spark, sf_dir, "link_edges")
    incremental_load(spark, src, table_dir, "batch_no", loads_per_commit, stop_after_commits)
    table = incremental_load(spark, src, table_dir, "batch_no", loads_per_commit)
    return table.select("node", "link", "weight", "observed_at", "loaded_at", F.col("batch_no").cast("int"))


# ---------------------------------------------------------------------------
# The same results as plain SQL over the tables (DuckDB dialect), used by the
# tests to check the jobs above.  The literal rules are the module's: whole
# field matches of an integer or floating-point pattern, then a range-checked
# cast.

_INT_RE = "-?[0-9]+"
_DBL_RE = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"


def _typed(f: str, kind: str) -> str:
    pattern = _DBL_RE if kind == "DOUBLE" else _INT_RE
    return f"(CASE WHEN regexp_full_match({f}, '{pattern}') THEN TRY_CAST({f} AS {kind}) END)"


def _ok(f: str, kind: str) -> str:
    return f"({_typed(f, kind)} IS NOT NULL)"


_RAGGED = (
    "(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)"
)

_LAYOUT_CHECKS = {
    "edges": (2, [("f[1]", "BIGINT"), ("f[2]", "BIGINT")]),
    "pairs": (2, [("f[1]", "INTEGER"), ("f[2]", "DOUBLE")]),
    "points": (2, [("f[1]", "DOUBLE"), ("f[2]", "DOUBLE")]),
    "centroids": (2, [("f[1]", "DOUBLE"), ("f[2]", "DOUBLE")]),
    "employees": (3, [("f[2]", "INTEGER")]),
    "departments": (2, [("f[2]", "INTEGER")]),
}


def _reason_sql() -> str:
    parts = ["WHEN line = '' THEN 'blank'"]
    for ds, (n, checks) in _LAYOUT_CHECKS.items():
        ok = " AND ".join(_ok(f, k) for f, k in checks)
        parts.append(f"WHEN dataset = '{ds}' AND len(f) < {n} THEN 'missing_field'")
        parts.append(f"WHEN dataset = '{ds}' AND NOT ({ok}) THEN 'bad_value'")
    parts.append(f"WHEN dataset = 'adjacency' AND len({_RAGGED}) = 0 THEN 'missing_field'")
    parts.append(
        f"WHEN dataset = 'adjacency' AND NOT list_bool_and(list_transform({_RAGGED}, lambda x: {_ok('x', 'BIGINT')})) "
        "THEN 'bad_value'"
    )
    return "CASE " + " ".join(parts) + " END"


_CLASSIFIED = f"""
classified AS (
  SELECT dataset, file_name, line_no, line, f, {_reason_sql()} AS reason
  FROM (SELECT *, string_split(line, ',') AS f FROM landed_lines)
)
"""

EDGE_LINES_LENIENT_SQL = f"""
SELECT file_name, line_no, {_typed('f[1]', 'BIGINT')} AS node, {_typed('f[2]', 'BIGINT')} AS link
FROM (SELECT *, string_split(line, ',') AS f FROM landed_lines WHERE dataset = 'edges')
"""

EMPLOYEE_LINES_LENIENT_SQL = """
SELECT file_name, line_no, f[1] AS ename, f[2] AS dno, f[3] AS address
FROM (SELECT *, string_split(line, ',') AS f FROM landed_lines WHERE dataset = 'employees')
"""

DEPARTMENT_LINES_LENIENT_SQL = """
SELECT file_name, line_no, f[1] AS dname, f[2] AS dno
FROM (SELECT *, string_split(line, ',') AS f FROM landed_lines WHERE dataset = 'departments')
"""

PAIR_LINES_STRICT_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT file_name, line_no, {_typed('f[1]', 'INTEGER')} AS key, {_typed('f[2]', 'DOUBLE')} AS value
FROM classified WHERE dataset = 'pairs' AND reason IS NULL
"""

POINT_LINES_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT file_name, line_no, {_typed('f[1]', 'DOUBLE')} AS x, {_typed('f[2]', 'DOUBLE')} AS y
FROM classified WHERE dataset = 'points' AND reason IS NULL
"""

CENTROID_LINES_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS cid,
       {_typed('f[1]', 'DOUBLE')} AS x, {_typed('f[2]', 'DOUBLE')} AS y
FROM classified WHERE dataset = 'centroids' AND reason IS NULL
"""

ADJACENCY_LINES_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT file_name, line_no, TRY_CAST(r[1] AS BIGINT) AS id,
       list_transform(r[2:], lambda x: TRY_CAST(x AS BIGINT)) AS adjacent
FROM (SELECT *, {_RAGGED} AS r FROM classified WHERE dataset = 'adjacency' AND reason IS NULL)
"""

LANDED_LINES_QUARANTINE_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT dataset, file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

LANDED_LINES_VALIDATION_REPORT_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT any_value(dataset) AS dataset, file_name, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE reason = 'bad_value') AS bad_value
FROM classified GROUP BY file_name
"""

IN_DEGREE_FROM_TEXT_SQL = f"""
SELECT link AS id, count(node) AS total FROM ({EDGE_LINES_LENIENT_SQL})
WHERE link IS NOT NULL GROUP BY link HAVING count(node) > 0 ORDER BY total DESC, id
"""

KEY_AVERAGE_FROM_TEXT_SQL = f"SELECT key, avg(value) AS avg FROM ({PAIR_LINES_STRICT_SQL}) GROUP BY key"

EMPLOYEE_DEPARTMENT_JOIN_FROM_TEXT_SQL = f"""
SELECT e.ename, d.dname, e.address
FROM ({EMPLOYEE_LINES_LENIENT_SQL}) e JOIN ({DEPARTMENT_LINES_LENIENT_SQL}) d ON e.dno = d.dno
WHERE e.dno <> ''
"""

KMEANS_FROM_TEXT_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, x, y FROM ({POINT_LINES_SQL})),
c AS ({CENTROID_LINES_SQL}),
a AS (SELECT rid, x, y, cid FROM (
  SELECT p.rid, p.x, p.y, c.cid,
         row_number() OVER (PARTITION BY p.rid ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cid) AS k
  FROM p, c) WHERE k = 1)
SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM a GROUP BY cid
"""

BFS_PARTITION_FROM_TEXT_SQL = f"""
WITH RECURSIVE adj AS ({ADJACENCY_LINES_SQL}),
edges AS (SELECT DISTINCT id AS src, unnest(adjacent) AS dst FROM adj),
vertices AS (SELECT id FROM adj UNION SELECT dst FROM edges),
seeds AS (SELECT DISTINCT id FROM adj ORDER BY id LIMIT 10),
walk(id, label, depth) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, w.label, w.depth + 1 FROM walk w JOIN edges e ON w.id = e.src WHERE w.depth < 8
),
best AS (
  SELECT id, max(label) FILTER (WHERE depth = md) AS label
  FROM (SELECT id, label, depth, min(depth) OVER (PARTITION BY id) AS md FROM walk) GROUP BY id
)
SELECT coalesce(b.label, -1)::BIGINT AS label, count(*) AS size
FROM vertices v LEFT JOIN best b ON v.id = b.id GROUP BY 1
"""

ADJACENCY_UPSERT_SQL = f"""
WITH cur AS (SELECT DISTINCT ON (id) id, adjacent FROM vertex_adjacency),
upd AS (SELECT id, arg_max(adjacent, (file_name, line_no)) AS adjacent FROM ({ADJACENCY_LINES_SQL}) GROUP BY id)
SELECT coalesce(u.id, c.id) AS id, coalesce(u.adjacent, c.adjacent) AS adjacent
FROM cur c FULL JOIN upd u ON c.id = u.id
"""

EDGE_TABLE_INCREMENTAL_LOAD_SQL = """
SELECT node, link, weight, observed_at, loaded_at, batch_no FROM link_edges
"""

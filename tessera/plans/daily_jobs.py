"""Results that are kept current day by day: incoming edges per target, and
cluster centres that follow the points."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import nearest
from tessera.operators import clustering as C
from tessera.operators.degrees import counted_edges
from tessera.operators.state import CommitLog
from tessera.session import work_dir
from tessera.sources.day_table import DayTable
from tessera.sources.sinks import materialize
from tessera.sources.tables import read_table

ONE_DAY = datetime.timedelta(days=1)
DEGREE_COLUMNS = "id long, total long, change long"


def take_in_edges(table: DayTable, edges: DataFrame, loads: list[int]) -> None:
    """Add the given loads of ``edges (node, link, observed_at, batch_no)`` to
    the table of incoming edges per day and target.

    Only days with new edges are counted again, by adding to their totals, and
    written, with the days after them, whose ``change`` depends on them."""
    part = counted_edges(edges).where(F.col("batch_no").between(min(loads), max(loads)) & F.col("batch_no").isin(loads))
    new = materialize(part.groupBy(F.to_date("observed_at").alias("day"), F.col("link").alias("id")).agg(F.count(F.lit(1)).alias("total")))
    changed = {r.day for r in new.select("day").distinct().collect()}
    known = table.versions()
    written = changed | {d + ONE_DAY for d in changed if d + ONE_DAY in known}
    old = table.read(DEGREE_COLUMNS, written | {d - ONE_DAY for d in written}).select("day", "id", "total")
    totals = old.unionByName(new).groupBy("day", "id").agg(F.sum("total").alias("total"))
    before = totals.select(F.date_add("day", 1).alias("day"), "id", F.col("total").alias("before"))
    rows = totals.where(F.col("day").isin(sorted(written))).join(before, ["day", "id"], "left")
    table.replace(rows.select("day", "id", "total", (F.col("total") - F.coalesce("before", F.lit(0))).alias("change")), sorted(written), loads)


def daily_in_degree_backfill(
    spark: SparkSession, sf_dir: str, table_dir: str | None = None, loads_per_update: int = 250, updates: int | None = None
) -> DataFrame:
    """(day, id, total, change): edges observed on each day per target, and the
    difference to the day before, however late they were loaded.

    Loads that ``table_dir`` has not taken in yet follow in order, in groups;
    ``updates`` ends the run after so many groups, and the next run goes on."""
    table = DayTable(spark, table_dir or work_dir(spark, "daily_in_degree"))
    edges = read_table(spark, sf_dir, "link_edges").select("node", "link", "observed_at", "batch_no")
    known = table.loads()
    pending = sorted(r.batch_no for r in edges.select("batch_no").distinct().collect() if r.batch_no not in known)
    for i in range(0, len(pending), loads_per_update)[:updates]:
        take_in_edges(table, edges, pending[i : i + loads_per_update])
    return table.read(DEGREE_COLUMNS)


def follow_points(
    points: DataFrame, cents: C.Centroids, state_dir: str, at: str = "recorded_at", coords: tuple[str, ...] = ("x", "y"), days: int | None = None
) -> DataFrame:
    """(day, cid, coords..., n, total): centres that follow the points of each
    day.  A day's points go to the centres as they stood before it, and a centre
    then lies at the mean of all points it ever received.

    Centres and sums are saved after each day, so a later run goes on after the
    last saved day and never reads earlier points again; a day must be complete
    before it is taken in.  ``days`` ends the run after so many days."""
    spark = points.sparkSession
    log = CommitLog(spark, state_dir, "day_no")
    finite = points.where(" AND ".join(f"abs({c}) < double('infinity')" for c in coords))
    day_no = F.date_diff(F.to_date(at), F.lit("1970-01-01").cast("date"))
    last = log.last_committed()
    if last is None:
        state = {cid: (pos, [0.0] * len(coords), 0) for cid, pos in cents}
    else:
        rows = spark.read.parquet(log.path_of(last)).collect()
        state = {r.cid: (tuple(r[c] for c in coords), [r[f"sum_{c}"] for c in coords], r.total) for r in rows}
        finite = finite.where(F.col(at) >= F.date_add(F.lit("1970-01-01").cast("date"), last + 1))
    for day in sorted(r[0] for r in finite.select(day_no).distinct().collect())[:days]:
        start, end = (F.date_add(F.lit("1970-01-01").cast("date"), d) for d in (day, day + 1))
        todays = finite.where((F.col(at) >= start) & (F.col(at) < end)).select(*coords)
        assigned = nearest.with_nearest(todays, coords, [(cid, pos) for cid, (pos, _, _) in state.items()])
        sums = assigned.groupBy("_cid").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in coords]).collect()
        got = {r["_cid"]: r for r in sums}
        rows = []
        for cid, (pos, total, count) in state.items():
            n = 0
            if cid in got:
                n = got[cid].n
                total, count = [math.fsum((t, got[cid][c])) for t, c in zip(total, coords)], count + n
                pos = tuple(t / count for t in total)
            state[cid] = pos, total, count
            rows.append((datetime.date(1970, 1, 1) + day * ONE_DAY, cid, *map(float, pos), n, count, *total))
        columns = [*[f"{c} double" for c in coords], "n long", "total long", *[f"sum_{c} double" for c in coords]]
        log.commit(day, log.write(day, spark.createDataFrame(rows, "day date, cid long, " + ", ".join(columns)).coalesce(1)))
    if log.last_committed() is None:
        return spark.createDataFrame([], "day date, cid long, " + "".join(f"{c} double, " for c in coords) + "n long, total long")
    return log.read().select("day", "cid", *coords, "n", "total")


def daily_kmeans_update(
    spark: SparkSession, sf_dir: str, set_name: str = "grid", state_dir: str | None = None, days: int | None = None
) -> DataFrame:
    """How the centres of one list drift as each day's points arrive."""
    cents = C.collect_centroids(C.centroid_set(read_table(spark, sf_dir, "centroid_sets"), set_name))
    points = read_table(spark, sf_dir, "plane_points").select("x", "y", "recorded_at")
    return follow_points(points, cents, state_dir or work_dir(spark, "daily_kmeans"), days=days)


DAILY_IN_DEGREE_SQL = """
WITH t AS (SELECT observed_at::DATE AS day, link AS id, count(*) AS total FROM link_edges
           WHERE node IS NOT NULL AND link IS NOT NULL GROUP BY ALL)
SELECT t.day, t.id, t.total, t.total - coalesce(b.total, 0) AS change
FROM t LEFT JOIN t AS b ON b.id = t.id AND b.day = t.day - 1
"""

"""Ranks, triangles, pieces, files, daily tables and SQL scripts on small rows,
against plain versions and across restarts."""

from __future__ import annotations

import datetime
import itertools
import os
import random

import numpy as np
import pytest

from tessera.functions import nearest
from tessera.operators import held_edges, importance, pregel, triangles
from tessera.operators.ordering import first_n
from tessera.plans import cluster_jobs, daily_jobs, file_jobs, graph_jobs, network_jobs, sql_scripts
from tessera.session import join_path, work_dir
from tessera.sources import landed
from tessera.sources.day_table import DayTable


def _edges(n: int = 60, rows: int = 300, seed: int = 1) -> list[tuple]:
    """Edge rows with a busy source, a busy target, dead ends, self-loops, copies and NULLs."""
    pick = random.Random(seed)
    some = [(pick.randrange(n), pick.randrange(n)) for _ in range(rows)]
    some += [(3, i) for i in range(n)] + [(i, 7) for i in range(n)] + [(5, 5)] * 4 + [(None, 1), (2, None)]
    return [(a, b) for a, b in some if a is None or a % 10 != 9] + some[:20] + [(1000, 1001)]


def _exact_ranks(rows: list[tuple]) -> dict[int, float]:
    rows = [r for r in rows if None not in r]
    ids = sorted({v for r in rows for v in r})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    follows = np.zeros((n, n))
    for a, b in rows:
        follows[at[b], at[a]] += 1
    out = follows.sum(axis=0)
    follows = np.where(out > 0, follows / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * follows, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("edges_per_part", [1_000_000, 5])
def test_ranks_are_close_to_an_exact_solution(spark, monkeypatch, edges_per_part):
    monkeypatch.setattr(held_edges, "EDGES_PER_PART", edges_per_part)
    rows = _edges()
    got = {r.id: r["rank"] for r in importance.pagerank(spark.createDataFrame(rows, "node long, link long")).collect()}
    want = _exact_ranks(rows)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 0.01
    assert max(abs(got[v] / want[v] - 1) for v in want) < 0.01


def test_ranks_settle_in_few_rounds_when_vertices_link_to_themselves(spark, monkeypatch):
    monkeypatch.setattr(importance, "GROUP_VERTICES", 12, raising=False)
    monkeypatch.setattr(importance, "CELL_EDGES", 9, raising=False)
    saved, materialize = [], importance.materialize
    monkeypatch.setattr(importance, "materialize", lambda df: saved.append(df) or materialize(df))
    rows = _edges(30, 60) + [(i, 2000) for i in range(5)] + [(2000, 2000)] * 3
    got = {r.id: r["rank"] for r in importance.pagerank(spark.createDataFrame(rows, "node long, link long")).collect()}
    want = _exact_ranks(rows)
    assert got.keys() == want.keys() and max(abs(got[v] / want[v] - 1) for v in want) < 0.01
    assert len(saved) <= 6  # each covers a group of rounds


def test_ranks_of_no_edges(spark):
    assert importance.pagerank(spark.createDataFrame([(None, 1)], "node long, link long")).count() == 0


@pytest.mark.parametrize("block", [1000, 2])
def test_triangles_equal_trying_all_triples(spark, block):
    rows = _edges(25, 120)
    near = {frozenset(r) for r in rows if None not in r and r[0] != r[1]}
    ids = sorted({v for r in rows if None not in r for v in r})
    of = {v: sum(v in p for p in near) for v in ids}
    found = {v: 0 for v in ids}
    for triple in itertools.combinations(ids, 3):
        if all(frozenset(p) in near for p in itertools.combinations(triple, 2)):
            for v in triple:
                found[v] += 1
    want = [(v, of[v], found[v], 2 * found[v] / (of[v] * (of[v] - 1)) if of[v] > 1 else None) for v in ids]
    got = triangles.triangle_counts(spark.createDataFrame(rows, "node long, link long"), block=block)
    assert sorted(map(tuple, got.collect())) == want


def test_vertex_program_with_and_without_a_look_at_the_target(spark, monkeypatch):
    monkeypatch.setattr(held_edges, "EDGES_PER_PART", 4)
    pairs = spark.createDataFrame([(i, i + 1) for i in range(6)] + [(0, i) for i in range(20, 30)], "src long, dst long")
    ids = spark.createDataFrame([(i, 0 if i == 0 else None) for i in [*range(7), *range(20, 30)]], "id long, attr long")
    far = pregel.hop_distance_program(ids.select("id"), pairs, 0, max_iter=None)
    assert {r.id: r.distance for r in far.collect()} == {i: i for i in range(7)} | {i: 1 for i in range(20, 30)}
    from pyspark.sql import functions as F

    blind = pregel.pregel(ids, pairs, lambda src, dst, edge: src.attr + 1, "min", lambda attr, msg: F.least(attr, msg), max_iter=None)
    assert sorted(blind.collect()) == sorted(far.collect())


def test_large_file_is_read_in_parts_with_right_line_numbers(spark, tmp_path):
    (tmp_path / "large.txt").write_text("".join(f"{i},{i * i}\n" for i in range(50_000)) + "\n\nlast\r")
    (tmp_path / "small.txt").write_text("a\nb\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        lines = landed.read_text_files(spark, str(tmp_path), "pairs")
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.rdd.getNumPartitions() > 5
    large = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("large.txt"))
    assert large == [(i + 1, f"{i},{i * i}") for i in range(50_000)] + [(50_001, ""), (50_002, ""), (50_003, "last\r")]
    assert sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("small.txt")) == [(1, "a"), (2, "b")]


def test_table_is_replaced_by_the_first_file_and_extended_by_the_others(spark, tmp_path):
    for name, text in [("a", "1,2\n7,12\r\n\n"), ("b", "-3,4,5\nx,9223372036854775808\n"), ("c", "1,2\n")]:
        (tmp_path / name).write_bytes(text.encode())
    paths = [str(tmp_path / n) for n in "abc"]
    for _ in range(2):
        table = file_jobs.edge_table_from_files(spark, paths, "edges_of_test_files")
        key = lambda r: tuple((x is None, x or 0) for x in r)
        want = [(1, 2), (1, 2), (7, None), (None, None), (-3, 4), (None, None)]
        assert sorted(map(tuple, table.collect()), key=key) == sorted(want, key=key)


def test_first_rows_of_a_group_are_picked_before_the_shuffle(spark):
    df = spark.range(0, 10_000, 1, 8).selectExpr("id % 3 AS g", "id AS v")
    picked = first_n(df, ["g"], ["v"], 2)
    assert sorted(map(tuple, picked.collect())) == [(0, 0), (0, 3), (1, 1), (1, 4), (2, 2), (2, 5)]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial")  # the partial limit feeds the exchange


def test_unchanged_days_keep_their_files_and_no_load_counts_twice(spark):
    day = lambda d: datetime.datetime(2026, 3, d, 12)
    rows = [(1, 9, day(1), 0), (2, 9, day(1), 0), (1, 9, day(2), 0), (1, 9, day(5), 0), (4, 9, day(1), 1), (None, 9, day(5), 1)]
    edges = spark.createDataFrame(rows, "node long, link long, observed_at timestamp, batch_no int")
    table = DayTable(spark, work_dir(spark, "test-days"))
    daily_jobs.take_in_edges(table, edges, [0])
    first = table.versions()
    # An update that stopped before it was recorded leaves files that nobody reads.
    spark.createDataFrame([(9, 99, 99, datetime.date(2026, 3, 1))], "id long, total long, change long, day date").write.partitionBy("day").parquet(
        join_path(table.root, "data", "run=stopped"))
    daily_jobs.take_in_edges(table, edges, [1])
    second = table.versions()
    assert table.loads() == {0, 1}
    assert {d.day for d in first if first[d] != second[d]} == {1, 2}
    got = sorted((r.day.day, r.id, r.total, r.change) for r in table.read(daily_jobs.DEGREE_COLUMNS).collect())
    assert got == [(1, 9, 3, 3), (2, 9, 1, -2), (5, 9, 1, 1)]


def test_centres_that_follow_the_points_equal_a_plain_run_after_a_stop(spark):
    pick = random.Random(2)
    rows = [(pick.uniform(0, 9), pick.uniform(0, 9), datetime.datetime(2026, 3, 1 + i % 3, i % 24)) for i in range(300)]
    rows += [(None, 1.0, rows[0][2]), (float("nan"), 1.0, rows[0][2]), (float("inf"), 1.0, rows[0][2])]
    cents = [(0, (1.0, 1.0)), (1, (8.0, 8.0)), (2, (500.0, 500.0))]
    points = spark.createDataFrame(rows, "x double, y double, recorded_at timestamp").repartition(3)
    folder = work_dir(spark, "test-centres")
    daily_jobs.follow_points(points, cents, folder, days=2)
    got = {(r.day.day, r.cid): tuple(r)[2:] for r in daily_jobs.follow_points(points, cents, folder).collect()}
    place, received = dict(cents), {cid: [] for cid, _ in cents}
    for day in (1, 2, 3):
        todays = [(x, y) for x, y, at in rows[:300] if at.day == day]
        near = [min(place, key=lambda c: ((x - place[c][0]) ** 2 + (y - place[c][1]) ** 2, c)) for x, y in todays]
        for cid in place:
            received[cid] += [p for p, c in zip(todays, near) if c == cid]
            if received[cid]:
                place[cid] = tuple(np.mean(received[cid], axis=0))
            assert got[day, cid] == pytest.approx((*place[cid], near.count(cid), len(received[cid])))
    assert len(got) == 9


def test_nearest_of_many_centroids(spark):
    pick = np.random.default_rng(4)
    cents = np.round(pick.uniform(0, 100, (20_000, 2)), 1)  # rounding makes ties
    points = np.concatenate([np.round(pick.uniform(0, 100, (400, 2)), 1), pick.normal(0, 1e5, (20, 2))])
    df = spark.createDataFrame([*map(tuple, points.tolist()), (None, 1.0), (float("nan"), 1.0)], "x double, y double")
    boxes = [(i, tuple(c)) for i, c in enumerate(cents.tolist())]
    got = {(r.x, r.y): (r._cid, r._d2) for r in nearest.with_nearest(df, ["x", "y"], boxes).collect()}
    for p in points:
        squares = (p[0] - cents[:, 0]) ** 2 + (p[1] - cents[:, 1]) ** 2
        assert got[tuple(p.tolist())] == (squares.argmin(), squares.min())
    assert got[None, 1.0] == (None, None)
    assert cluster_jobs.C.step(df, boxes).agg({"n": "sum"}).first()[0] == 420


def test_one_piece_of_a_partition_is_read_alone(spark, data_root):
    pieces = network_jobs.partition_export(spark, os.path.join(data_root, "odd"))
    label = pieces.where("label IS NOT NULL").first().label
    one = pieces.where(f"label = {label}")
    assert one.where("own").count() > 0 and len(one.inputFiles()) > 0
    assert "PartitionFilters: [isnotnull(label" in one._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("script, job", [
    (sql_scripts.components, graph_jobs.weakly_connected_components),
    (sql_scripts.unbounded_partition, graph_jobs.bfs_partition_unbounded),
    (sql_scripts.weighted_paths, graph_jobs.weighted_shortest_paths),
])
def test_scripts_agree_with_the_jobs(spark, data_root, script, job):
    path = os.path.join(data_root, "odd")
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, script(spark, path).collect()), key=key) == sorted(map(tuple, job(spark, path).collect()), key=key)


def test_components_script_does_not_follow_every_edge_in_every_round(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sql_scripts, "work_dir", lambda *_: str(tmp_path / "work"))
    rows = [(i, j) for i in range(60) for j in range(i)] + [(i, i + 1) for i in range(100, 140)] + [(200, 200), (None, 1)]
    edges = spark.createDataFrame(rows, "node long, link long")
    got = sql_scripts._run(spark, sql_scripts.COMPONENTS_SCRIPT, edges).collect()
    assert {r.id: r.component for r in got} == {i: 59 for i in range(60)} | {i: 140 for i in range(100, 141)} | {200: 200}
    assert spark.read.parquet(str(tmp_path / "work" / "pairs")).count() <= 2 * len(got)

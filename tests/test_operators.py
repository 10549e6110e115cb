"""Operators on small inputs built here, including odd rows (NULLs, copies,
self-loops, ties), against hand-worked answers or brute-force versions."""

from __future__ import annotations

import heapq
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import adjacency as A
from tessera.operators import aggregates as AG
from tessera.operators import approx as AP
from tessera.operators import clustering as C
from tessera.operators import degrees as D
from tessera.operators import pregel as P
from tessera.operators import relational as R
from tessera.operators import traversal as T
from tessera.session import work_dir


def edges_df(spark, pairs, weighted=False):
    if weighted:
        return spark.createDataFrame(pairs, "node bigint, link bigint, weight int")
    return spark.createDataFrame(pairs, "node bigint, link bigint")


def src_dst(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id bigint")


# ------------------------------------------------------------------ k-means


def test_point_counts_once(spark):
    pts = spark.createDataFrame([(1.0, 0.0), (9.0, 0.0)], "x double, y double")
    rows = {r.cid: (r.x, r.y, r.n) for r in C.step(pts, [(0, (0.0, 0.0)), (1, (10.0, 0.0))]).collect()}
    assert rows == {0: (1.0, 0.0, 1), 1: (9.0, 0.0, 1)}


def test_tie_goes_to_smallest_cid_and_empty_cluster_vanishes(spark):
    pts = spark.createDataFrame([(1.0, 0.0), (None, 1.0), (float("nan"), 0.0)], "x double, y double")
    rows = C.step(pts, [(1, (2.0, 0.0)), (0, (0.0, 0.0))]).collect()
    assert [(r.cid, r.x, r.y, r.n) for r in rows] == [(0, 1.0, 0.0, 1)]


def test_empty_centroid_set_is_rejected(spark):
    with pytest.raises(ValueError):
        C.collect_centroids(spark.createDataFrame([], "cid bigint, x double, y double"))


def test_unequal_batches_merge_to_true_mean(spark):
    parts = spark.createDataFrame([(1, 0, 3.0, 3, 3), (1, 1, 5.0, 1, 1)], "key int, batch int, total double, n long, rows long")
    assert AG.merge_partials(parts).first().avg == 2.0


def test_combined_step_equals_step_for_any_batches(spark):
    random.seed(3)
    rows = [(random.uniform(0, 10), random.uniform(0, 10), random.randrange(5)) for _ in range(300)]
    rows += [(None, 1.0, 0), (float("nan"), 2.0, 1), rows[0]]
    pts = spark.createDataFrame(rows, "x double, y double, batch int")
    cents = [(0, (2.0, 2.0)), (1, (8.0, 8.0)), (2, (2.0, 8.0))]
    a = sorted((r.cid, round(r.x, 9), round(r.y, 9), r.n) for r in C.step(pts, cents).collect())
    b = sorted((r.cid, round(r.x, 9), round(r.y, 9), r.n) for r in C.step_combined(pts, cents).collect())
    assert a == b


def _lloyd(points, cents, rounds=None, eps=None, max_rounds=100):
    cents = dict(cents)
    done = 0
    sizes = {}
    for r in range(rounds or max_rounds):
        groups = defaultdict(list)
        for p in points:
            best = min(cents, key=lambda c: (sum((a - b) ** 2 for a, b in zip(p, cents[c])), c))
            groups[best].append(p)
        new = {c: tuple(sum(v) / len(ps) for v in zip(*ps)) for c, ps in groups.items()}
        sizes = {c: len(ps) for c, ps in groups.items()}
        moved = max(math.dist(cents[c], new[c]) for c in new)
        vanished = len(new) < len(cents)
        cents, done = new, r + 1
        if eps is not None and moved <= eps and not vanished:
            break
    return cents, sizes, done


def test_until_converged_matches_brute_force(spark):
    random.seed(5)
    pts = [(random.gauss(c, 0.7), random.gauss(c, 0.7)) for c in (0, 5, 10) for _ in range(60)]
    init = [(0, pts[0]), (1, pts[1]), (2, pts[2]), (3, (100.0, 100.0))]
    df = spark.createDataFrame(pts, "x double, y double")
    res = C.kmeans(df, init, 100, eps=1e-9)
    want, sizes, rounds = _lloyd(pts, init, eps=1e-9)
    assert res.rounds == rounds
    assert res.sizes == sizes
    for cid, pos in res.centroids:
        assert math.dist(pos, want[cid]) < 1e-9


def test_kmeans_restart_resumes_from_last_round(spark):
    random.seed(9)
    pts = [(random.uniform(0, 20), random.uniform(0, 20)) for _ in range(200)]
    df = spark.createDataFrame(pts, "x double, y double")
    init = [(i, pts[i]) for i in range(6)]
    state = work_dir(spark, "test-kmeans-restart")
    first = C.kmeans(df, init, 5, state_dir=state, stop_after=2)
    assert first.rounds == 2
    resumed = C.kmeans(df, init, 5, state_dir=state)
    straight = C.kmeans(df, init, 5)
    assert resumed.rounds == 5 and resumed.sizes == straight.sizes
    for (c1, p1), (c2, p2) in zip(resumed.centroids, straight.centroids):
        assert c1 == c2 and math.dist(p1, p2) < 1e-9
    again = C.kmeans(df, init, 5, state_dir=state)
    assert again.rounds == 5


def test_array_kmeans_matches_brute_force(spark):
    random.seed(11)
    vecs = [tuple(random.gauss(0, 1) for _ in range(6)) for _ in range(80)]
    rows = [(i, list(v)) for i, v in enumerate(vecs)] + [(100, None), (101, [1.0, float("nan")] + [0.0] * 4), (102, [1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    valid, dim = C.valid_vectors(df)
    assert dim == 6 and valid.count() == 80
    init = [(i, vecs[i]) for i in range(4)]
    res = C.kmeans_arrays(valid, init, dim, rounds=3)
    want, sizes, _ = _lloyd(vecs, init, rounds=3)
    assert res.sizes == sizes
    for cid, pos in res.centroids:
        assert math.dist(pos, want[cid]) < 1e-9


def test_cluster_cost_keeps_empty_centroids(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0)], "x double, y double")
    rows = {r.cid: r for r in C.cluster_cost(pts, [(0, (1.0, 0.0)), (1, (50.0, 50.0))]).collect()}
    assert (rows[0].n, rows[0].sse, rows[0].max_distance) == (2, 2.0, 1.0)
    assert (rows[1].n, rows[1].sse, rows[1].max_distance) == (0, 0.0, None)


def test_random_init_fit_and_choose_k_run_on_clear_clusters(spark):
    random.seed(2)
    pts = [(random.gauss(cx, 0.1), random.gauss(cy, 0.1)) for cx, cy in ((0, 0), (10, 0), (0, 10)) for _ in range(50)]
    df = spark.createDataFrame(pts, "x double, y double")
    fit = C.fit_random_init(df, k=3, seed=1, tol=0.0).collect()
    assert sum(r.n for r in fit) == 150
    # Settled: one more Lloyd step from the fitted centres leaves them in place.
    again = {r.cid: (r.x, r.y) for r in C.step(df, [(r.cid, (r.x, r.y)) for r in fit]).collect()}
    for r in fit:
        assert math.dist(again[r.cid], (r.x, r.y)) < 1e-6
    costs = {r.k: r.cost for r in C.choose_k(df, (2, 3, 4)).collect()}
    assert costs[3] < costs[2] / 10


# ------------------------------------------------------------------- graphs


def _bfs(edges, seeds, rounds=None):
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    depth = {s: 0 for s in seeds}
    label = {s: s for s in seeds}
    frontier = sorted(seeds)
    r = 0
    while frontier and (rounds is None or r < rounds):
        offers = defaultdict(list)
        for v in frontier:
            for w in out[v]:
                if w not in depth:
                    offers[w].append(label[v])
        for w, ls in offers.items():
            depth[w], label[w] = r + 1, max(ls)
        frontier = list(offers)
        r += 1
    return {v: (label[v], depth[v]) for v in depth}


def test_bfs_ties_go_to_the_largest_seed(spark):
    res = T.bfs(src_dst(spark, [(1, 3), (2, 3)]), ids(spark, [1, 2]), work_dir(spark, "t"), 8)
    assert {r.id: (r.label, r.depth) for r in res.collect()}[3] == (2, 1)


def test_bfs_nearer_seed_beats_larger(spark):
    res = T.bfs(src_dst(spark, [(1, 3), (9, 4), (4, 3)]), ids(spark, [1, 9]), work_dir(spark, "t"), 8)
    assert {r.id: (r.label, r.depth) for r in res.collect()}[3] == (1, 1)


def test_vertex_zero_and_direction(spark):
    e = src_dst(spark, [(0, 1), (2, 1)])
    verts = ids(spark, [0, 1, 2])
    res = T.bfs(e, ids(spark, [0]), work_dir(spark, "t"), 8)
    sizes = {r.label: r.size for r in T.partition_sizes(verts, res).collect()}
    assert sizes == {0: 2, -1: 1}


def test_round_cap_leaves_far_vertices_unassigned(spark):
    res = T.bfs(src_dst(spark, [(1, 2), (2, 3), (3, 4)]), ids(spark, [1]), work_dir(spark, "t"), 2)
    assert sorted(r.id for r in res.collect()) == [1, 2, 3]


def _random_graph(n, m, seed):
    random.seed(seed)
    return [(random.randrange(n), random.randrange(n)) for _ in range(m)]


def test_bfs_unbounded_and_restart_match_brute_force(spark):
    edges = _random_graph(60, 90, 4) + [(5, 5), (5, 5)]
    seeds = [0, 1, 2]
    e = src_dst(spark, edges)
    want = _bfs(edges, seeds)
    got = {r.id: (r.label, r.depth) for r in T.bfs(e, ids(spark, seeds), work_dir(spark, "t"), None).collect()}
    assert got == want
    state = work_dir(spark, "t")
    T.bfs(e, ids(spark, seeds), state, 6, stop_after=2)
    resumed = {r.id: (r.label, r.depth) for r in T.bfs(e, ids(spark, seeds), state, 6).collect()}
    assert resumed == _bfs(edges, seeds, 6)


def test_bfs_large_assigned_set_path_matches_brute_force(spark, monkeypatch):
    # Thresholds of zero force the partitioned assigned-set anti-join and its
    # periodic rebuild, which real data only reaches at millions of vertices.
    monkeypatch.setattr(T, "BROADCAST_FRONTIER_ROWS", 0)
    monkeypatch.setattr(T, "REBUILD_VISITED_EVERY", 2)
    edges = _random_graph(80, 110, 11) + [(3, 3), (4, 9), (4, 9)]
    seeds = [0, 1, 2]
    got = T.bfs(src_dst(spark, edges), ids(spark, seeds), work_dir(spark, "t"), None)
    assert {r.id: (r.label, r.depth) for r in got.collect()} == _bfs(edges, seeds)


def test_seeded_program_equals_frontier_loop(spark):
    edges = _random_graph(50, 80, 8)
    e = src_dst(spark, edges)
    verts = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    seeds = ids(spark, [0, 3, 7])
    prog = {r.id: r.label for r in P.seeded_partition_program(verts, T.simple_edges(e), seeds, 5).collect()}
    loop = {r.id: r.label for r in T.bfs(e, seeds, work_dir(spark, "t"), 5).collect()}
    assert {k: v for k, v in prog.items() if v is not None} == loop


def test_max_label_program(spark):
    e = src_dst(spark, [(3, 1), (1, 2), (4, 5)])
    verts = ids(spark, [1, 2, 3, 4, 5])
    got = {r.id: r.label for r in P.max_label_program(verts, e, 5).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 4: 4, 5: 5}


def _dijkstra(edges, source, max_edges=None):
    if max_edges is not None:
        dist = {source: 0}
        for _ in range(max_edges):
            new = dict(dist)
            for s, d, w in edges:
                if s in dist and dist[s] + w < new.get(d, math.inf):
                    new[d] = dist[s] + w
            dist = new
        return dist
    out = defaultdict(list)
    for s, d, w in edges:
        out[s].append((d, w))
    dist, heap = {}, [(0, source)]
    while heap:
        d, v = heapq.heappop(heap)
        if v in dist:
            continue
        dist[v] = d
        for w, c in out[v]:
            if w not in dist:
                heapq.heappush(heap, (d + c, w))
    return dist


def test_cheaper_longer_path_needs_more_edges(spark):
    e = edges_df(spark, [(1, 3, 9), (1, 2, 1), (2, 3, 1)], weighted=True)
    one = {r.id: r.distance for r in T.weighted_distances(e, 1, 1).collect()}
    two = {r.id: r.distance for r in T.weighted_distances(e, 1, 2).collect()}
    assert one[3] == 9 and two[3] == 2


def test_weighted_distances_match_dijkstra(spark):
    random.seed(21)
    edges = [(random.randrange(40), random.randrange(40), random.randint(1, 99)) for _ in range(160)]
    rows = edges + [(None, 3, 4), (3, None, 4), (4, 5, None)]
    e = edges_df(spark, rows, weighted=True)
    src = T.most_active_source(e)
    got = {r.id: r.distance for r in T.weighted_distances(e, src).collect()}
    assert got == _dijkstra(edges, src)
    got5 = {r.id: r.distance for r in T.weighted_distances(e, src, 5).collect()}
    assert got5 == _dijkstra(edges, src, 5)


def test_weighted_distances_merging_parts_match_dijkstra(spark, monkeypatch):
    # A tiny state limit switches to the partitioned distance parts mid-run,
    # and merging after every second round exercises their rebuild; real data
    # reaches both only at millions of vertices.
    monkeypatch.setattr(T, "SMALL_STATE_ROWS", 5)
    monkeypatch.setattr(T, "REBUILD_VISITED_EVERY", 2)
    random.seed(5)
    edges = [(random.randrange(60), random.randrange(60), random.randint(1, 50)) for _ in range(200)]
    e = edges_df(spark, edges + [(7, 7, 1), (8, 9, 3), (8, 9, 2)], weighted=True)
    src = T.most_active_source(e)
    want = _dijkstra(edges + [(8, 9, 3), (8, 9, 2)], src)
    assert {r.id: r.distance for r in T.weighted_distances(e, src).collect()} == want


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: max(vs) for vs in groups.values() for v in vs}


def test_components_match_union_find(spark):
    edges = _random_graph(300, 220, 13) + [(1000, 1000), (0, 0)]
    rows = edges + [(None, 1), (2, None)]
    got = {r.id: r.component for r in T.connected_components(edges_df(spark, rows)).collect()}
    assert got == _components(edges)


def test_edge_cut_counts(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, -1)], "id bigint, label bigint")
    e = src_dst(spark, [(1, 2), (1, 2), (2, 3), (3, 3)])
    got = {r.label: (r.internal, r.leaving) for r in T.edge_cut(e, labels).collect()}
    assert got == {1: (2, 1), -1: (1, 0)}


# ------------------------------------------------------------------ degrees


def test_multigraph_in_degree(spark):
    e = edges_df(spark, [(1, 2), (1, 2), (2, 2), (None, 2), (5, None)])
    assert [(r.id, r.total) for r in D.in_degree(e).collect()] == [(2, 3)]


def test_rank_positions_span_partitions(spark):
    rows = [(i, (i * 7919) % 13) for i in range(500)]
    deg = spark.createDataFrame(rows, "id bigint, total bigint").repartition(7)
    got = [(r.rank, r.id) for r in D.ranked_with_position(deg).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_vertex_degrees_count_self_loops_both_ways(spark):
    got = {r.id: (r.out_edges, r.in_edges) for r in D.vertex_degrees(edges_df(spark, [(1, 1), (1, 2), (None, 2)])).collect()}
    assert got == {1: (2, 1), 2: (0, 1)}


# ---------------------------------------------------------------- relational


def test_many_to_many_join(spark):
    emp = spark.createDataFrame([("a", 1, None), ("b", 1, "x"), ("c", 2, None), ("d", None, None)], "ename string, dno int, address string")
    dep = spark.createDataFrame([("p", 1), ("q", 1), ("r", 3), ("s", None)], "dname string, dno int")
    assert R.employee_department_pairs(emp, dep).count() == 4
    orphans = sorted((r.ename, r.reason) for r in R.orphan_employees(emp, dep).collect())
    assert orphans == [("c", "unknown_dno"), ("d", "null_dno")]


def test_upsert_latest_line_wins(spark):
    cur = spark.createDataFrame([(1, [2]), (1, [2]), (3, [])], "id bigint, adjacent array<bigint>")
    upd = spark.createDataFrame(
        [(1, [5], ("f", 2)), (1, [6], ("f", 10)), (4, [1], ("a", 1))],
        "id bigint, adjacent array<bigint>, version struct<file_name:string,line_no:bigint>",
    )
    got = {r.id: r.adjacent for r in A.upsert(cur, upd).collect()}
    assert got == {1: [6], 3: [], 4: [1]}


# ------------------------------------------------------------------- approx


def test_approximate_summaries_within_bounds(spark):
    random.seed(1)
    rows = [(random.randrange(2000), random.choice([3, 3, 3, random.randrange(3000)])) for _ in range(20000)]
    e = edges_df(spark, rows)
    exact_v = len({v for r in rows for v in r})
    est = AP.distinct_vertices(e).first().vertices
    assert abs(est - exact_v) <= 0.05 * exact_v
    indeg = defaultdict(int)
    for _, t in rows:
        indeg[t] += 1
    vals = sorted(indeg.values())
    n = len(vals)
    for r in AP.in_degree_quantiles(e).collect():
        positions = [i + 1 for i, v in enumerate(vals) if v == r.in_degree]
        assert any(abs(p - r.q * n) <= 0.01 * n + 1 for p in positions)
    heavy = {r.id for r in AP.heavy_targets(e).collect()}
    assert heavy == {v for v, c in indeg.items() if c >= 0.01 * len(rows)}


def test_hop_distance_program_matches_bfs(spark):
    edges = _random_graph(70, 120, 17)
    e = src_dst(spark, edges)
    verts = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    got = {r.id: r.distance for r in P.hop_distance_program(verts, e, 0, 20).collect() if r.distance is not None}
    assert got == {v: d for v, (_, d) in _bfs(edges, [0]).items()}


def test_key_median_rank_bound(spark):
    random.seed(4)
    rows = [(k, random.choice([random.uniform(-5, 5), None, float("nan")])) for k in (1, 2, 3) for _ in range(400)]
    rows += [(4, None)]
    got = {r.key: r.median for r in AP.key_median(spark.createDataFrame(rows, "key int, value double")).collect()}
    assert set(got) == {1, 2, 3}
    for k, m in got.items():
        vals = sorted(v for kk, v in rows if kk == k and v is not None and not math.isnan(v))
        n = len(vals)
        assert any(abs((i + 1) - n / 2) <= 0.01 * n + 1 for i, v in enumerate(vals) if v == m)


def test_sampled_step_with_whole_sample_is_the_step(spark):
    random.seed(6)
    pts = spark.createDataFrame([(random.uniform(0, 9), random.uniform(0, 9)) for _ in range(200)], "x double, y double")
    cents = [(0, (2.0, 2.0)), (1, (7.0, 7.0))]
    full = sorted((r.cid, round(r.x, 9), r.n) for r in C.step(pts, cents).collect())
    sampled = sorted((r.cid, round(r.x, 9), r.n) for r in C.sampled_step(pts, cents, fraction=1.0).collect())
    assert full == sampled


def test_silhouette_equals_the_evaluator_of_spark_ml(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator

    pick = random.Random(3)
    rows = [(pick.gauss(3 * (i % 5), 1), pick.gauss(i % 2, 1), i % 5) for i in range(300)] + [(50.0, 50.0, 9), (1.0, 1.0, 7), (1.0, 1.0, 7)]
    df = C._features(spark.createDataFrame(rows, "x double, y double, prediction int"), ("x", "y"))
    assert C.silhouette(df) == pytest.approx(ClusteringEvaluator().evaluate(df), abs=1e-9)
    assert C.silhouette(df.where("prediction = 1")) is None

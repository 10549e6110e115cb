"""Iterative graph jobs on edge DataFrames: seeded breadth-first partitioning,
hop and weighted shortest paths, and connected components.

Every loop works on edge rows, never on collected neighbour lists, and sends
only from the vertices that changed in the previous round (the frontier).  A
round joins the frontier to the edges (broadcasting the frontier when a count
shows it is small, so the edges are not shuffled), keeps one candidate per
target by aggregation (map-side combined, so a vertex that receives a tenth of
all edges is not a hot task), and removes vertices that already have a value.
Round state is written to a folder or checkpointed, which cuts the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.operators.state import CommitLog
from tessera.sources.sinks import materialize

# A frontier with at most this many rows is broadcast to the edge join.
BROADCAST_FRONTIER_ROWS = 2_000_000
# A large assigned-vertex set is kept as cached parts hash-partitioned by id, so
# the per-round anti-join does not shuffle it; after this many parts it is
# rebuilt from the round folders to keep the plan small.
REBUILD_VISITED_EVERY = 10
# Weighted distances of at most this many reached vertices are kept as one
# table rewritten each round; larger ones as id-partitioned parts.
SMALL_STATE_ROWS = 2_000_000


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_FRONTIER_ROWS else df


def simple_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct (src, dst) pairs without self-loops: what reachability needs."""
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .distinct()
    )


def smallest_ids(ids: DataFrame, n: int = 10, col: str = "id") -> DataFrame:
    """The ``n`` smallest distinct ids (a top-n: each task keeps only n)."""
    return ids.select(col).distinct().orderBy(col).limit(n).select(F.col(col).alias("id"))


def seed_state(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """(id, label, depth): a seed has its own id at depth 0, others NULLs."""
    s = seeds.select("id", F.col("id").alias("label"), F.lit(0).alias("depth"))
    return vertices.select("id").join(s, "id", "left")


def bfs(
    edges: DataFrame,
    seeds: DataFrame,
    state_dir: str,
    rounds: int | None = 8,
    tie: str = "max",
    stop_after: int | None = None,
) -> DataFrame:
    """Multi-source breadth-first search along directed ``src -> dst`` edges.

    Returns (id, label, depth) for every reached vertex: depth is the fewest
    edges from any seed and label the largest (``tie="max"``) or smallest seed
    id among the seeds at that depth.  A label never changes once set.
    ``rounds=None`` runs until the frontier is empty.  Round ``r`` writes the
    vertices it assigned to ``state_dir``; the state after round ``r`` is the
    union of rounds 0..r, and a run resumes after the last committed round
    (see :class:`~tessera.operators.state.CommitLog`).
    ``stop_after`` interrupts the run after that round.

    The anti-join that drops already-assigned targets broadcasts the assigned
    set while a running count shows it is small; beyond that the set is kept
    as cached parts hash-partitioned by id, in the same layout as the
    per-target aggregation of the offers, so only new candidates shuffle."""
    spark = edges.sparkSession
    log = CommitLog(spark, state_dir, "round")
    pick = F.max if tie == "max" else F.min
    # A folder may hold more rounds than this run asks for.
    runs = {r: run for r, run in log.runs().items() if rounds is None or r <= rounds}
    size = None
    if not runs:
        start = seeds.select("id", F.col("id").alias("label"), F.lit(0).alias("depth")).distinct()
        runs[0], size = _write_counted(log, 0, start)
        log.commit(0, runs[0])
    e = simple_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def by_id(df: DataFrame) -> DataFrame:
        return df.select("id").repartition(n_parts, "id").persist(StorageLevel.MEMORY_AND_DISK)

    r = max(runs)
    assigned = size if size is not None else log.read_runs(runs, r).count()
    parts: list[DataFrame] | None = None
    try:
        while (rounds is None or r < rounds) and (stop_after is None or r < stop_after):
            frontier = spark.read.parquet(log.attempt_path(r, runs[r]))
            if size is None:
                size = frontier.count()
            if size == 0:
                break
            f = _maybe_broadcast(frontier.select(F.col("id").alias("src"), "label"), size)
            offers = e.join(f, "src").groupBy(F.col("dst").alias("id")).agg(pick("label").alias("label"))
            if assigned <= BROADCAST_FRONTIER_ROWS:
                visited = F.broadcast(log.read_runs(runs, r).select("id"))
            else:
                if parts is None:
                    parts = [by_id(log.read_runs(runs, r))]
                visited = parts[0]
                for p in parts[1:]:
                    visited = visited.unionByName(p)
            new = offers.join(visited, "id", "left_anti").select("id", "label", F.lit(r + 1).alias("depth"))
            runs[r + 1], size = _write_counted(log, r + 1, new)
            log.commit(r + 1, runs[r + 1])
            r += 1
            assigned += size
            if parts is not None and len(parts) >= REBUILD_VISITED_EVERY:
                for p in parts:
                    p.unpersist()
                parts = [by_id(log.read_runs(runs, r))]
            elif parts is not None:
                parts.append(by_id(spark.read.parquet(log.attempt_path(r, runs[r]))))
        return log.read_runs(runs, r).select("id", "label", "depth")
    finally:
        e.unpersist()
        for p in parts or []:
            p.unpersist()


def _write_counted(log: CommitLog, k: int, df: DataFrame) -> tuple[str, int]:
    """Write an attempt and count its rows in the same job (an observed
    metric), so the loop needs no separate count of the next frontier."""
    obs = Observation(f"rows_{k}")
    run = log.write(k, df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return run, int(obs.get["rows"])


def per_vertex(vertices: DataFrame, reached: DataFrame) -> DataFrame:
    """Every vertex with its label and depth, NULL where unreached."""
    return vertices.select("id").join(reached.select("id", "label", "depth"), "id", "left")


def partition_sizes(vertices: DataFrame, reached: DataFrame) -> DataFrame:
    """(label, size) per label, with label -1 for unassigned vertices (present
    only when some are)."""
    return (
        vertices.select("id")
        .join(reached.select("id", "label"), "id", "left")
        .groupBy(F.coalesce("label", F.lit(-1)).cast("bigint").alias("label"))
        .agg(F.count(F.lit(1)).alias("size"))
    )


def edge_cut(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source label: edges whose target has the same label (internal) and
    the others (leaving).  ``labels`` is (id, label) with no NULL labels; it is
    computed first, so that the joins can split busy vertices."""
    labels = materialize(labels)
    a = labels.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    b = labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    j = edges.join(a, "src", "left").join(b, "dst", "left")
    same = F.coalesce(F.col("src_label") == F.col("dst_label"), F.lit(False))
    return j.groupBy(F.col("src_label").alias("label")).agg(
        F.count_if(same).alias("internal"), F.count_if(~same).alias("leaving")
    )


def most_active_source(edges: DataFrame, src: str = "node", dst: str = "link") -> int:
    """The source with the most rows having both endpoints, smallest id on a tie."""
    row = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(src)
        .count()
        .orderBy(F.col("count").desc(), F.col(src).asc())
        .first()
    )
    if row is None:
        raise ValueError("no edges")
    return int(row[src])


def weighted_distances(
    edges: DataFrame, source: int, max_edges: int | None = None, src="node", dst="link", weight="weight"
) -> DataFrame:
    """(id, distance): least total weight from ``source`` over directed paths
    (with at most ``max_edges`` edges when given), by frontier Bellman-Ford.
    Round k relaxes only the vertices that improved in round k-1, using their
    round k-1 distances, so a bounded run is exact for paths of <= k edges.

    While a running count keeps the reached vertices under
    ``SMALL_STATE_ROWS``, each round merges its improvements into one
    checkpointed distance table.  Beyond that a round writes only its
    improved vertices: the distances are the per-id minimum over the rounds'
    improvements, kept as cached parts hash-partitioned by id in the layout of
    the per-target minimum of the offers, so comparing offers with current
    distances shuffles only the offers and the large table is never rewritten.
    Parts are merged into one every ``REBUILD_VISITED_EVERY`` rounds to keep
    the plan small."""
    spark = edges.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & F.col(weight).isNotNull())
        .where(F.col(src) != F.col(dst))
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.min(weight).cast("bigint").alias("w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def by_id(df: DataFrame) -> DataFrame:
        return df.repartition(n_parts, "id").persist(StorageLevel.MEMORY_AND_DISK)

    def current(parts: list[DataFrame]) -> DataFrame:
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.groupBy("id").agg(F.min("distance").alias("distance"))

    dist = spark.createDataFrame([(int(source), 0)], "id bigint, distance bigint")
    frontier, parts = dist, None
    try:
        size, reached, k = 1, 1, 0
        while size > 0 and (max_edges is None or k < max_edges):
            f = _maybe_broadcast(frontier.select(F.col("id").alias("src"), F.col("distance").alias("d")), size)
            cand = w.join(f, "src").groupBy(F.col("dst").alias("id")).agg(F.min(F.col("d") + F.col("w")).alias("nd"))
            obs = Observation(f"improved_{k}")
            frontier = (
                cand.join(dist if parts is None else current(parts), "id", "left")
                .where(F.col("distance").isNull() | (F.col("nd") < F.col("distance")))
                .observe(
                    obs,
                    F.count(F.lit(1)).alias("rows"),
                    F.coalesce(F.sum(F.col("distance").isNull().cast("long")), F.lit(0)).alias("new"),
                )
                .select("id", F.col("nd").alias("distance"))
                .checkpoint()
            )
            size, reached, k = int(obs.get["rows"]), reached + int(obs.get["new"]), k + 1
            if not size:
                break
            if parts is None and reached <= SMALL_STATE_ROWS:
                dist = (
                    dist.join(frontier.withColumnRenamed("distance", "nd"), "id", "full")
                    .select("id", F.coalesce("nd", "distance").alias("distance"))
                    .checkpoint()
                )
            elif parts is None:
                parts = [by_id(dist), by_id(frontier)]
            elif len(parts) >= REBUILD_VISITED_EVERY:
                merged = by_id(current([*parts, frontier]).checkpoint())
                for p in parts:
                    p.unpersist()
                parts = [merged]
            else:
                parts.append(by_id(frontier))
        return dist if parts is None else current(parts).checkpoint()
    finally:
        w.unpersist()
        for p in parts or []:
            p.unpersist()


# ------------------------------------------------------- connected components


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    # Checkpointed before the join, so that adaptive execution can split a vertex
    # with very many edges over several tasks; it does not split a join whose
    # other side is still an aggregate on the same key.
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    o = e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(F.col("u") != F.col("v"))
    m = o.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    j = o.join(m, "u")
    leaves = j.where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest id: each
    larger end ``a`` has one edge and no centre ``b`` is itself a larger end.
    Neither contraction changes such an edge set, so the loop can stop."""
    leaves = e.groupBy("a").agg(F.count(F.lit(1)).alias("k"))
    branching = leaves.where(F.col("k") > 1).select("a")
    chained = e.select(F.col("b").alias("a")).distinct().join(leaves.select("a"), "a", "left_semi")
    return branching.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    """(id, component) over undirected edges; component = the largest id in it.

    Alternating large-star and small-star contraction (Kiveris et al., 2014)
    converges in a logarithmic number of rounds rather than the graph's
    diameter.  It is run on negated ids, so its smallest-id stars become
    largest-id components.  The edge set is checkpointed every round; the loop
    ends as soon as it is a forest of stars, which no further round changes."""
    counted = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    vertices = counted.select(F.explode(F.array(src, dst)).alias("id")).distinct()
    e = (
        counted.where(F.col(src) != F.col(dst))
        .select((-F.col(src)).alias("a"), (-F.col(dst)).alias("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    rep = (
        e.select(F.col("a").alias("u"), F.col("b").alias("v"))
        .unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        .groupBy("u")
        .agg(F.least(F.min("v"), F.col("u")).alias("m"))
        .select((-F.col("u")).alias("id"), (-F.col("m")).alias("component"))
    )
    return vertices.join(rep, "id", "left").select("id", F.coalesce("component", "id").alias("component"))

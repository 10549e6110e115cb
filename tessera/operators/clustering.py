"""K-means from caller-given centroids, and helpers around it.

Points are rows with coordinate columns (``x, y`` by default, any number of
dimensions) or one array column.  Rows with a NULL or NaN coordinate take no
part.  Each point goes to the nearest centroid by Euclidean distance, the
smallest ``cid`` winning a tie; empty clusters vanish.  Centroid lists are
size-checked and collected to the driver; short ones are compiled into the
assignment expression and long ones sent to the tasks as a search structure, so
assignment is a projection (no shuffle, no join) and each step's only exchange
carries one partial sum per cluster and task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import nearest
from tessera.operators.state import CommitLog

Centroids = list[tuple[int, tuple[float, ...]]]


def collect_centroids(centroids: DataFrame, coords: Sequence[str] = ("x", "y")) -> Centroids:
    """The centroid rows as a driver-side list ordered by ``cid``, after checking
    that the set is neither empty nor larger than ``MAX_CENTROIDS``."""
    rows = centroids.select("cid", *coords).orderBy("cid").limit(G.MAX_CENTROIDS + 1).collect()
    if not rows:
        raise ValueError("the centroid set is empty")
    if len(rows) > G.MAX_CENTROIDS:
        raise ValueError(f"more than {G.MAX_CENTROIDS} centroids; not a centroid list")
    return [(int(r["cid"]), tuple(float(r[c]) for c in coords)) for r in rows]


def centroid_set(centroid_sets: DataFrame, name: str) -> DataFrame:
    """The rows of one named list in a table of centroid lists."""
    return centroid_sets.where(F.col("set_name") == name).select("cid", "x", "y")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a loop input that has fewer partitions than the cluster has
    cores (a few large files), so every round uses every core; inputs that
    already have enough partitions are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def valid_points(points: DataFrame, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    return points.where(G.valid_point(*[F.col(c) for c in coords]))


def assign(points: DataFrame, cents: Centroids, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """``points`` plus ``cid`` and ``distance`` of the nearest centroid (NULL
    for a point with a NULL or NaN coordinate)."""
    if len(cents) > G.COMPILED_CENTROIDS:
        near = nearest.with_nearest(points, list(coords), cents)
    else:
        G.prefer_compiled_code(points.sparkSession)
        near = G.with_nearest(points, list(coords), cents)
    return near.withColumn("cid", F.col("_cid")).withColumn("distance", F.sqrt("_d2")).drop("_cid", "_d2")


def step(points: DataFrame, cents: Centroids, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """One Lloyd step over valid points: (cid, coords..., n) of non-empty clusters."""
    a = assign(valid_points(points, coords), cents, coords)
    return a.groupBy("cid").agg(*[F.avg(c).alias(c) for c in coords], F.count(F.lit(1)).alias("n"))


def batch_partials(
    points: DataFrame, cents: Centroids, batch: str = "batch", coords: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Per (batch, cid): n and the coordinate sums ``sum_<c>``.  Each point
    counts once, toward its one nearest centroid."""
    a = assign(valid_points(points, coords), cents, coords)
    return a.groupBy(batch, "cid").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in coords]
    )


def merge_batch_partials(partials: DataFrame, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Add the partial sums and counts per cluster and divide once."""
    m = partials.groupBy("cid").agg(F.sum("n").alias("n"), *[F.sum(f"sum_{c}").alias(f"s_{c}") for c in coords])
    return m.select("cid", *[(F.col(f"s_{c}") / F.col("n")).alias(c) for c in coords], F.col("n").cast("bigint"))


def step_combined(points: DataFrame, cents: Centroids, batch: str = "batch", coords=("x", "y")) -> DataFrame:
    """The same step as :func:`step`, computed from per-batch partial sums."""
    return merge_batch_partials(batch_partials(points, cents, batch, coords), coords)


def _rows_to_centroids(rows, coords) -> tuple[Centroids, dict[int, int]]:
    cents = [(int(r["cid"]), tuple(float(r[c]) for c in coords)) for r in sorted(rows, key=lambda r: r["cid"])]
    sizes = {int(r["cid"]): int(r["n"]) for r in rows}
    return cents, sizes


@dataclass
class KMeansResult:
    centroids: Centroids
    sizes: dict[int, int]
    rounds: int

    def to_frame(self, spark: SparkSession, coords: Sequence[str] = ("x", "y"), with_rounds: bool = False) -> DataFrame:
        schema = "cid bigint, " + ", ".join(f"{c} double" for c in coords) + ", n bigint"
        rows = [(cid, *pos, self.sizes[cid]) for cid, pos in self.centroids]
        df = spark.createDataFrame(rows, schema)
        return df.withColumn("rounds", F.lit(self.rounds).cast("int")) if with_rounds else df


def kmeans(
    points: DataFrame,
    cents: Centroids,
    rounds: int = 5,
    coords: Sequence[str] = ("x", "y"),
    state_dir: str | None = None,
    stop_after: int | None = None,
    eps: float | None = None,
) -> KMeansResult:
    """Up to ``rounds`` Lloyd steps from ``cents``; each centroid keeps its cid.

    With ``state_dir`` every round's centroids are saved and committed, and a
    run resumes after the last committed round.  ``stop_after`` ends the run
    early after that round (an interruption, for testing restarts).  With
    ``eps`` the run stops once no centroid moved more than ``eps`` and no
    cluster vanished in a round.  The points are persisted once; per round only
    the new centroids (one row per cluster) reach the driver."""
    spark = points.sparkSession
    log = CommitLog(spark, state_dir, "round") if state_dir else None
    start, sizes = 0, {}
    if log is not None:
        # The folder may hold more rounds than this run asks for.
        last = max((r for r in log.runs() if r <= rounds), default=None)
        if last is not None:
            rows = spark.read.parquet(log.path_of(last)).collect()
            cents, sizes = _rows_to_centroids(rows, coords)
            start = last
    if start >= rounds or (stop_after is not None and start >= stop_after):
        return KMeansResult(cents, sizes, start)
    data = spread(valid_points(points, coords).select(*coords)).persist(StorageLevel.MEMORY_AND_DISK)
    done = start
    try:
        for r in range(start + 1, rounds + 1):
            rows = step(data, cents, coords).collect()
            new, sizes = _rows_to_centroids(rows, coords)
            if log is not None:
                saved = spark.createDataFrame(
                    [(r, cid, *pos, sizes[cid]) for cid, pos in new],
                    "round_no int, cid bigint, " + ", ".join(f"{c} double" for c in coords) + ", n bigint",
                )
                log.commit(r, log.write(r, saved))
            old = dict(cents)
            moved = max((math.dist(old[cid], pos) for cid, pos in new), default=0.0)
            vanished = len(new) < len(cents)
            cents, done = new, r
            if eps is not None and moved <= eps and not vanished:
                break
            if stop_after is not None and r >= stop_after:
                break
    finally:
        data.unpersist()
    return KMeansResult(cents, sizes, done)


def cluster_cost(points: DataFrame, cents: Centroids, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Per centroid, empty ones included: n, sum of squared distances (0 if
    none) and the largest distance (NULL if none)."""
    spark = points.sparkSession
    a = assign(valid_points(points, coords), cents, coords)
    per = a.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.max("distance").alias("max_distance"),
    )
    ids = spark.createDataFrame([(cid,) for cid, _ in cents], "cid bigint")
    return ids.join(per, "cid", "left").select(
        "cid",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        "max_distance",
    )


def centroid_distances(points: DataFrame, cents: Centroids, coords: Sequence[str] = ("x", "y")) -> Column:
    """array<struct<cid, distance>> to every centroid, ordered by cid."""
    cols = [F.col(c) for c in coords]
    return F.array(
        *[
            F.struct(F.lit(cid).cast("bigint").alias("cid"), F.sqrt(G.squared_distance(cols, pos)).alias("distance"))
            for cid, pos in cents
        ]
    )


# ---------------------------------------------------------------- array points


def valid_vectors(vectors: DataFrame, col: str = "embedding", id_col: str = "vec_id") -> tuple[DataFrame, int]:
    """Vectors as ``array<double>`` that are non-NULL, free of NULL and NaN
    elements and as long as the first such vector by id; returns them with
    that length."""
    v = F.col(col).cast("array<double>")
    clean = vectors.select(id_col, v.alias("v")).where(
        F.col("v").isNotNull() & F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e))
    )
    first = clean.orderBy(id_col).select(F.size("v").alias("d")).limit(1).collect()
    if not first:
        raise ValueError("no valid vector")
    dim = int(first[0]["d"])
    return clean.where(F.size("v") == dim), dim


def kmeans_arrays(vectors: DataFrame, cents: Centroids, dim: int, rounds: int = 5) -> KMeansResult:
    """Lloyd steps on ``v array<double>`` rows; per round one aggregation with
    one sum per dimension and cluster."""
    G.prefer_compiled_code(vectors.sparkSession)
    data = spread(vectors.select("v")).persist(StorageLevel.MEMORY_AND_DISK)
    sizes: dict[int, int] = {}
    try:
        for _ in range(rounds):
            rows = (
                G.with_nearest(data, ["v"], cents, array=True)
                .select(F.col("_cid").alias("cid"), "v")
                .groupBy("cid")
                .agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col("v")[i]).alias(f"c{i}") for i in range(dim)])
                .collect()
            )
            rows = sorted(rows, key=lambda r: r["cid"])
            cents = [(int(r["cid"]), tuple(float(r[f"c{i}"]) for i in range(dim))) for r in rows]
            sizes = {int(r["cid"]): int(r["n"]) for r in rows}
    finally:
        data.unpersist()
    return KMeansResult(cents, sizes, rounds)


# ------------------------------------------------------- fitted (library) k-means


def _features(points: DataFrame, coords: Sequence[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(coords), outputCol="features").transform(valid_points(points, coords))


def fit_random_init(
    points: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 100, tol: float = 1e-6, coords=("x", "y")
) -> DataFrame:
    """k centres fitted by Spark ML's distributed k-means from randomly chosen
    starting points, iterated until the centres settle (``tol``) or ``max_iter``.
    Returns (cid, coords..., n)."""
    from pyspark.ml.clustering import KMeans

    feats = _features(points, coords).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="random").fit(feats)
        sizes = model.summary.clusterSizes
        centers = model.clusterCenters()
    finally:
        feats.unpersist()
    rows = [(i, *[float(v) for v in c], int(sizes[i])) for i, c in enumerate(centers) if sizes[i] > 0]
    schema = "cid bigint, " + ", ".join(f"{c} double" for c in coords) + ", n bigint"
    return points.sparkSession.createDataFrame(rows, schema)


def silhouette(assigned: DataFrame, coords: Sequence[str] = ("x", "y"), cluster: str = "prediction") -> float | None:
    """Mean silhouette of clustered points by squared Euclidean distance, as
    Spark ML's evaluator defines it; None for fewer than two clusters.  Mean
    distances to a cluster follow from its size and sums, one row per cluster."""
    square = sum(F.col(c) * F.col(c) for c in coords)
    sums = assigned.groupBy(cluster).agg(F.count(F.lit(1)), F.avg(square), *[F.avg(c) for c in coords]).collect()
    if len(sums) < 2:
        return None
    ids, n, squares, *means = np.array(sorted(map(tuple, sums)), float).T

    @F.pandas_udf("double")
    def score(own: pd.Series, *position: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(own), 4096):
            at = np.stack([p.to_numpy()[i : i + 4096] for p in position], axis=1)
            far = (at * at).sum(axis=1)[:, None] + squares - 2 * (at @ np.array(means))
            mine = np.searchsorted(ids, own.to_numpy()[i : i + 4096])
            rows = np.arange(len(mine))
            within = far[rows, mine] * n[mine] / np.maximum(n[mine] - 1, 1)
            far[rows, mine] = np.inf
            other = far.min(axis=1)
            larger = np.maximum(within, other)
            out.append(np.where((n[mine] > 1) & (within != other), (other - within) / np.where(larger == 0, 1, larger), 0.0))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return assigned.select(score(cluster, *coords).alias("s")).agg(F.avg("s")).first()[0]


def choose_k(points: DataFrame, candidates: Sequence[int] = (2, 4, 8, 12, 24, 48, 96), seed: int = 7, coords=("x", "y")) -> DataFrame:
    """Clustering cost (within-cluster sum of squares) and silhouette for each
    candidate k, fitted with Spark ML's k-means|| initialisation.  The elbow of
    ``cost`` or the best ``silhouette`` suggests k."""
    from pyspark.ml.clustering import KMeans

    feats = _features(points, coords).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        for k in candidates:
            model = KMeans(k=k, seed=seed, maxIter=30).fit(feats)
            sil = silhouette(model.transform(feats), coords) if k > 1 else None
            out.append((int(k), float(model.summary.trainingCost), sil))
    finally:
        feats.unpersist()
    return points.sparkSession.createDataFrame(out, "k int, cost double, silhouette double")


def sampled_step(
    points: DataFrame, cents: Centroids, fraction: float = 0.1, seed: int = 7, coords=("x", "y")
) -> DataFrame:
    """One Lloyd step estimated from a Bernoulli sample of the valid points:
    (cid, coords..., n = sampled points, est_n = n scaled to the whole)."""
    sample = valid_points(points, coords).sample(withReplacement=False, fraction=fraction, seed=seed)
    return step(sample, cents, coords).withColumn("est_n", F.round(F.col("n") / F.lit(fraction)).cast("bigint"))

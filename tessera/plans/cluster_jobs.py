"""K-means jobs over ``plane_points`` and a named list of ``centroid_sets``.

Points with a NULL or NaN coordinate take no part; every other row counts,
copies and far outliers included.  A point goes to its nearest centroid, the
smallest cid winning a tie; a cluster that gets no point vanishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import joined
from tessera.functions.geometry import valid_point
from tessera.operators import clustering as C
from tessera.session import join_path, work_dir
from tessera.sources.sinks import materialize, write_lines
from tessera.sources.tables import read_table


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "plane_points")


def _centroids(spark: SparkSession, sf_dir: str, set_name: str) -> C.Centroids:
    return C.collect_centroids(C.centroid_set(read_table(spark, sf_dir, "centroid_sets"), set_name))


def _write_centroids(df: DataFrame, path: str) -> None:
    write_lines(df.orderBy("cid"), path, joined(",", F.col("x"), F.col("y")))


def kmeans_one_step(spark: SparkSession, sf_dir: str, set_name: str = "grid", out_dir: str | None = None) -> DataFrame:
    """One Lloyd step from the named centroid list; the new centroids are
    written as ``x,y`` lines."""
    out_dir = out_dir or work_dir(spark, "kmeans_one_step")
    cents = _centroids(spark, sf_dir, set_name)
    result = materialize(
        C.step(_points(spark, sf_dir).select("x", "y"), cents).select("cid", "x", "y", F.col("n").cast("bigint"))
    )
    _write_centroids(result, out_dir)
    return result


def kmeans_combined_step(spark: SparkSession, sf_dir: str, set_name: str = "grid") -> DataFrame:
    """The same step from per-(batch, cluster) partial sums merged once."""
    cents = _centroids(spark, sf_dir, set_name)
    return C.step_combined(_points(spark, sf_dir).select("x", "y", "batch"), cents)


def kmeans_five_rounds(
    spark: SparkSession, sf_dir: str, set_name: str = "grid", rounds: int = 5, out_dir: str | None = None
) -> DataFrame:
    """``rounds`` Lloyd steps; every round's centroids are saved under
    ``<out>/state`` and the final ones written as ``x,y`` lines."""
    out_dir = out_dir or work_dir(spark, "kmeans_five_rounds")
    cents = _centroids(spark, sf_dir, set_name)
    res = C.kmeans(_points(spark, sf_dir), cents, rounds, state_dir=join_path(out_dir, "state"))
    df = res.to_frame(spark)
    _write_centroids(df, join_path(out_dir, "centroids"))
    return df


def kmeans_restart(
    spark: SparkSession, sf_dir: str, set_name: str = "grid", rounds: int = 5, stop_after: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """Run the five-round k-means, stop after ``stop_after`` rounds, then run
    again on the same state folder: it resumes from the last saved round."""
    state_dir = state_dir or work_dir(spark, "kmeans_restart")
    cents = _centroids(spark, sf_dir, set_name)
    points = _points(spark, sf_dir)
    C.kmeans(points, cents, rounds, state_dir=state_dir, stop_after=stop_after)
    return C.kmeans(points, cents, rounds, state_dir=state_dir).to_frame(spark)


def kmeans_until_converged(
    spark: SparkSession, sf_dir: str, set_name: str = "grid", eps: float = 1e-9, max_rounds: int = 100
) -> DataFrame:
    """Lloyd steps until no centroid moves more than ``eps`` and none vanished
    in the last round, or ``max_rounds``; ``rounds`` reports how many ran."""
    cents = _centroids(spark, sf_dir, set_name)
    res = C.kmeans(_points(spark, sf_dir), cents, max_rounds, eps=eps)
    return res.to_frame(spark, with_rounds=True)


def kmeans_cluster_cost(spark: SparkSession, sf_dir: str, set_name: str = "grid") -> DataFrame:
    """Per centroid: points, sum of squared distances, farthest distance."""
    return C.cluster_cost(_points(spark, sf_dir).select("x", "y"), _centroids(spark, sf_dir, set_name))


def kmeans_embeddings_rounds(spark: SparkSession, sf_dir: str, k: int = 10, rounds: int = 5) -> DataFrame:
    """Lloyd steps on the embedding vectors from the ``k`` valid vectors with
    the smallest ids; (cid, centroid, n)."""
    vecs, dim = C.valid_vectors(read_table(spark, sf_dir, "embeddings"))
    init = vecs.orderBy("vec_id").limit(k).collect()
    cents = [(i, tuple(float(x) for x in r["v"])) for i, r in enumerate(init)]
    res = C.kmeans_arrays(vecs, cents, dim, rounds)
    rows = [(cid, list(pos), res.sizes[cid]) for cid, pos in res.centroids]
    return spark.createDataFrame(rows, "cid bigint, centroid array<double>, n bigint")


def kmeans_random_init_fit(spark: SparkSession, sf_dir: str, k: int = 12, seed: int = 7) -> DataFrame:
    """k centres fitted from random starting points until they settle."""
    return C.fit_random_init(_points(spark, sf_dir).select("x", "y"), k=k, seed=seed)


def kmeans_choose_k(spark: SparkSession, sf_dir: str, candidates=(2, 4, 8, 12, 24, 48, 96)) -> DataFrame:
    """Cost and silhouette per candidate number of clusters."""
    return C.choose_k(_points(spark, sf_dir).select("x", "y"), candidates)


def sampled_kmeans_step(
    spark: SparkSession, sf_dir: str, set_name: str = "grid", fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """One Lloyd step estimated from a random sample of the points."""
    return C.sampled_step(_points(spark, sf_dir).select("x", "y"), _centroids(spark, sf_dir, set_name), fraction, seed)


def point_cluster_assignment(spark: SparkSession, sf_dir: str, set_name: str = "grid") -> DataFrame:
    """Per distinct point: nearest centroid and distance (NULL when invalid)."""
    pts = _points(spark, sf_dir).select("point_id", "x", "y").dropDuplicates(["point_id"])
    return C.assign(pts, _centroids(spark, sf_dir, set_name)).select("point_id", "cid", "distance")


def point_centroid_distances(spark: SparkSession, sf_dir: str, set_name: str = "coarse") -> DataFrame:
    """Per distinct valid point: distances to every centroid, ordered by cid."""
    cents = _centroids(spark, sf_dir, set_name)
    pts = C.valid_points(_points(spark, sf_dir).select("point_id", "x", "y")).dropDuplicates(["point_id"])
    return pts.select("point_id", C.centroid_distances(pts, cents).alias("distances"))


def cluster_sizes_by_batch(spark: SparkSession, sf_dir: str, set_name: str = "grid") -> DataFrame:
    """Points and coordinate sums per input batch and nearest centroid."""
    cents = _centroids(spark, sf_dir, set_name)
    return C.batch_partials(_points(spark, sf_dir).select("batch", "x", "y"), cents).select(
        "batch", "cid", "n", "sum_x", "sum_y"
    )


def point_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: rows, rows with a NULL or NaN coordinate, usable rows and
    repeated deliveries (rows minus distinct point ids).  Rows are first
    combined per (batch, point_id), so no distinct set is held per batch."""
    p = _points(spark, sf_dir).select("batch", "point_id", "x", "y")
    has_null = F.col("x").isNull() | F.col("y").isNull()
    has_nan = ~has_null & (F.isnan("x") | F.isnan("y"))
    per_id = p.groupBy("batch", "point_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_null).alias("null_coord"),
        F.count_if(has_nan).alias("nan_coord"),
        F.count_if(valid_point(F.col("x"), F.col("y"))).alias("usable"),
    )
    return per_id.groupBy("batch").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("null_coord").cast("bigint").alias("null_coord"),
        F.sum("nan_coord").cast("bigint").alias("nan_coord"),
        F.sum("usable").cast("bigint").alias("usable"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the tables (DuckDB dialect), used by the
# tests to check the jobs above.  Multi-round k-means unrolls one common table
# expression per round.

_VALID_POINTS = (
    "SELECT row_number() OVER () AS rid, x, y FROM plane_points "
    "WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)"
)


def _assign_sql(points: str, cents: str) -> str:
    return (
        f"SELECT rid, x, y, cid, d2 FROM (SELECT p.rid, p.x, p.y, c.cid, "
        f"(p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d2, "
        f"row_number() OVER (PARTITION BY p.rid ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cid) AS k "
        f"FROM {points} p, {cents} c) WHERE k = 1"
    )


def _rounds_sql(rounds: int, set_name: str = "grid") -> str:
    ctes = [
        f"p AS ({_VALID_POINTS})",
        f"c0 AS (SELECT cid, x, y FROM centroid_sets WHERE set_name = '{set_name}')",
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"c{r} AS (SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM ({_assign_sql('p', f'c{r - 1}')}) GROUP BY cid)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT cid, x, y, n FROM c{rounds}"


KMEANS_ONE_STEP_SQL = _rounds_sql(1)
KMEANS_FIVE_ROUNDS_SQL = _rounds_sql(5)

KMEANS_CLUSTER_COST_SQL = f"""
WITH p AS ({_VALID_POINTS}),
c AS (SELECT cid, x, y FROM centroid_sets WHERE set_name = 'grid'),
a AS ({_assign_sql('p', 'c')})
SELECT c.cid, count(a.rid) AS n, coalesce(sum(a.d2), 0) AS sse, max(sqrt(a.d2)) AS max_distance
FROM c LEFT JOIN a ON a.cid = c.cid GROUP BY c.cid
"""

POINT_CLUSTER_ASSIGNMENT_SQL = """
WITH p AS (SELECT DISTINCT ON (point_id) point_id, x, y FROM plane_points),
c AS (SELECT cid, x, y FROM centroid_sets WHERE set_name = 'grid'),
v AS (SELECT point_id, x, y FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
a AS (SELECT point_id, cid, sqrt(d2) AS distance FROM (
  SELECT v.point_id, c.cid, (v.x - c.x) * (v.x - c.x) + (v.y - c.y) * (v.y - c.y) AS d2,
         row_number() OVER (PARTITION BY v.point_id ORDER BY (v.x - c.x) * (v.x - c.x) + (v.y - c.y) * (v.y - c.y), c.cid) AS k
  FROM v, c) WHERE k = 1)
SELECT p.point_id, a.cid, a.distance FROM p LEFT JOIN a ON a.point_id = p.point_id
"""

POINT_CENTROID_DISTANCES_SQL = """
WITH p AS (SELECT DISTINCT ON (point_id) point_id, x, y FROM plane_points
           WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
c AS (SELECT cid, x, y FROM centroid_sets WHERE set_name = 'coarse')
SELECT p.point_id,
       list({'cid': c.cid, 'distance': sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))} ORDER BY c.cid) AS distances
FROM p, c GROUP BY p.point_id
"""

CLUSTER_SIZES_BY_BATCH_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, x, y, batch FROM plane_points
           WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
c AS (SELECT cid, x, y FROM centroid_sets WHERE set_name = 'grid'),
a AS ({_assign_sql('p', 'c')})
SELECT p.batch, a.cid, count(*) AS n, sum(a.x) AS sum_x, sum(a.y) AS sum_y
FROM a JOIN p ON p.rid = a.rid GROUP BY p.batch, a.cid
"""

POINT_QUALITY_REPORT_SQL = """
SELECT batch, count(*) AS rows,
       count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_coord,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND (isnan(x) OR isnan(y))) AS nan_coord,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)) AS usable,
       count(*) - count(DISTINCT point_id) AS repeats
FROM plane_points GROUP BY batch
"""

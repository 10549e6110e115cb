"""Distances between points and a small, driver-known list of centroids.

Centroid lists are collected to the driver only after their size is checked
(``MAX_CENTROIDS``).  They become literals inside one expression, so assigning
a point to its nearest centroid is a projection evaluated in whole-stage
generated code: the points are never shuffled or joined.  Distances are
compared squared; ties go to the smallest centroid id because the candidates
are (squared distance, cid) structs compared field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CENTROIDS = 1_000_000

# Longer centroid lists are searched by boxes (``functions.nearest``): beyond
# this an expression with every centroid takes long to compile and to evaluate.
COMPILED_CENTROIDS = 500

# Generated methods above HotSpot's 8000-byte limit are never JIT-compiled;
# Spark's documentation recommends this value for its whole-stage limit so
# that such stages use split, compiled expression code instead.
HOTSPOT_METHOD_LIMIT = "8000"


def prefer_compiled_code(spark) -> None:
    """Lower ``spark.sql.codegen.hugeMethodLimit`` to HotSpot's limit when it
    is at Spark's default, so one large distance expression per centroid list
    runs JIT-compiled."""
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535") == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", HOTSPOT_METHOD_LIMIT)


def valid_point(*coords: Column) -> Column:
    """True when every coordinate is neither NULL nor NaN."""
    cond = F.lit(True)
    for c in coords:
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def squared_distance(coords: Sequence[Column], centre: Sequence[float]) -> Column:
    total = None
    for c, v in zip(coords, centre):
        d = c - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return total


def _double(v: float) -> str:
    """A SQL DOUBLE literal for ``v`` (round-trip exact)."""
    return f"({float(v)!r}D)"


def _distances_sql(coords: Sequence[str], centroids, array: bool) -> str:
    """SQL for the array of squared distances to every centroid, in order.
    One expression string is parsed once on the JVM side instead of being
    assembled from thousands of Column objects."""
    if array:
        vec = f"`{coords[0]}`"
        parts = [
            f"aggregate(zip_with({vec}, array({', '.join(_double(v) for v in centre)}), (a, b) -> (a - b) * (a - b)), "
            "0D, (acc, t) -> acc + t)"
            for _, centre in centroids
        ]
    else:
        parts = [
            " + ".join(f"(`{c}` - {_double(v)}) * (`{c}` - {_double(v)})" for c, v in zip(coords, centre))
            for _, centre in centroids
        ]
    return "array(" + ", ".join(parts) + ")"


def with_nearest(
    df: DataFrame, coords: Sequence[str], centroids: Sequence[tuple[int, Sequence[float]]], array: bool = False
) -> DataFrame:
    """``df`` plus ``_d2`` (squared distance to the nearest centroid) and
    ``_cid`` (its id, the smallest on a tie); both NULL for an invalid point.
    ``coords`` names the coordinate columns (one array column with ``array``).

    The distances to all centroids, in cid order, form one array per row;
    its minimum is the nearest distance and ``array_position`` finds the first
    centroid at that distance, which is the smallest cid.  The steps are
    separate projections so that each distance is computed once."""
    if not centroids:
        raise ValueError("the centroid set is empty")
    ordered = sorted(centroids, key=lambda c: c[0])
    if array:
        ok = F.col(coords[0]).isNotNull()
    else:
        ok = valid_point(*[F.col(c) for c in coords])
    ids = F.lit([int(k) for k, _ in ordered]).cast("array<bigint>")
    with_d = df.withColumn("_dists", F.when(ok, F.expr(_distances_sql(coords, ordered, array))))
    with_min = with_d.withColumn("_d2", F.array_min("_dists"))
    pos = F.array_position("_dists", F.col("_d2")).cast("int")
    return with_min.withColumn("_cid", F.when(pos > 0, F.element_at(ids, pos))).drop("_dists")


def array_squared_distance(vec: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a literal vector."""
    diffs = F.zip_with(vec, F.lit([float(v) for v in centre]), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, t: acc + t)



"""Nearest neighbours by inner product with an adaptive dimension scan.

With one more dimension that gives all vectors the same length, the largest
inner product is the smallest distance.  Vectors are turned by one random
rotation, after which any first few dimensions show a fair part of a distance,
and dealt to lists around centroids.  Each query first searches its nearest
lists, and its last rank there becomes a threshold.  Then it visits every other
list that could hold something better, judging by centre and radius.  Vectors are
read in blocks of columns: after every block, a candidate is abandoned when its
partial distance is too large for it to pass the threshold, by a test that errs
with small probability.  What remains is scored exactly, on the original vectors,
and only candidates that pass the threshold leave a list.

The centroids come from a bounded sample; every vector is indexed.  Lists are
split into cells of bounded size, so neither a crowded region nor a vector with
very many copies makes a large task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SAMPLE_ROWS = 20_000
#: Vectors for each list, up to MOST_LISTS lists.
LIST_ROWS, MOST_LISTS = 1_000, 4_096
#: Vectors that a query searches for its threshold, for each of the ``k`` wanted.
FIRST_ROWS = 10
CELL_ROWS = 4_000
#: Queries that are compared with a cell at once.
QUERIES_AT_ONCE = 64
#: Columns read between two tests, and how sure a test is (higher errs less).
BLOCK, CAUTION = 16, 2.1


def _centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """A few rounds of k-means over the sample."""
    centres = sample[:: max(1, len(sample) // lists)][:lists].copy()
    for _ in range(8):
        near = (sample @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        n = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _scan(held: tuple[np.ndarray, ...], asked: tuple[np.ndarray, ...], limit: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of a cell for each of some queries, if they pass its
    threshold: places of the queries, ids and exact scores.  ``held`` has ids,
    vectors and turned vectors, ``asked`` the same and thresholds; ``limit`` is
    each query's greatest squared distance that passes."""
    (ids, vectors, turned), (own, queries, turned_queries, least) = held, asked
    width = turned.shape[1]
    allowed = lambda seen: limit * (1 + CAUTION / seen**0.5) ** 2 * seen / width
    a, b = turned_queries[:, :BLOCK], turned[:, :BLOCK]
    partial = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    query, row = np.nonzero(partial <= allowed(min(BLOCK, width))[:, None])
    partial = partial[query, row]
    for at in range(BLOCK, width - BLOCK, BLOCK):
        partial += ((turned[row, at : at + BLOCK] - turned_queries[query, at : at + BLOCK]) ** 2).sum(1)
        keep = partial <= allowed(at + BLOCK)[query]
        query, row, partial = query[keep], row[keep], partial[keep]
    # A sum for each row, so that equal vectors get equal scores.
    scores = (vectors[row] * queries[query]).sum(1)
    keep = (scores >= least[query]) & (ids[row] != own[query])
    query, found, scores = query[keep], ids[row[keep]], scores[keep]
    order = np.lexsort((found, -scores, query))
    query, found, scores = query[order], found[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], found[best], scores[best]


def nearest(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each row for which
    ``queries`` is true, the ``k`` rows other than itself with the largest inner
    product that were found, best first, ties to the smaller id; fewer if the
    table has fewer.

    Vectors that are NULL, zero, or have a NULL, NaN or infinite component take
    no part, neither do rows without an id, nor vectors of another length than
    most have."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    v = F.col(embedding).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & ~bad & (norm > 0)
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("id"), v.alias("v"), F.coalesce(queries, F.lit(False)).alias("q"), norm.alias("norm"))
    width = rows.agg(F.mode(F.size("v"), True)).first()[0]
    rows = rows.where(F.size("v") == F.lit(width))
    n, longest = rows.agg(F.count(F.lit(1)), F.max("norm")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("v").collect()])
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(sample.shape[1] + 1,) * 2))[0]

    def turn(x: np.ndarray, query: bool) -> np.ndarray:
        """Rotated vectors of equal length; queries get nothing in the new dimension."""
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest - (x**2).sum(1), 0))
        return (np.column_stack([x, rest]) @ rotation).astype(np.float32)

    lists = max(1, min(MOST_LISTS, n // LIST_ROWS))
    centres = _centroids(turn(sample, False), lists)
    half = (centres**2).sum(1) / 2

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                turned = turn(np.stack(b["v"]), False)
                near = (turned @ centres.T - half).argmax(1)
                yield pd.DataFrame({"id": b["id"], "v": b["v"], "list": near, "far": np.linalg.norm(turned - centres[near], axis=1)})

    placed = rows.select("id", "v").mapInPandas(assign, "id long, v array<double>, list int, far double").checkpoint()
    filled = {r["list"]: r for r in placed.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).collect()}
    members = np.array([filled[i].n if i in filled else 0 for i in range(lists)])
    radius = np.array([filled[i].radius if i in filled else 0.0 for i in range(lists)])
    cells = -(-members // CELL_ROWS)

    def visit(first: bool):
        """Queries packed by the cells that they visit: the nearest ones, or those that could still hold something better."""

        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if not len(b):
                    continue
                x, least = np.stack(b["v"]), b["least"].to_numpy()
                products = turn(x, True) @ centres.T
                order = np.argsort(half - products, axis=1)
                before = np.cumsum(members[order], axis=1) - members[order]
                wanted = np.zeros(products.shape, bool)
                np.put_along_axis(wanted, order, before < FIRST_ROWS * k, axis=1)
                if not first:
                    length = np.linalg.norm(x, axis=1)[:, None]
                    # The rounding of the turned vectors is allowed for.
                    wanted = ~wanted & (products + length * (radius + 1e-4 * longest**0.5) >= least[:, None])
                for i in np.flatnonzero(wanted.any(axis=0) & (members > 0)):
                    some = wanted[:, i]
                    own = {"ids": b["id"].to_numpy()[some], "v": x[some].ravel(), "least": least[some]}
                    yield pd.DataFrame([{"list": i, "cell": c, **own} for c in range(cells[i])])

        return packed

    def search(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(held):
            x = np.stack(held["v"])
            there = held["id"].to_numpy(), x, turn(x, False)
            for ids, flat, least in zip(asked["ids"], asked["v"], asked["least"]):
                q = flat.reshape(len(ids), -1)
                turned, limit = turn(q, True), (q**2).sum(1) + longest - 2 * least
                for a in range(0, len(ids), QUERIES_AT_ONCE):
                    part = slice(a, a + QUERIES_AT_ONCE)
                    query, best, scores = _scan(there, (ids[part], q[part], turned[part], least[part]), limit[part] + 1e-6 * longest, k)
                    found.append(pd.DataFrame({"query_id": ids[part][query], "vec_id": best, "score": scores}))
        return pd.concat(found[1:] or found)

    sizes = F.element_at(F.array(*[F.lit(int(c)) for c in np.maximum(cells, 1)]), F.col("list") + 1)
    held = placed.select("id", "v", "list", F.pmod(F.xxhash64("id"), sizes).cast("int").alias("cell")).groupBy("list", "cell")

    def searched(queries: DataFrame, first: bool) -> DataFrame:
        asked = queries.mapInPandas(visit(first), "list int, cell int, ids array<long>, v array<double>, least array<double>")
        return asked.groupBy("list", "cell").cogroup(held).applyInPandas(search, "query_id long, vec_id long, score double")

    wanted = rows.where("q").select("id", "v")
    found = searched(wanted.withColumn("least", F.lit(float("-inf"))), True).checkpoint()
    last = found.groupBy(F.col("query_id").alias("id")).agg(F.get(F.sort_array(F.collect_list("score"), False), k - 1).alias("least"))
    better = searched(wanted.join(last, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))), False)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.unionAll(better).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

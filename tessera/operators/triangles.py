"""Triangles and clustering of an undirected graph.

Each pair of neighbours is directed from the end with fewer neighbours to the one
with more.  No vertex then sends more than the square root of twice the number of
pairs, however busy it is, and each triangle has exactly one vertex with two
outgoing pairs, where it is found by a join of the pairs with themselves.  The
pairs of a vertex that still sends many are dealt into blocks, and each two
blocks are joined on their own, so the largest piece of work has a fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.degrees import counted_edges
from tessera.sources.sinks import materialize

#: Outgoing pairs of a vertex in one block; two blocks give at most the square of it.
BLOCK = 1000


def neighbour_pairs(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    """(a, b), a < b: every two vertices that at least one row joins."""
    e = counted_edges(edges, src, dst).where(F.col(src) != F.col(dst))
    return e.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def triangles(pairs: DataFrame, neighbours: DataFrame, block: int = BLOCK) -> DataFrame:
    """(u, v, w) once for every triangle of the graph with the given distinct
    ``pairs (a, b)`` and ``neighbours (id, neighbours)`` per vertex."""
    degree = lambda end: neighbours.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"at_{end}"))
    ends = pairs.join(degree("a"), "a").join(degree("b"), "b").select("at_a", "at_b")
    directed = ends.select(F.least("at_a", "at_b").alias("low"), F.greatest("at_a", "at_b").alias("high"))
    sends = F.count(F.lit(1)).over(Window.partitionBy("u"))
    directed = materialize(directed.select(F.col("low.id").alias("u"), "high").withColumn("blocks", F.ceil(sends / block).cast("int")))
    own, others = F.pmod(F.xxhash64("high"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = directed.select("u", F.col("high").alias("v"), own.alias("i"), others.alias("j"))
    second = directed.select("u", F.col("high").alias("w"), own.alias("j"), others.alias("i"))
    open_ = first.join(second, ["u", "i", "j"]).where(F.col("v") < F.col("w")).select("u", F.col("v.id").alias("v"), F.col("w.id").alias("w"))
    return open_.join(directed.select(F.col("u").alias("v"), F.col("high.id").alias("w")), ["v", "w"]).select("u", "v", "w")


def triangle_counts(edges: DataFrame, src: str = "node", dst: str = "link", block: int = BLOCK) -> DataFrame:
    """(id, neighbours, triangles, clustering) for every vertex of the edge rows.

    Directions, repeated rows and self-loops make no difference.  ``clustering``
    is the share of a vertex's pairs of neighbours that are neighbours
    themselves, NULL with fewer than two neighbours."""
    pairs = materialize(neighbour_pairs(edges, src, dst))
    each = lambda table, *ends: table.select(F.explode(F.array(*ends)).alias("id")).groupBy("id")
    neighbours = materialize(each(pairs, "a", "b").agg(F.count(F.lit(1)).alias("neighbours")))
    found = each(triangles(pairs, neighbours, block), "u", "v", "w").agg(F.count(F.lit(1)).alias("triangles"))
    n, t = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    clustering = F.when(n > 1, 2 * t / (n * (n - 1)))
    vertices = counted_edges(edges, src, dst).select(F.explode(F.array(src, dst)).alias("id")).distinct()
    return vertices.join(neighbours, "id", "left").join(found, "id", "left").select("id", n.alias("neighbours"), t.alias("triangles"), clustering.alias("clustering"))

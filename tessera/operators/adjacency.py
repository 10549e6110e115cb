"""Adjacency lists (``id, adjacent ARRAY<BIGINT>``) and edge lists.

An adjacency table may hold verbatim copies of a row; rows with equal ``id``
are copies, so de-duplicating on ``id`` keeps one of each.  Graph loops never
work on collected neighbour lists: lists are exploded into edge rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(adj: DataFrame) -> DataFrame:
    """One row per vertex id (copies of a row dropped)."""
    return adj.dropDuplicates(["id"])


def to_edges(adj: DataFrame, with_position: bool = False) -> DataFrame:
    """One (src, dst[, pos]) row per list element; empty lists give none."""
    if with_position:
        return adj.select(F.col("id").alias("src"), F.posexplode("adjacent").alias("pos", "dst")).select(
            "src", "dst", F.col("pos").cast("int").alias("pos")
        )
    return adj.select(F.col("id").alias("src"), F.explode("adjacent").alias("dst"))


def vertex_set(adj: DataFrame) -> DataFrame:
    """Every id and every list element, once each."""
    ids = adj.select("id")
    elements = adj.select(F.explode("adjacent").alias("id"))
    return ids.unionByName(elements).distinct()


def from_edges(edges: DataFrame, src: str = "node", dst: str = "link") -> DataFrame:
    """(id, adjacent, n): each source with all its targets sorted ascending,
    repeats kept.  A list is one output row, so a busy source's whole list
    lives in one row; partial aggregation builds it from per-task pieces."""
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return e.groupBy(F.col(src).alias("id")).agg(
        F.sort_array(F.collect_list(dst)).alias("adjacent"), F.count(F.lit(1)).alias("n")
    )


def list_summary(adj: DataFrame) -> DataFrame:
    """Per distinct row: first element, length, self-loops, distinct elements."""
    a = F.col("adjacent")
    return distinct_rows(adj).select(
        "id",
        F.get(a, 0).alias("head"),
        F.size(a).alias("size"),
        F.size(F.filter(a, lambda x: x == F.col("id"))).alias("self_loops"),
        F.size(F.array_distinct(a)).alias("distinct_targets"),
    )


def upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the lists of updated ids and add new ids.  ``updates`` has
    ``id, adjacent`` plus an ordering ``version`` column; the greatest version
    of each id wins.  The winner is chosen by aggregation (``max_by``), so an
    id with many updates is combined map-side."""
    latest = updates.groupBy("id").agg(F.max_by("adjacent", "version").alias("_new"))
    base = distinct_rows(current).select("id", F.col("adjacent").alias("_old"))
    return base.join(latest, "id", "full").select("id", F.coalesce("_new", "_old").alias("adjacent"))

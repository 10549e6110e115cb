"""User-defined vertex programs in the bulk-synchronous (Pregel) style.

A program is three column expressions rather than Python callbacks, so every
superstep stays JVM-side:

* ``send(src, dst, edge)`` builds the message an edge carries from the
  attributes of its endpoints (``src.attr``, ``dst.attr``) and of the edge
  (``edge.<column>``); NULL means no message.
* ``merge`` combines the messages to one vertex: the name of an aggregate
  (``"max"``, ``"min"``, ``"sum"``) or a function from a column to an aggregate.
* ``update(attr, msg)`` gives the new attribute of a vertex that received one.

The first superstep sends along the out-edges of every vertex; later ones only
from vertices that received a message in the previous superstep.  The run
stops when no message is sent, or after ``max_iter`` supersteps (no limit with
None).  The vertex state is checkpointed each superstep, so the plan does not
grow.  Edges are shuffled once per run and then stay cached by source.  Where
``send`` does not look at the target, messages are merged before they are
shuffled, so a busy target costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.operators.held_edges import HeldEdges

_MERGES = {"max": F.max, "min": F.min, "sum": F.sum}


class Side:
    """Column accessor for one end of an edge: ``side.attr``, ``side.id``."""

    def __init__(self, prefix: str):
        self._prefix, self._used = prefix, False

    def __getattr__(self, name: str) -> Column:
        self._used = True
        return F.col(f"{self._prefix}{name}")

    def __getitem__(self, name: str) -> Column:
        return getattr(self, name)


def pregel(
    vertices: DataFrame,
    edges: DataFrame,
    send: Callable[[Side, Side, Side], Column],
    merge: str | Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
    max_iter: int | None = 20,
    initial: Column | None = None,
) -> DataFrame:
    """Run a vertex program over ``vertices (id, attr)`` and directed ``edges
    (src, dst, ...)``; returns (id, attr).  ``initial`` is applied with
    ``update`` to every vertex before the first superstep."""
    agg = _MERGES[merge] if isinstance(merge, str) else merge
    attr_type = vertices.schema["attr"].dataType
    state = vertices.select("id", "attr")
    if initial is not None:
        state = state.select("id", update(F.col("attr"), initial).cast(attr_type).alias("attr"))
    state = state.withColumn("active", F.lit(True)).checkpoint()
    edge_cols = [c for c in edges.columns if c not in ("src", "dst")]
    held = HeldEdges(edges.select("src", "dst", *[F.col(c).alias(f"edge_{c}") for c in edge_cols]))
    target = Side("dst_")
    message = send(Side("src_"), target, Side("edge_"))
    for step in count() if max_iter is None else range(max_iter):
        sent = Observation(f"messages_{step}")
        trip = held.with_values(state.where("active").select(F.col("id").alias("src"), F.col("attr").alias("src_attr")))
        if target._used:
            trip = trip.join(state.select(F.col("id").alias("dst"), F.col("attr").alias("dst_attr")), "dst")
        msg = (
            trip.select(F.col("dst").alias("id"), message.alias("msg"))
            .where(F.col("msg").isNotNull())
            .groupBy("id")
            .agg(agg("msg").alias("msg"))
            .observe(sent, F.count(F.lit(1)).alias("rows"))
            .checkpoint()
        )
        if sent.get["rows"] == 0:
            break
        state = (
            state.join(msg, "id", "left")
            .select(
                "id",
                F.when(F.col("msg").isNotNull(), update(F.col("attr"), F.col("msg")))
                .otherwise(F.col("attr"))
                .cast(attr_type)
                .alias("attr"),
                F.col("msg").isNotNull().alias("active"),
            )
            .checkpoint()
        )
    held.release()
    return state.select("id", "attr")


def seeded_partition_program(vertices: DataFrame, edges: DataFrame, seeds: DataFrame, max_iter: int = 5) -> DataFrame:
    """Seeded partitioning as a vertex program: labelled vertices send their
    label to unlabelled out-neighbours, which take the largest; labels never
    change.  Returns (id, label)."""
    s = seeds.select("id", F.col("id").alias("seed"))
    v = vertices.select("id").join(s, "id", "left").select("id", F.col("seed").cast("bigint").alias("attr"))
    out = pregel(
        v,
        edges.select("src", "dst"),
        send=lambda src, dst, edge: F.when(src.attr.isNotNull() & dst.attr.isNull(), src.attr),
        merge="max",
        update=lambda attr, msg: F.coalesce(attr, msg),
        max_iter=max_iter,
    )
    return out.withColumnRenamed("attr", "label")


def max_label_program(vertices: DataFrame, edges: DataFrame, max_iter: int = 5) -> DataFrame:
    """Every vertex starts with its own id and keeps the largest label that
    reaches it along out-edges.  Returns (id, label)."""
    v = vertices.select("id", F.col("id").cast("bigint").alias("attr"))
    out = pregel(
        v,
        edges.select("src", "dst"),
        send=lambda src, dst, edge: F.when(src.attr > dst.attr, src.attr),
        merge="max",
        update=lambda attr, msg: F.greatest(attr, msg),
        max_iter=max_iter,
    )
    return out.withColumnRenamed("attr", "label")


def hop_distance_program(vertices: DataFrame, edges: DataFrame, source: int, max_iter: int | None = 5) -> DataFrame:
    """Single-source hop distances as a vertex program (a unit-weight
    shortest-path program).  Returns (id, distance), NULL where unreached."""
    v = vertices.select(
        "id", F.when(F.col("id") == F.lit(source), F.lit(0)).cast("bigint").alias("attr")
    )
    out = pregel(
        v,
        edges.select("src", "dst"),
        send=lambda src, dst, edge: F.when(
            src.attr.isNotNull() & (dst.attr.isNull() | (src.attr + 1 < dst.attr)), src.attr + 1
        ),
        merge="min",
        update=lambda attr, msg: F.least(attr, msg),
        max_iter=max_iter,
    )
    return out.withColumnRenamed("attr", "distance")

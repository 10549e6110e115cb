"""Importance of vertices by the links that lead to them (PageRank).

rank(v) = (1 - d) / N + d * (sum over edges u -> v of rank(u) / out(u) + S / N)

with N vertices, damping d, out(u) edges that leave u, and S the ranks of all
vertices that no edge leaves.  S / N is the same for every vertex, so the ranks
are in proportion to the solution z of

z(v) = 1 / N + d * sum over edges u -> v of z(u) / out(u)

and are z divided by its sum.  Edges from a vertex to itself are solved for
instead of followed: with l(v) of them,

z(v) = (1 / N + d * sum over other edges u -> v of z(u) / out(u)) / (1 - d * l(v) / out(v))

so a vertex that mostly links to itself does not hold up the loop.

The loop goes on until every value is proven to be close enough to z.  The proof
needs a second value per vertex, ``least``: the same sum started from 0 and stopped
after two rounds.  It is below z, and z is the sum of ``least`` and of all that
``least`` sends on in later pairs of rounds.  So if no value has moved by more
than t * ``least`` in two rounds, then all later movements together stay below
t * z, and every value is within a share t of z.

Vertices are dealt to groups and edges to cells, one for each pair of groups.
A round sends the values of a group to its cells as one array, and a cell
returns one array of sums, so a round moves a few bytes per vertex and group
instead of a row per edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.degrees import counted_edges
from tessera.sources.sinks import materialize

#: Rounds before the values are compared for the first time.
FIRST_ROUNDS = 8
#: Vertices of one group and edges of one cell, about; both are held in memory by one task.
GROUP_VERTICES, CELL_EDGES = 4_000_000, 8_000_000


def _lists(vertices: DataFrame, damping: float) -> DataFrame:
    """One row per group: its ids in order, the share of its value that a vertex
    sends along each edge, and the factor that stands for its edges to itself."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        share = np.where(rows.out > 0, damping / np.maximum(rows.out, 1), 0.0)
        own = 1 / (1 - share * rows.loops.to_numpy())
        return pd.DataFrame({"g": rows.g.iloc[:1], "ids": [rows.id.to_numpy("<i8").tobytes()], "share": [share.tobytes()], "own": [own.tobytes()]})

    return vertices.groupBy("g").applyInPandas(pack, "g int, ids binary, share binary, own binary")


def _cells(edges: DataFrame, lists: DataFrame, places: DataFrame) -> DataFrame:
    """One row per cell: the places of its edges' ends in the lists of their groups."""

    def pack(rows: pd.DataFrame, ids: pd.DataFrame) -> pd.DataFrame:
        at = [np.searchsorted(np.frombuffer(ids[c].iloc[0], "<i8"), rows[c]).astype(np.int32).tobytes() for c in ("src", "dst")]
        return pd.DataFrame({"cell": ids.cell, "target": ids.target, "size": [len(ids.dst.iloc[0]) // 8], "src": at[:1], "dst": at[1:]})

    ends = places.join(lists.select(F.col("g").alias("source"), F.col("ids").alias("src")), "source")
    ends = ends.join(lists.select(F.col("g").alias("target"), F.col("ids").alias("dst")), "target").select("cell", "target", "src", "dst")
    return edges.groupBy("cell").cogroup(ends.groupBy("cell")).applyInPandas(pack, "cell int, target int, size int, src binary, dst binary")


def pagerank(
    edges: DataFrame, src: str = "node", dst: str = "link", damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """(id, rank) for every vertex of the edge rows, each rank within about a
    share ``tolerance`` of the exact one.  Repeated rows and self-loops count as
    edges; rows with a NULL end do not."""
    spark = edges.sparkSession
    # Pandas functions get arrays of numbers: int64 ids and float64 values, as bytes.
    rows = counted_edges(edges, src, dst).select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
    end = lambda c, out, loops: F.struct(F.col(c).alias("id"), out.cast("long").alias("out"), loops.cast("long").alias("loops"))
    ends = F.array(end("src", F.lit(1), F.col("src") == F.col("dst")), end("dst", F.lit(0), F.lit(0)))
    vertices = rows.select(F.explode(ends).alias("e")).groupBy("e.id").agg(F.sum("e.out").alias("out"), F.sum("e.loops").alias("loops"))
    vertices = vertices.persist(StorageLevel.MEMORY_AND_DISK)
    n, total = vertices.agg(F.count(F.lit(1)), F.sum("out")).first()
    if not n:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    cores = spark.sparkContext.defaultParallelism
    groups = max(math.ceil(n / GROUP_VERTICES), math.ceil(math.sqrt(max(total / CELL_EDGES, cores))))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = lambda c: F.pmod(F.xxhash64(c), F.lit(groups)).cast("int")

    # A cell with very many edges is cut into several.  There are at most groups * groups counts.
    links = rows.where("src <> dst").withColumns({"source": group("src"), "target": group("dst")})
    cells, first = [], {}
    for r in sorted(links.groupBy("source", "target").count().collect()):
        first[r.source * groups + r.target] = (len(cells), math.ceil(r["count"] / CELL_EDGES))
        cells += [(len(cells) + i, r.source, r.target) for i in range(math.ceil(r["count"] / CELL_EDGES))]
    lists = _lists(vertices.withColumn("g", group("id")), damping).repartition(partitions, "g").persist(StorageLevel.MEMORY_AND_DISK)
    places = F.broadcast(spark.createDataFrame(cells, "cell int, source int, target int"))
    pairs = spark.createDataFrame([(k // groups, k % groups, a, m) for k, (a, m) in first.items()], "source int, target int, first int, parts int")
    dealt = links.join(F.broadcast(pairs), ["source", "target"])
    dealt = dealt.select((F.col("first") + F.pmod(F.xxhash64("src", "dst"), F.col("parts"))).cast("int").alias("cell"), "src", "dst")
    held = _cells(dealt, lists, places).repartition(partitions, "cell").persist(StorageLevel.MEMORY_AND_DISK)

    def with_received(sums: DataFrame) -> DataFrame:
        """Each group's values from what its vertices have received, and what they send along an edge."""

        def receive(own: pd.DataFrame, received: pd.DataFrame) -> pd.DataFrame:
            factor, share = (np.frombuffer(own[c].iloc[0]) for c in ("own", "share"))
            z = np.full(len(factor), 1 / n)
            for part in received.sums:
                z += np.frombuffer(part, np.float32)
            z *= factor
            return pd.DataFrame({"g": own.g, "z": [z.tobytes()], "sent": [(z * share).astype(np.float32).tobytes()]})

        return lists.select("g", "own", "share").groupBy("g").cogroup(sums.groupBy("g")).applyInPandas(receive, "g int, z binary, sent binary")

    def after_rounds(state: DataFrame, rounds: int, scale: float = 1.0) -> DataFrame:
        """The values some rounds later, if those of ``state`` are first multiplied by ``scale``."""

        def follow(times: float):
            def sums(cell: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
                sent = np.frombuffer(values.sent.iloc[0], np.float32)
                at, to = (np.frombuffer(cell[c].iloc[0], np.int32) for c in ("src", "dst"))
                received = times * np.bincount(to, sent[at], minlength=int(cell["size"].iloc[0]))
                return pd.DataFrame({"g": cell.target, "sums": [received.astype(np.float32).tobytes()]})

            return sums

        for i in range(rounds):
            sent = state.select(F.col("g").alias("source"), "sent").join(places, "source").select("cell", "sent")
            sums = held.groupBy("cell").cogroup(sent.groupBy("cell")).applyInPandas(follow(1.0 if i else scale), "g int, sums binary")
            state = with_received(sums)
        return materialize(state)

    def balanced(state: DataFrame) -> float:
        """What to multiply the values by so that they lose as much in a round as they gain."""

        @F.pandas_udf("double")
        def lost(z: pd.Series, share: pd.Series) -> pd.Series:
            return pd.Series([np.frombuffer(a) @ np.where(np.frombuffer(b) > 0, 1 - damping, 1.0) for a, b in zip(z, share)])

        return 1 / state.join(lists, "g").agg(F.sum(lost("z", "share"))).first()[0]

    def moved(before: DataFrame, later: DataFrame, scale: float) -> float:
        """The largest movement as a share of ``least``."""

        @F.pandas_udf("double")
        def largest(a: pd.Series, b: pd.Series, low: pd.Series) -> pd.Series:
            return pd.Series([(np.abs(np.frombuffer(y) - scale * np.frombuffer(x)) / np.frombuffer(z)).max() for x, y, z in zip(a, b, low)])

        values = before.select("g", F.col("z").alias("a")).join(later.select("g", F.col("z").alias("b")), "g")
        return values.join(least.select("g", "z"), "g").select(largest("a", "b", "z").alias("m")).agg(F.max("m")).first()[0]

    least = after_rounds(with_received(spark.createDataFrame([], "g int, sums binary")), 1)
    state = after_rounds(least, FIRST_ROUNDS, balanced(least))
    while True:
        before, scale = state, balanced(state)
        state = after_rounds(before, 2, scale)
        if moved(before, state, scale) <= tolerance:
            break

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, z in zip(*batch.columns):
                columns = [np.frombuffer(ids.as_buffer(), "<i8"), np.frombuffer(z.as_buffer())]
                for i in range(0, len(columns[0]), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 100_000]) for c in columns], ["id", "z"])

    values = materialize(lists.join(state, "g").select("ids", "z").mapInArrow(unpack, "id long, z double"))
    total = values.agg(F.sum("z")).first()[0]
    for cached in (vertices, lists, held):
        cached.unpersist()
    return values.select("id", (F.col("z") / total).alias("rank"))

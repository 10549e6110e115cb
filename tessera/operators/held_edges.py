"""Edges that stay in place while a loop sends values along them.

An iterative graph job joins the same edges with new vertex values in every
round.  ``HeldEdges`` shuffles and sorts the edges once, by source, and
keeps them cached, so that later rounds move only vertex values and messages.  The edges of
a source that has very many are dealt over several parts, and its value is sent
to each of them, so no task holds more than its share of a busy vertex.  Lost
cached parts are computed again from the input."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize

#: Edges of one source that are kept together; more are dealt over parts of this size.
EDGES_PER_PART = 1_000_000


class HeldEdges:
    """``edges (src, dst, ...)`` cached by source."""

    def __init__(self, edges: DataFrame, edges_per_part: int | None = None):
        size = edges_per_part or EDGES_PER_PART
        spark = edges.sparkSession
        # At most one row per ``size`` edges, so the table is small enough to broadcast.
        busy = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size)
        self._busy = materialize(busy.select("src", F.ceil(F.col("_n") / size).cast("int").alias("_parts")))
        part = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("_parts")), F.lit(0)).cast("int")
        dealt = edges.join(F.broadcast(self._busy), "src", "left").withColumn("_part", part).drop("_parts")
        # A fixed number of partitions, because only then does the cached table keep its partitioning.
        count = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._edges = dealt.repartition(count, "src", "_part").sortWithinPartitions("src", "_part").persist(StorageLevel.MEMORY_AND_DISK)

    def with_values(self, values: DataFrame) -> DataFrame:
        """The edges whose source is in ``values (src, ...)``, with its columns.
        ``values`` has one row per source."""
        parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
        sent = values.join(F.broadcast(self._busy), "src", "left").withColumn("_part", F.explode(parts)).drop("_parts")
        return self._edges.join(sent, ["src", "_part"]).drop("_part")

    def release(self) -> None:
        """Give the cached edges' space back."""
        self._edges.unpersist()

"""A partitioned graph in pieces that can be loaded on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.adjacency import to_edges
from tessera.sources.sinks import materialize

COLUMNS = "label bigint, id bigint, own boolean, adjacent array<bigint>"


def partition_pieces(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, id, own, adjacent): each partition's own vertices with their lists,
    and one copy of every vertex elsewhere that one of its edges leads to.

    ``lists (id, adjacent)`` has one row per vertex with a list, and ``labels
    (id, label)`` one per vertex; vertices without a label form a partition too.
    A piece thus holds both ends of all edges that leave its vertices."""
    labels = materialize(labels.select("id", "label"))  # computed first, so that joins can split busy vertices
    own = labels.join(lists, "id", "left").select("label", "id", F.lit(True).alias("own"), "adjacent")
    leaving = to_edges(lists).join(labels.withColumnRenamed("id", "src"), "src").select("label", F.col("dst").alias("id")).distinct()
    elsewhere = labels.select("id", F.col("label").alias("home"))
    copies = leaving.join(elsewhere, "id").where(~F.col("label").eqNullSafe(F.col("home")))
    return own.unionByName(copies.select("label", "id", F.lit(False).alias("own"), F.lit(None).cast("array<bigint>").alias("adjacent")))


def write_pieces(pieces: DataFrame, folder: str) -> None:
    """Write each partition to a folder of its own, in files of like size with
    neighbouring ids.  Reading with a filter on ``label`` opens only its files."""
    pieces.repartitionByRange("label", "id").sortWithinPartitions("label", "id").write.partitionBy("label").parquet(folder)


def read_pieces(spark, folder: str) -> DataFrame:
    """The pieces under ``folder``, all or those that a filter on ``label`` picks."""
    names = [c.split(" ")[0] for c in COLUMNS.split(", ")]
    return spark.read.schema(COLUMNS).parquet(folder).select(*names)

"""Global 1-based positions in a total order, without a single-partition window.

``Window.orderBy`` with no partitioning moves every row into one task.  Here the
rows are range-partitioned and sorted by Spark, each row learns its place inside
its partition from ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower 33 bits), and a table with one row per partition
supplies the offsets.  The sorted rows are checkpointed first so that the
positions stay fixed even if an executor is lost and work is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus ``name`` = 1-based position under ``order`` (which must be a
    total order for the positions to be deterministic)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["_n"]
    if not offsets:
        return ordered.drop("_mid").withColumn(name, F.lit(None).cast("bigint"))
    table = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    pos = table[part] + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return ordered.withColumn(name, pos.cast("bigint")).drop("_mid").orderBy(name)


def first_n(df: DataFrame, by: list[str], order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows of each group of ``by`` under ``order``.  Each task
    keeps only its own first ``n`` rows of a group before rows are shuffled, so
    no task sees a whole group, however large it is."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")

"""Per-key measurement summaries and mergeable partial sums.

All of these are one ``groupBy`` each, so Spark combines rows map-side before
the shuffle and a hot key costs one partial row per task, not a hot task.
Averages follow SQL: NULL values are skipped, a NaN makes the result NaN, and a
key whose values are all NULL averages to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_average(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Mean of the non-NULL values per key."""
    return df.groupBy(key).agg(F.avg(value).alias("avg"))


def key_batch_partials(df: DataFrame, key: str = "key", batch: str = "batch", value: str = "value") -> DataFrame:
    """Per (key, batch): sum and count of non-NULL values and the row count."""
    return df.groupBy(key, batch).agg(
        F.sum(value).alias("total"), F.count(value).alias("n"), F.count(F.lit(1)).alias("rows")
    )


def merge_partials(partials: DataFrame, key: str = "key") -> DataFrame:
    """Add per-batch sums and counts, then divide once."""
    merged = partials.groupBy(key).agg(F.sum("total").alias("total"), F.sum("n").cast("bigint").alias("n"))
    return merged.select(
        key, "total", "n", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg")
    )


def key_summary(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows, NULL and NaN counts, and sum/min/max of the remaining values."""
    v = F.col(value)
    clean = F.when(~F.isnan(v), v)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.sum(clean).alias("total"),
        F.min(clean).alias("low"),
        F.max(clean).alias("high"),
    )

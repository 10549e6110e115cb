"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a dataset folder.  Columns are pruned and filters pushed
    down by the Parquet scan, so callers select only what they use."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

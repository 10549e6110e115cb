"""Catalog tables over comma-separated text, and restart-safe loading.

Tables are declared with explicit column types and no schema inference.  The
text options keep values exactly as stored: no trimming of leading or trailing
spaces, quoting so that commas and quotes inside values survive, and a backslash-N marker
for NULL so that an empty string stays an empty string.  Backslashes and line breaks in
strings are escaped by the loads and restored by ``read_text_table``, so every row is one
line and large files can be split.  Each
declaration gets a fresh location under the caller's folder, so dropping and
recreating a table never sees rows of an earlier run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.state import CommitLog, new_run
from tessera.session import join_path
from tessera.sources.landed import read_text_files

TEXT_OPTIONS = (
    "sep ',', header 'false', ignoreLeadingWhiteSpace 'false', "
    "ignoreTrailingWhiteSpace 'false', quote '\"', escape '\"', nullValue '\\\\N', mode 'FAILFAST'"
)

#: What stands for a backslash and for line breaks in text files, in the order of writing.
ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _replaced(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``rows`` with all pairs replaced, one after the other, in string columns."""

    def column(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        if kind == "string":
            for old, new in pairs:
                value = F.replace(value, F.lit(old), F.lit(new))
        return value.alias(name)

    return rows.select(*[column(name, kind) for name, kind in rows.dtypes])


def read_text_table(spark: SparkSession, name: str) -> DataFrame:
    """The rows of text table ``name`` with the strings that were loaded."""
    return _replaced(spark.table(name), [(new, old) for old, new in reversed(ESCAPES)])


def recreate_text_table(spark: SparkSession, name: str, schema: str, folder: str) -> str:
    """Drop ``name`` if it exists and declare it again over text in a new
    location under ``folder``; returns that location."""
    location = join_path(folder, f"{name}-{uuid.uuid4().hex[:8]}")
    drop_external_table(spark, name)
    spark.sql(f"CREATE TABLE IDENTIFIER(:t) ({schema}) USING csv OPTIONS ({TEXT_OPTIONS}) LOCATION '{location}'",
              args={"t": name})
    return location


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop table ``name`` if it exists.  Only external tables (metadata over a
    folder) are dropped; dropping keeps their files.  A managed table would
    lose its data, so it is refused."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise ValueError(f"refusing to drop managed table {name!r}; its data would be deleted")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})


def load_overwrite(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace the rows of text table ``name`` (columns matched by position)."""
    _replaced(rows, ESCAPES).write.insertInto(name, overwrite=True)


def load_append(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Add rows to text table ``name`` (columns matched by position)."""
    _replaced(rows, ESCAPES).write.insertInto(name)


def load_text_files(
    spark: SparkSession,
    name: str,
    paths: list[str] | str,
    rows: Callable[[DataFrame], DataFrame],
    overwrite: bool = False,
) -> None:
    """Load text files or folders into table ``name``, replacing its rows with
    ``overwrite`` and adding to them without.  ``rows`` turns the lines, as
    :func:`~tessera.sources.landed.read_text_files` returns them without
    numbers, into the table's columns.  All files go through one job."""
    load = load_overwrite if overwrite else load_append
    load(spark, name, rows(read_text_files(spark, paths, name, numbered=False)))


def incremental_load(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    load_col: str = "batch_no",
    loads_per_commit: int = 64,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Append ``source`` to a Parquet table load by load, exactly once.

    Pending loads are written in groups as new attempt folders
    (``<table>/data/<load_col>=<load>/run=<id>``, appended, never
    overwritten), then recorded in the commit log.  Readers see only committed
    attempts, so a group interrupted before its commit is invisible and is
    written again on restart, while committed loads are skipped.
    ``stop_after_commits`` interrupts the run (for testing restarts).  Returns
    the table as it stands."""
    log = CommitLog(spark, table_dir, load_col)
    committed = log.committed_runs().select(F.col(load_col).cast("long").alias("_load"))
    loads = source.select(F.col(load_col).cast("long").alias("_load")).distinct().join(committed, "_load", "left_anti")
    pending = sorted(r[0] for r in loads.collect())
    commits = 0
    for i in range(0, len(pending), loads_per_commit):
        group = pending[i : i + loads_per_commit]
        run = new_run()
        part = source.where(F.col(load_col).isin(group)).withColumn("run", F.lit(run))
        part.write.mode("append").partitionBy(load_col, "run").parquet(join_path(table_dir, "data"))
        log.commit_many(group, run)
        commits += 1
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
    if log.last_committed() is None:
        return source.limit(0)
    return log.read()

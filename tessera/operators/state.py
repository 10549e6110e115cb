"""Committed state of restartable jobs, kept in folders that are never
rewritten.

Every write goes to a new attempt folder ``<root>/data/<key>=<k>/run=<id>``;
once it is complete, a row ``(<key>, run)`` is appended to the commit log in
``<root>/commits``.  Readers see only committed attempts, one per key: a key
is committed once, except when a replayed micro-batch commits the same rows
again, and then the greatest run id is read, so every reader picks the same
attempt.  A write interrupted before its commit leaves an attempt that nothing
reads, a committed key is never applied twice, and a restart continues after
the last committed key.  Nothing is deleted or overwritten, so a state folder
can be shared safely between a stopped run and its restart.  Reading committed
state back from its folders also cuts the query lineage, so iterative plans do
not grow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import join_path, path_exists


def new_run() -> str:
    """A fresh attempt id."""
    return uuid.uuid4().hex[:16]


class CommitLog:
    """Attempt folders and the commit log under one root, keyed by ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str = "round"):
        self.spark = spark
        self.root = root
        self.key = key

    def _commits(self) -> DataFrame | None:
        folder = join_path(self.root, "commits")
        # The folder is there before its first commit has finished.
        if not path_exists(self.spark, join_path(folder, "_SUCCESS")):
            return None
        return self.spark.read.parquet(folder)

    def last_committed(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        value = commits.agg(F.max(self.key)).first()[0]
        return None if value is None else int(value)

    def write(self, k: int, df: DataFrame, kind: str = "data", run: str | None = None) -> str:
        """Write an attempt for key ``k`` without committing it; returns its
        run id (pass ``run`` to write several kinds of output in one attempt)."""
        run = run or new_run()
        df.write.parquet(self.attempt_path(k, run, kind))
        return run

    def commit_many(self, keys: list[int], run: str) -> None:
        rows = [(int(k), run) for k in keys]
        self.spark.createDataFrame(rows, f"{self.key} long, run string").write.mode("append").parquet(
            join_path(self.root, "commits")
        )

    def commit(self, k: int, run: str) -> None:
        self.spark.createDataFrame([(int(k), run)], f"{self.key} long, run string").write.mode("append").parquet(
            join_path(self.root, "commits")
        )

    def write_committed(self, k: int, df: DataFrame) -> DataFrame:
        """Write and commit key ``k``; returns it read back from its folder."""
        run = self.write(k, df)
        self.commit(k, run)
        return self.spark.read.parquet(self.attempt_path(k, run))

    def attempt_path(self, k: int, run: str, kind: str = "data") -> str:
        return join_path(self.root, kind, f"{self.key}={int(k)}", f"run={run}")

    def committed_runs(self) -> DataFrame:
        """(key, run) of the committed attempt of every key (the greatest run
        id where a replay committed a key twice)."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], f"{self.key} long, run string")
        return commits.groupBy(self.key).agg(F.max("run").alias("run"))

    def runs(self) -> dict[int, str]:
        """Latest committed run of every key, as a driver-side dict (one entry
        per committed key: rounds or loads, not rows)."""
        return {int(r[self.key]): r["run"] for r in self.committed_runs().collect()}

    def read_runs(self, runs: dict[int, str], upto: int, kind: str = "data") -> DataFrame:
        """Rows of the given committed attempts for keys ``0..upto``, read from
        their folders directly (no commit-log lookup)."""
        return self.spark.read.parquet(*[self.attempt_path(k, runs[k], kind) for k in range(upto + 1)])

    def path_of(self, k: int) -> str:
        row = self.committed_runs().where(F.col(self.key) == k).first()
        if row is None:
            raise KeyError(f"{self.key} {k} is not committed under {self.root}")
        return self.attempt_path(k, row["run"])

    def read(self, kind: str = "data", upto: int | None = None) -> DataFrame:
        """Rows of all committed attempts (with ``key`` as a column), up to and
        including key ``upto``.  Runs are matched by a broadcast semi-join with
        the commit log, which has one row per committed key."""
        runs = self.committed_runs()
        if upto is not None:
            runs = runs.where(F.col(self.key) <= upto)
        data = self.spark.read.parquet(join_path(self.root, kind))
        data = data.withColumn(self.key, F.col(self.key).cast("long"))
        return data.join(F.broadcast(runs), [self.key, "run"], "left_semi").drop("run")

"""Tables stored by day, of which only the changed days are written again.

Each update writes new versions of some days to a new folder and then records,
in one row, which days those are and which loads it took in.  Readers take each
day's latest recorded version.  An update that stops before it is recorded is
never read, and its loads are taken in again; recorded loads are not."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.state import new_run
from tessera.session import join_path, path_exists

Day = datetime.date


class DayTable:
    """A table with a ``day`` column under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _updates(self) -> list:
        """(nth, run, days, loads) of every update in order."""
        folder = join_path(self.root, "updates")
        if not path_exists(self.spark, join_path(folder, "_SUCCESS")):
            return []
        return self.spark.read.parquet(folder).orderBy("nth").collect()

    def loads(self) -> set[int]:
        """The loads that have been taken in."""
        return {load for update in self._updates() for load in update.loads}

    def versions(self) -> dict[Day, str]:
        """The folder with the latest version of each day."""
        return {day: self._folder(update.run, day) for update in self._updates() for day in update.days}

    def _folder(self, run: str, day: Day) -> str:
        return join_path(self.root, "data", f"run={run}", f"day={day}")

    def read(self, schema: str, days: set[Day] | None = None) -> DataFrame:
        """The rows of all days or of those among ``days`` that the table has;
        ``schema`` names the columns beside ``day``."""
        folders = [folder for day, folder in self.versions().items() if days is None or day in days]
        full = f"day date, {schema}"
        if not folders:
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(f"{schema}, run string, day date").option("basePath", join_path(self.root, "data")).parquet(*folders)
        return rows.select(*self.spark.createDataFrame([], full).columns)

    def replace(self, rows: DataFrame, days: list[Day], loads: list[int]) -> None:
        """Write ``rows`` as the new versions of ``days``, all of which must have
        rows, and record ``loads`` as taken in."""
        run, nth = new_run(), len(self._updates())
        # Ranges of (day, id) give few files a day, of like size.
        rows.repartitionByRange("day", "id").write.partitionBy("day").parquet(join_path(self.root, "data", f"run={run}"))
        record = self.spark.createDataFrame([(nth, run, days, loads)], "nth int, run string, days array<date>, loads array<long>")
        record.coalesce(1).write.mode("append").parquet(join_path(self.root, "updates"))

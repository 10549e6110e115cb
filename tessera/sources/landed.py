"""Readers for comma-separated text lines as they land, one row per line.

The input is any DataFrame with ``dataset, file_name, line_no, line`` columns
(for example text files read with ``spark.read.text`` plus the file name and
position).  Each dataset has a layout:

* ``edges``: ``node,link`` (two BIGINT fields)
* ``pairs``: ``key,value`` (INT then DOUBLE)
* ``points`` and ``centroids``: ``x,y`` (two DOUBLE fields)
* ``employees``: ``name,dno,address`` (three fields, dno an INT)
* ``departments``: ``name,dno`` (two fields, dno an INT)
* ``adjacency``: ``id,n1,n2,...`` (trailing empty fields dropped, at least one
  field, all BIGINT)

Surplus fields are always ignored.  Two reading policies exist: *lenient*
readers keep every line and turn unreadable fields into NULL; *strict* readers
keep only accepted lines and put the rest, with a reason, in a quarantine
DataFrame.  Rejection reasons are ``blank`` (empty line), ``missing_field``
(too few fields) and ``bad_value`` (a field that is not of its type).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions import text as T
from tessera.sources.sinks import materialize

# Number of required fields and the type check for each, per dataset.
LAYOUTS: dict[str, tuple[int, dict[int, str]]] = {
    "edges": (2, {0: "bigint", 1: "bigint"}),
    "pairs": (2, {0: "int", 1: "double"}),
    "points": (2, {0: "double", 1: "double"}),
    "centroids": (2, {0: "double", 1: "double"}),
    "employees": (3, {1: "int"}),
    "departments": (2, {1: "int"}),
}

_CHECKS = {"bigint": T.is_bigint, "int": T.is_int, "double": T.is_double}


def lines_of(landed: DataFrame, dataset: str) -> DataFrame:
    """The lines of one dataset; the filter reaches the Parquet scan."""
    return landed.where(F.col("dataset") == dataset)


def rejection_reason(dataset: Column | str, line: Column) -> Column:
    """NULL for an accepted line, else 'blank', 'missing_field' or 'bad_value'."""
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    parts = T.fields(line)
    n = F.size(parts)
    reason = F.when(line == "", F.lit("blank"))
    for name, (required, checks) in LAYOUTS.items():
        ok = F.lit(True)
        for idx, kind in checks.items():
            ok = ok & _CHECKS[kind](T.field(parts, idx))
        reason = reason.when(
            (ds == name) & (n < required), F.lit("missing_field")
        ).when((ds == name) & ~ok, F.lit("bad_value"))
    ragged = T.ragged_fields(line)
    reason = reason.when(
        (ds == "adjacency") & (F.size(ragged) == 0), F.lit("missing_field")
    ).when(
        (ds == "adjacency") & ~F.forall(ragged, lambda f: T.is_bigint(f)), F.lit("bad_value")
    )
    return reason


def classify(landed: DataFrame) -> DataFrame:
    """Every landed line with its rejection reason (NULL when accepted)."""
    return landed.withColumn("reason", rejection_reason("dataset", F.col("line")))


@dataclass
class StrictRead:
    """Accepted, typed rows and the quarantined lines of a strict read."""

    rows: DataFrame
    rejected: DataFrame

    def fail_if_rejected(self) -> "StrictRead":
        """Raise when any line was rejected (the strict-failure policy)."""
        first = self.rejected.select("file_name", "line_no", "reason").limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"bad input line {r.file_name}:{r.line_no} ({r.reason})")
        return self


def _strict(landed: DataFrame, dataset: str, typed: list[Column]) -> StrictRead:
    lines = classify(lines_of(landed, dataset))
    parts = T.fields(F.col("line"))
    rows = lines.where(F.col("reason").isNull()).withColumn("_f", parts).select(
        "file_name", "line_no", *typed
    )
    rejected = lines.where(F.col("reason").isNotNull()).select(
        "dataset", "file_name", "line_no", "line", "reason"
    )
    return StrictRead(rows, rejected)


def read_pairs_strict(landed: DataFrame) -> StrictRead:
    """``key INT, value DOUBLE`` from accepted ``pairs`` lines."""
    f = F.col("_f")
    return _strict(landed, "pairs", [T.as_int(T.field(f, 0)).alias("key"), T.as_double(T.field(f, 1)).alias("value")])


def read_points_strict(landed: DataFrame, dataset: str = "points") -> StrictRead:
    """``x, y DOUBLE`` from accepted ``points`` (or ``centroids``) lines."""
    f = F.col("_f")
    return _strict(landed, dataset, [T.as_double(T.field(f, 0)).alias("x"), T.as_double(T.field(f, 1)).alias("y")])


def read_adjacency_strict(landed: DataFrame) -> StrictRead:
    """``id BIGINT, adjacent ARRAY<BIGINT>`` from accepted ``adjacency`` lines."""
    lines = classify(lines_of(landed, "adjacency"))
    parts = T.ragged_fields(F.col("line"))
    rows = (
        lines.where(F.col("reason").isNull())
        .withColumn("_f", parts)
        .select(
            "file_name",
            "line_no",
            F.get(F.col("_f"), 0).try_cast("bigint").alias("id"),
            F.transform(F.slice(F.col("_f"), 2, F.greatest(F.size(F.col("_f")) - 1, F.lit(0))), lambda x: x.try_cast("bigint")).alias(
                "adjacent"
            ),
        )
    )
    rejected = lines.where(F.col("reason").isNotNull()).select("dataset", "file_name", "line_no", "line", "reason")
    return StrictRead(rows, rejected)


def read_edges_lenient(landed: DataFrame) -> DataFrame:
    """``node, link BIGINT`` for every ``edges`` line; unreadable fields are NULL."""
    return edge_rows(lines_of(landed, "edges"))


def edge_rows(lines: DataFrame) -> DataFrame:
    """``node, link BIGINT`` for every one of ``lines``; unreadable fields are NULL."""
    parts = T.fields(F.col("line"))
    return lines.select(
        "file_name",
        "line_no",
        T.as_bigint(T.field(parts, 0)).alias("node"),
        T.as_bigint(T.field(parts, 1)).alias("link"),
    )


def read_employees_lenient(landed: DataFrame) -> DataFrame:
    """Untyped ``ename, dno, address`` text fields of every ``employees`` line."""
    parts = T.fields(F.col("line"))
    return lines_of(landed, "employees").select(
        "file_name",
        "line_no",
        T.field(parts, 0).alias("ename"),
        T.field(parts, 1).alias("dno"),
        T.field(parts, 2).alias("address"),
    )


def read_departments_lenient(landed: DataFrame) -> DataFrame:
    """Untyped ``dname, dno`` text fields of every ``departments`` line."""
    parts = T.fields(F.col("line"))
    return lines_of(landed, "departments").select(
        "file_name", "line_no", T.field(parts, 0).alias("dname"), T.field(parts, 1).alias("dno")
    )


def quarantine(landed: DataFrame) -> DataFrame:
    """Every rejected line of every dataset, with its reason."""
    return classify(landed).where(F.col("reason").isNotNull()).select(
        "dataset", "file_name", "line_no", "line", "reason"
    )


def validation_report(landed: DataFrame) -> DataFrame:
    """Per file: lines, accepted and each rejection reason's count."""
    c = classify(landed)
    r = F.col("reason")
    return c.groupBy("file_name").agg(
        F.first("dataset").alias("dataset"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r.isNull()).alias("accepted"),
        F.count_if(r == "blank").alias("blank"),
        F.count_if(r == "missing_field").alias("missing_field"),
        F.count_if(r == "bad_value").alias("bad_value"),
    ).select("dataset", "file_name", "lines", "accepted", "blank", "missing_field", "bad_value")


#: File parts of 128 MB whose line counts are sent to every task; more are joined instead.
SENT_PARTS = 500_000


def read_text_files(spark: SparkSession, paths: list[str] | str, dataset: str, numbered: bool = True) -> DataFrame:
    """Landed-line rows from plain text files or folders: ``file_name`` is the
    file's path and ``line_no`` the 1-based number of the line within it.  A line
    ends at a line feed; a carriage return before it belongs to the line.

    Spark reads large files in parts, by several tasks.  A line's number is its
    place in its part plus the lines of all earlier parts of the file.  The lines
    are checkpointed first, so that parts and places stay as they were counted;
    with ``numbered=False`` they are not, and ``line_no`` is NULL."""
    source = F.col("_metadata")
    lines = spark.read.text(paths, lineSep="\n")
    if not numbered:
        return lines.select(F.lit(dataset).alias("dataset"), source.file_path.alias("file_name"),
                            F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    placed = materialize(lines.select(source.file_path.alias("file_name"), source.file_block_start.alias("part"),
                                      F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    parts = placed.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    offsets = materialize(parts.select("file_name", "part", (before - F.col("first") + 1).alias("offset")))
    if offsets.count() <= SENT_PARTS:
        offsets = F.broadcast(offsets)
    numbers = (F.col("place") + F.col("offset")).alias("line_no")
    return placed.join(offsets, ["file_name", "part"]).select(F.lit(dataset).alias("dataset"), "file_name", numbers, "line")

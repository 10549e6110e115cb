"""Removes lines that recur across documents, found through a log-template tree.

Each line is parsed down a tree of fixed depth: first its token count, then its
leading tokens, where a number is a variable field.  Lines with one path share a
template.  A template that enough documents use is boilerplate or copied text:
its first document keeps the line, later ones lose it.

Lines can open alike and go on differently, so what lies below the last level is
compared too, a few tokens at a time: a later line is only lost if most of these
pieces stand at the same place in a line of an earlier document.

A template is a hash of its path, so counting is plain aggregation with partial
sums, and a line that is in a third of all documents is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Levels of leading tokens below the token count.
DEPTH = 12
#: Lines of at least LONG_LINE tokens recur when MIN_DOCS documents have them.
LONG_LINE, MIN_DOCS = 13, 2
#: Shorter ones coincide more easily and need more documents.
SHORT_LINE, MIN_DOCS_SHORT = 4, 10
#: Up to four fields of what follows the path, or the blanks between them.
PIECE = "(?: ?[^ ]++){1,4}| ++"


def _tokens(line: Column) -> Column:
    """The number of fields between single spaces."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _path(line: Column) -> Column:
    """The leading fields, with any number as 0."""
    return F.regexp_replace(F.substring_index(line, " ", DEPTH), "[0-9]+", "0")


def _pieces(line: Column, n: Column) -> Column:
    """Hashes of the pieces after the path, with any number as 0; NULL if the
    path is the whole line."""
    rest = F.regexp_replace(F.call_function("substring_index", line, F.lit(" "), DEPTH - n), "[0-9]+", "0")
    return F.when(n > DEPTH, F.transform(F.regexp_extract_all(rest, F.lit(PIECE), F.lit(0)), lambda p: F.hash(p)))


def recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``d``, ``drop``): for each document that loses lines, their positions
    from 0.  ``d`` is the document's id; rows with an equal id are one document."""
    checkpoint_root(docs.sparkSession)
    lines = docs.select(F.col(doc_id).alias("d"), F.posexplode_outer(F.split(text, "\n", -1)).alias("pos", "line"))
    parsed = (
        lines.select("d", "pos", "line", _tokens(F.col("line")).alias("n"))
        .where(F.col("n") >= SHORT_LINE)
        .select("d", "pos", "n", F.xxhash64("n", _path(F.col("line"))).alias("t"), _pieces(F.col("line"), F.col("n")).alias("pieces"))
        .checkpoint()
    )
    # One row per template and document first: a common template is spread over all tasks.
    uses = parsed.groupBy("t", "d").agg(F.min("n").alias("n"))
    enough = F.when(F.col("n") >= LONG_LINE, MIN_DOCS).otherwise(MIN_DOCS_SHORT)
    recurring = (
        uses.groupBy("t")
        .agg(F.count(F.lit(1)).alias("docs"), F.min("d").alias("first"), F.min("n").alias("n"))
        .where(F.col("docs") >= enough)
        .select("t", "first")
    )
    alike = parsed.join(recurring, "t")
    later = ~F.col("d").eqNullSafe(F.col("first"))
    whole = alike.where(F.col("pieces").isNull() & later).select("d", "pos")
    pieces = alike.select("d", "pos", "t", F.posexplode("pieces").alias("i", "piece"))
    place = ["t", "i", "piece"]
    compared = pieces.join(pieces.groupBy(*place).agg(F.min("d").alias("first")), place)
    most = compared.groupBy("d", "pos").agg(F.avg(later.cast("int")).alias("share")).where(F.col("share") > 0.5).select("d", "pos")
    return whole.unionAll(most).groupBy("d").agg(F.collect_set("pos").alias("drop"))


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and one more column
    ``lines_dropped`` (long; a column of that name in the input is replaced).

    Every row stays, also one that loses all its lines (its text is then
    empty).  NULL texts stay NULL.  Documents without an id count as one
    document.  Repeated lines inside one document are left alone unless the
    line recurs across documents."""
    drops = recurring_lines(docs, doc_id, text).select(F.col("d").alias("__d"), F.col("drop").alias("__drop"))
    lines = F.split(text, "\n", -1)
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__drop")))
    joined = docs.join(drops, F.col(doc_id).eqNullSafe(F.col("__d")), "left").withColumn("__lines", F.when(F.col("__drop").isNotNull(), lines))
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col("__lines"), i)), "\n")
    return joined.withColumns(
        {
            text: F.when(F.col("__drop").isNull() | F.col(text).isNull(), F.col(text)).otherwise(rest),
            "lines_dropped": F.when(F.col("__drop").isNull(), 0).otherwise(F.size("__drop")).cast("long"),
        }
    ).drop("__d", "__drop", "__lines")

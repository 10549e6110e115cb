"""Finds benchmark passages inside documents with a prefix-filtered set join.

Every benchmark item is cut into shingles of 13 consecutive words (an item with
fewer words is one shingle).  A document contains a shingle only if it contains
all of its words, so a join on one word finds every candidate: with the words
ordered by how rare they are in the corpus, the prefix that full containment
needs is the rarest one alone.  Its place in the shingle fixes where the
shingle would start in the document, which must leave room for its length; the
words there are then compared one by one.

Words are kept as 64-bit hashes.  The shingles are joined in blocks of a
bounded number of rows, each broadcast, so the documents are never shuffled
however large the benchmark is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import alphanumeric_words
from tessera.session import checkpoint_root

SHINGLE_WORDS = 13
#: Rows of one broadcast block of shingles (about 200 bytes each).
BLOCK_ROWS = 100_000


def _words(text: str) -> Column:
    return F.transform(alphanumeric_words(F.col(text)), lambda w: F.xxhash64(w))


def _blocks(table: DataFrame, key: str):
    """Parts of ``table``, by hash of ``key``, that are small enough to broadcast."""
    n = max(1, math.ceil(table.count() / BLOCK_ROWS))
    for b in range(n):
        yield F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == b) if n > 1 else table)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence of any shingle), ``items`` (sorted ids, as strings, of
    the items with shingles that occur).

    NULL and empty texts have no words and no hits; an item without words never
    occurs; an item without an id still marks words but is not listed.
    Other columns of the inputs are ignored, repeated rows give equal rows, and
    an empty benchmark gives no hits."""
    checkpoint_root(docs.sparkSession)
    # Explode these with the outer form: the inner one adds a filter on the
    # array's size, which would compute the words a second time.
    corpus = docs.select(F.col(doc_id).alias("d"), F.xxhash64(F.col(text)).alias("v"), _words(text).alias("w")).checkpoint()
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), _words(item_text).alias("iw"))
    last = F.greatest(F.size("iw") - SHINGLE_WORDS, F.lit(0))
    shingles = (
        items.where(F.size("iw") > 0)
        .select("item", "iw", F.explode_outer(F.sequence(F.lit(0), last)).alias("s"))
        .select("item", F.slice("iw", F.col("s") + 1, SHINGLE_WORDS).alias("sw"))
        .distinct()
        .checkpoint()
    )
    placed = shingles.select("item", "sw", F.posexplode_outer("sw").alias("at", "word"))
    occurring = corpus.select(F.explode_outer("w").alias("word"))
    counts = _union([occurring.join(b, "word").groupBy("word").count() for b in _blocks(placed.select("word").distinct(), "word")])
    # A shingle with a word that no document has cannot occur and is left out.
    prefixes = (
        placed.join(counts, "word", "left")
        .groupBy("item", "sw")
        .agg(F.min(F.struct("count", "at", "word")).alias("rarest"), F.count_if(F.col("count").isNull()).alias("missing"))
        .where(F.col("missing") == 0)
        .select("item", "sw", F.size("sw").alias("len"), "rarest.at", "rarest.word")
        .checkpoint()
    )
    start = F.col("pos") - F.col("at")
    occurs = (
        (F.col("own") == F.col("word"))
        & (start >= 0)
        & (start + F.col("len") <= F.size("w"))
        & (F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("len")) == F.col("sw"))
    )
    each = corpus.select("d", "v", "w", F.posexplode_outer("w").alias("pos", "own"))
    hits = _union([each.join(b, occurs).select("d", "v", "item", start.alias("s"), (start + F.col("len")).alias("e")) for b in _blocks(prefixes, "word")])

    before = Window.partitionBy("d", "v").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("e") - F.greatest("s", F.coalesce(F.max("e").over(before), F.col("s"))))
    per_doc = (
        hits.distinct()
        .withColumn("n", covered)
        .groupBy("d", "v")
        .agg(F.sum("n").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
        .select(F.col("d").alias("hd"), F.col("v").alias("hv"), "n_hit", "items")
    )
    counted = corpus.select("d", "v", F.size("w").cast("long").alias("n_words"))
    return counted.join(per_doc, F.col("d").eqNullSafe(F.col("hd")) & (F.col("v") == F.col("hv")), "left").select(
        F.col("d").alias(doc_id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated() -> Column:
    """True when at least a twentieth of a document's words are benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

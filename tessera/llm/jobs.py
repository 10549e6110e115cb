"""The text-preparation operators applied to the tables of a dataset folder.

Each job reads whole tables and returns one row per document (or per query and
neighbour) with counts and digests, by which two runs can be compared."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe,
    decontamination,
    language_model,
    lexical_search,
    line_templates,
    neighbours,
    page_text,
    personal_data,
    quality,
    repetition,
    sharding,
    similarity,
    token_files,
)
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """The content of a public tokenizer file in the folder TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, the items they
    come from, and whether they are enough to call the document contaminated."""
    found = decontamination.benchmark_overlap(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of
    their spans, and all spans as kind:start:end."""
    found = personal_data.find_personal_data(read_table(spark, path, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k.name).alias(f"n_{k.name}") for k in personal_data.KINDS if k.base],
        _sha256(listed(F.filter("spans", lambda s: s["base"]))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def byte_balanced_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, path, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_recurring_lines(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return line_templates.drop_recurring_lines(read_table(spark, path, "documents"))


def byte_bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Every document encoded with a byte-level BPE vocabulary and decoded
    again: the number of ids, and digests of the ids and of the decoded text."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(read_table(spark, path, "documents"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        _sha256(F.col("ids")).alias("ids_sha256"),
        _sha256(F.col("text")).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Writes the token ids of all documents to searchable files and reads each
    document's place, length and checksum back from them."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, path, "documents"), _tokenizer("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Every document's quality scores and whether it is rejected."""
    return quality.score_quality(read_table(spark, path, "documents"), read_table(spark, path, "labels"))


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every document's log-probability under a model learned from six sevenths
    of them; the others show how well it does on new text."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(read_table(spark, path, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    return neighbours.nearest(read_table(spark, path, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def near_duplicate_components(spark: SparkSession, path: str) -> DataFrame:
    """Every document's shingle count and near-duplicate component."""
    return similarity.near_duplicates(read_table(spark, path, "documents"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs every document has, its longest one, and digests of
    all its runs and of its text without the repeats."""
    found = repetition.periodic_runs(docs)
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    # The greatest struct is the longest run, and of those the first with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        _sha256(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )


def page_main_text(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.main_text(read_table(spark, path, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def best_matches(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical_search.search(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))

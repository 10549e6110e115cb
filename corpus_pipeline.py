"""Prepares a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns those
that it keeps, as a table that is written before the next stage reads it, so a
failed run can go on from the last table.  The last stage returns token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, line_templates, quality, similarity
from tessera.session import join_path, work_dir
from tessera.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not among ``dropped``."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return _without(docs, quality.score_quality(docs, read_table(spark, sf_dir, "labels")).where("rejected"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes recurring lines out of the texts, and drops a document if nothing
    but blanks is left of it."""
    cleaned = line_templates.drop_recurring_lines(docs)
    left = (F.col("lines_dropped") == 0) | (F.trim("text") != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate component."""
    return _without(docs, similarity.near_duplicates(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark text beyond the allowed share."""
    found = decontamination.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(decontamination.is_contaminated()))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(``doc_id``, ``ids``): the token ids of every document."""
    return bpe.encode(docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; returns the last stage's table."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(join_path(folder, str(i)))
        docs = spark.read.parquet(join_path(folder, str(i)))
    return docs

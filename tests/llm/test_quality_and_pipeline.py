"""The quality classifier on held-out labels, and all pipeline stages in a row."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from tessera.llm import quality

WORDS = "stone river cloud lamp table green seven walk paper north".split()


def _text(i: int) -> str:
    """A made-up text; every second one holds a word that marks it as bad."""
    return " ".join([*(WORDS[(i * k + k) % 10] for k in range(1, 9)), "rubbish" if i % 2 else "story"])


def test_quality_of_documents_without_labels(spark):
    # Made-up labels for 40 of 300 documents; some rows are odd, and a column has a name that the operator uses.
    rows = [(i, _text(i), "en", "web", 0.5) for i in range(300)] + [(300, None, None, None, None), (301, "", "en", "", 1.0), (7, _text(7), "en", "web", 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, bad_p double")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)] + [(50, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(docs, labels).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    right = [r.rejected == (r.doc_id % 2 == 1) for r in got if 40 <= r.doc_id < 300]
    assert sum(right) / len(right) >= 0.95


def test_nothing_is_rejected_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a", "en", "x")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 0, 1)], "doc_id long, quality int, toxic int")
    assert [(r.bad_p, r.rejected) for r in quality.score_quality(docs, labels).collect()] == [(None, False)]
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_stages_keep_columns_and_narrow_the_corpus(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        after = spark.read.parquet(f"{tmp_path}/{i}")
        kept = [r.doc_id for r in after.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and set(kept) <= left, name
        assert len(kept) > len(left) / 2, name
        if i + 1 < len(corpus_pipeline.STAGES):
            assert after.columns == docs.columns, name
        docs, left = after, set(kept)
    assert docs.columns == ["doc_id", "ids"] and docs.where(F.col("ids").isNull()).count() == 0

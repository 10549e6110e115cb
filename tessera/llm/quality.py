"""A quality classifier trained by co-training on two views of a document.

One view is the text's words; the other is metadata: language, source, length
and layout.  Each view has its own logistic regression.  The documents without a
label are dealt into pools, one for each round.  Both views score a round's pool,
and documents that one view is sure of become pseudo-labelled training rows for
the other.  Rounds end when the pools do, or when the views get worse on labelled
rows held out from training.  At the end the two scores are calibrated and
combined by a small model fitted on labelled rows that neither view was trained
on, and every document is scored.

Only fitting is bounded: at most ``FIT_ROWS`` labelled rows and
``PSEUDO_ROWS`` pseudo-labelled rows a round, taken in hash order, and the ``TELLING_WORDS`` words and stems that differ most between the classes.  So a model is a
small list of weights, which tasks get as a broadcast and apply to whole texts.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from math import exp, log2
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

log = logging.getLogger(__name__)

FIT_ROWS = 20_000
PSEUDO_ROWS = 1_000
TELLING_WORDS = 5_000
ROUNDS = 4
#: How many standard deviations apart a word's shares must be to tell anything.
TELLING = 4
#: A view passes on documents whose class it gives at least this probability.
SURE = 0.98
#: One labelled row in so many is kept for calibration.
HELD_OUT = 4

VIEWS = ("words", "meta")
META_FEATURES = 4096
STEM = 4
_WORD = re.compile(r"\w+")
_CAPITALS = dict.fromkeys(range(65, 91))
_PLAIN = dict.fromkeys([32, 10, *range(48, 58), *range(65, 91), *range(97, 123)])


def _share(part: int, whole: int) -> float:
    """A share in twentieths, finer near nothing."""
    x = part / max(whole, 1)
    return int(x * 200) / 10 if x < 0.05 else int(x * 20)


def _document(text: str | None, lang: str | None, source: str | None) -> tuple[set[str], list[int]]:
    """A document's distinct words and their stems (the first letters, and a
    star), and its metadata as feature numbers."""
    text = text or ""
    words = _WORD.findall(text.lower())
    different, n = set(words), len(text)
    ascii_symbols = len(text.encode("ascii", "ignore").decode().translate(_PLAIN))
    facts = (
        ("lang", lang),
        ("source", source),
        ("length", int(log2(n + 1))),
        ("line", int(log2(n / (text.count("\n") + 1) + 1))),
        ("symbols", _share(ascii_symbols, n)),
        ("capitals", _share(n - len(text.translate(_CAPITALS)), n)),
        ("different", _share(len(different), len(words))),
    )
    stems = {w[:STEM] + "*" for w in different}
    return different | stems, [crc32(repr(f).encode()) % META_FEATURES for f in facts]


def _over(docs: DataFrame, each, columns: str) -> DataFrame:
    """``each(text, lang, source)`` for every row, as ``columns`` after ``d``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [each(t.as_py(), l.as_py(), s.as_py()) for t, l, s in zip(*batch.columns[1:])]
            arrays = [pa.array(x) for x in zip(*rows)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["d", *(c.split()[0] for c in columns.split(", "))])

    return docs.mapInArrow(run, f"d {docs.schema['d'].dataType.simpleString()}, {columns}")


def _features(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def each(text, lang, source):
        words, meta = _document(text, lang, source)
        index = known.value
        # The first number belongs to no word, so that no list is empty.
        return [0, *sorted(index[w] for w in words if w in index)], sorted(set(meta))

    return _over(docs, each, "words array<bigint>, meta array<bigint>")


def _scored(docs: DataFrame, vocabulary: dict[str, int], models: dict) -> DataFrame:
    """Each view's probability that a document is bad."""
    words, meta = models["words"], models["meta"]
    by_number = words.coefficients.toArray().tolist()
    weights = {w: by_number[i] for w, i in vocabulary.items()}
    shared = docs.sparkSession.sparkContext.broadcast((weights, words.intercept, meta.coefficients.toArray().tolist(), meta.intercept))

    def each(text, lang, source):
        weights, base, meta_weights, meta_base = shared.value
        words, meta = _document(text, lang, source)
        a = base + sum(sorted(weights[w] for w in words if w in weights))
        b = meta_base + sum(meta_weights[i] for i in sorted(set(meta)))
        return tuple(1 / (1 + exp(-max(-30.0, min(30.0, x)))) for x in (a, b))

    return _over(docs, each, "words_p double, meta_p double")


def _telling_words(docs: DataFrame, labels: DataFrame) -> dict[str, int]:
    """The words whose share of documents differs most between the classes."""
    listed = _over(docs, lambda t, l, s: (sorted(_document(t, l, s)[0]),), "word array<string>")
    totals = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = F.sum("label"), F.sum(1 - F.col("label"))
    gap = F.col("bad") / totals[1.0] - F.col("good") / totals[0.0]
    spread = F.sqrt((F.col("bad") + F.col("good")) / sum(totals.values()) * (1 / totals[1.0] + 1 / totals[0.0]))
    top = (
        listed.join(F.broadcast(labels), "d")
        .select("label", F.explode("word").alias("word"))
        .groupBy("word")
        .agg(bad.alias("bad"), good.alias("good"))
        .where(F.col("bad") + F.col("good") >= 3)
        .withColumn("apart", F.abs(gap / spread))
        .where(F.col("apart") >= TELLING)
        .orderBy(F.col("apart").desc(), "word")
        .limit(TELLING_WORDS)
    )
    return {r["word"]: i for i, r in enumerate(top.select("word").collect(), 1)}


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """(``doc_id``, ``words_p``, ``meta_p``, ``bad_p``, ``rejected``) for every
    row of ``docs``: the probability by each view and by both that the document
    is of low quality or toxic, and whether that is more likely than not.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1); rows with a
    NULL in any of them are not used, and of several for one document the worst
    counts.  NULL texts, languages and sources count as empty.  If the labelled
    documents are not of both classes, nothing can be learned: the scores are
    NULL and no document is rejected."""
    checkpoint_root(docs.sparkSession)
    corpus = docs.select(F.col(doc_id).alias("d"), F.col(text).alias("t"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"))
    order = F.xxhash64("d")
    known = (
        labels.select(F.col(doc_id).alias("d"), "quality", "toxic")
        .dropna()
        .groupBy("d")
        .agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("double")).alias("label"))
        .orderBy(order)
        .limit(FIT_ROWS)
        .join(corpus.select("d").distinct(), "d", "left_semi")
        .withColumn("held", F.pmod(F.xxhash64("d", F.lit("held out")), F.lit(HELD_OUT)) == 0)
        .checkpoint()
    )
    if known.select("label", "held").distinct().count() < 4:
        none = F.lit(None).cast("double")
        return corpus.select(F.col("d").alias(doc_id), none.alias("words_p"), none.alias("meta_p"), none.alias("bad_p"), F.lit(False).alias("rejected"))

    of = lambda chosen: corpus.join(F.broadcast(chosen.select("d")), "d", "left_semi")
    learn = known.where(~F.col("held")).select("d", "label")
    vocabulary = _telling_words(of(learn), learn)
    rows = lambda chosen: _features(of(chosen), vocabulary).join(F.broadcast(chosen), "d").checkpoint()
    first = rows(learn)
    training = dict.fromkeys(VIEWS, first)
    size = {"words": len(vocabulary) + 1, "meta": META_FEATURES}

    def fit() -> dict:
        models = {}
        for view in VIEWS:
            vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(size[view])], inputCol="present", outputCol="features")
            # Few rows in few partitions: each step of the fit is a job of its own.
            data = vectors.transform(training[view].select("label", F.col(view).cast("array<string>").alias("present"))).coalesce(4)
            models[view] = LogisticRegression(regParam=1e-4, maxIter=30, standardization=False).fit(data)
        return models

    held = known.where("held").select("d", "label")
    held_texts = of(held).checkpoint()

    def accuracy(models: dict) -> float:
        """The share of held-out rows whose class both views together get right."""
        scored = _scored(held_texts, vocabulary, models).join(F.broadcast(held), "d")
        return scored.agg(F.avg(((F.col("words_p") + F.col("meta_p") > 1) == (F.col("label") == 1)).cast("int"))).first()[0]

    # Pseudo-labels keep the classes' shares: others would shift every score.
    share = learn.agg(F.avg("label")).first()[0]
    models = fit()
    reached = accuracy(models)
    others = corpus.join(F.broadcast(known.select("d")), "d", "left_anti")
    for pool in range(ROUNDS):
        scored = _scored(others.where(F.pmod(F.xxhash64("d", F.lit("pool")), F.lit(ROUNDS)) == pool), vocabulary, models)
        sure = scored.where(" or ".join(f"{v}_p >= {SURE} or {v}_p <= {1 - SURE}" for v in VIEWS)).checkpoint()
        for view, other in (VIEWS, VIEWS[::-1]):
            # A document is bad if either view has a reason, and good only if neither has.
            p, own = F.col(f"{other}_p"), F.col(f"{view}_p")
            bad, good = (
                sure.where(c).select("d", F.lit(y).alias("label")).orderBy(order).limit(round(PSEUDO_ROWS * part))
                for c, y, part in ((p >= SURE, 1.0, share), ((p <= 1 - SURE) & (own < 0.5), 0.0, 1 - share))
            )
            training[view] = training[view].unionByName(rows(bad.unionByName(good)))
        taught = fit()
        now = accuracy(taught)
        log.info("Round %d: %.4f of the held-out rows are right, %.4f before", pool + 1, now, reached)
        if now < reached:
            break
        models, reached = taught, now

    def logits(scored: DataFrame) -> DataFrame:
        logit = lambda p: F.log(F.col(p) / (1 - F.col(p)))
        # Either view can have the reason to reject, so the larger score counts on its own too.
        views = [logit("words_p"), logit("meta_p")]
        return scored.withColumn("features", F.array(*views, F.greatest(*views)))

    fitted = logits(_scored(held_texts, vocabulary, models)).join(F.broadcast(held), "d")
    both = LogisticRegression(regParam=0.001).fit(fitted.select("label", array_to_vector("features").alias("features")))
    z = F.lit(float(both.intercept)) + sum(float(c) * F.col("features")[i] for i, c in enumerate(both.coefficients))
    return (
        logits(_scored(corpus, vocabulary, models))
        .select(F.col("d").alias(doc_id), "words_p", "meta_p", (1 / (1 + F.exp(-z))).alias("bad_p"))
        .withColumn("rejected", F.col("bad_p") > 0.5)
    )

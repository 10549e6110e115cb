"""Token ids, language-model scores and neighbours against plain versions, on
texts and vectors made up for the tests."""

import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, language_model, neighbours, token_files
from tessera.session import work_dir

TEXTS = [None, "", "It's a test, isn't it?  \n\n Yes!", "ñandú 😀 漢字 1234", "a" * 500, "x <|endoftext|> y", "the cat and the dog " * 30, "The end."]


def _docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def test_bpe_equals_the_library_and_decodes(spark):
    spec = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    plain = Tokenizer.from_str(spec)
    for r in bpe.decode(bpe.encode(_docs(spark), spec), spec).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (TEXTS[r.doc_id] or "")


def test_token_files_round_trip(spark):
    spec = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    folder, plain, want, start = work_dir(spark, "test-tokens"), Tokenizer.from_str(spec), [], 0
    token_files.write_token_files(_docs(spark), spec, folder)
    for i, t in enumerate(TEXTS):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, folder).collect())) == want


def test_pieces_give_the_ids_of_whole_texts():
    import random

    import pyarrow as pa

    spec = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    plain, encoder, pick = Tokenizer.from_str(spec), token_files.PieceEncoder(spec), random.Random(8)
    parts = ["It's", "'s", "'RE", "Word", "word", ",", "...", " ", "\n", "\t", "\u00a0", "\u2028", "e\u0301", "\u0301", "=\u0338", "\u0130", "1", "\u4e2d",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "\x00", "\x1f", "\x85", "\u03a3", "'", '"', "S", "t", "\u00c9"]
    texts = [None, "", *["".join(pick.choice(parts) for _ in range(pick.randint(1, 12))) for _ in range(4000)]]
    for a in (0, 2000):
        some = pa.array(texts, pa.string())[a : a + 2000]
        for text, ids in zip(texts[a:], encoder.encode(some)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_token_files_with_repeated_ids_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 4)
    spec = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    rows, folder = [(7, "the cat sat")] * 3 + [(8, "the"), (None, "cat")], work_dir(spark, "test-repeated")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), spec, folder)
    assert sorted(r[1:3] for r in token_files.read_token_files(spark, folder).collect()) == [(0, 2), (2, 4), (6, 4), (10, 4), (14, 2)]
    empty = work_dir(spark, "test-empty")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), spec, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_wavelet_matrix_searches():
    x = np.random.default_rng(0).integers(0, 300, 3000).astype(np.uint32)
    m = token_files.WaveletMatrix.load(token_files.WaveletMatrix.build(x).dump())
    assert (m.ids() == x).all() and [m.token(i) for i in range(0, 3000, 97)] == x[::97].tolist()
    assert m.count(7, 2000) == (x[:2000] == 7).sum() and m.count(5000) == 0
    assert [m.find(7, k) for k in range(m.count(7))] == np.flatnonzero(x == 7).tolist()


def test_language_model_base_score(spark):
    tokens = lambda t: [*(t or "").encode().lower().split(), b" "]
    count = Counter(w for t in TEXTS[:7] for w in tokens(t))
    n, v = sum(count.values()), len(count)
    for r in language_model.score_texts(_docs(spark), F.col("doc_id") < 7).collect():
        own = tokens(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in own), abs_tol=1e-9)


@pytest.mark.parametrize(("chunk", "part"), [(1_000_000, 3_000_000), (50, 200)])
def test_language_model_equals_plain_backoff(spark, monkeypatch, chunk, part):
    monkeypatch.setattr(language_model, "CHUNK", chunk)
    monkeypatch.setattr(language_model, "PART", part)
    # Made-up texts: most pairs are rare, some words of the last ones are new, and ids repeat or are missing.
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.5, 30) % 97) for _ in range(40)]
    texts = ["", "w1", *texts, "W1 w1 new w2", None, "w1 w2 " * 5000, "w1"]
    ids = [*range(len(texts) - 3), 7, 7, None]
    tokens = [[*(t or "").lower().encode().split(), b" "] for t in texts]
    learned = tokens[:30]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([b" ", *t], t))
    triples = Counter(p for t in learned for p in zip([b" ", *t], t, t[1:]))

    def after(path):
        """The probability of the last word of ``path`` after the others."""
        if len(path) == 1:
            return (words[path[0]] + 1) / (sum(words.values()) + len(words) + 1)
        order = len(path) - 2
        state, arc = ((words[path[0]], pairs[path]), (pairs[path[:2]], triples[path]))[order]
        failure = (1 + state / language_model.SCALE[order]) ** -language_model.POWER[order]
        return (1 - failure) * arc / max(state, 1) + failure * after(path[1:])

    vocabulary = [*words, b"new"]
    for state in ((b" ",), (b"w1",), (b" ", b"w1"), (b"w1", b"w2")):
        assert math.isclose(sum(after((*state, w)) for w in vocabulary), 1)

    rows = [(d, t, i < 30) for i, (d, t) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size boolean").repartition(3)
    got = [(r.doc_id, r.n_tokens, r.score) for r in language_model.score_texts(docs, F.col("size")).collect()]
    score = lambda t: sum(math.log10(after(tuple([b" ", *t][max(0, i - 1) : i + 2]))) for i in range(len(t)))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = [(d, len(t), score(t)) for d, t in zip(ids, tokens)]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=order), sorted(want, key=order)):
        assert g[:2] == w[:2] and math.isclose(g[2], w[2], rel_tol=1e-9)


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert language_model.score_texts(docs, F.lit(True)).collect() == []
    [row] = language_model.score_texts(spark.createDataFrame([("a", "b c")], docs.schema), F.lit(False)).collect()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.score) == ("a", 3, 0, 0, 0)


def test_neighbours_of_few_vectors_are_exact(spark):
    x = np.random.default_rng(1).normal(size=(60, 8))
    x[10:40] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    for q in (0, 20, 40):
        score = (x * x[q]).sum(1)
        want = [int(i) for i in np.lexsort((np.arange(60), -score)) if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


@pytest.mark.parametrize("shape", ["normal", "clustered", "one long", "varied"])
def test_neighbours_are_found_in_vectors_of_any_length(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 150)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    r = np.random.default_rng(6)
    x = r.normal(size=(3000, 64))
    if shape != "normal":
        x = x * 0.3 + r.normal(size=(30, 64))[r.integers(0, 30, 3000)]
        x /= np.linalg.norm(x, axis=1)[:, None]
    if shape == "one long":
        x[17] *= 1000
    if shape == "varied":
        x *= r.lognormal(sigma=1.0, size=(3000, 1))
    rows = [(i, v, "clash") for i, v in enumerate(x.tolist())] + [(5000, [1.0] * 3, ""), (5020, None, ""), (5040, [0.0] * 64, "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, list string").repartition(4)
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20).collect()
    scores = x[::20] @ x.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    want = {(q * 20, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}
    assert len(found) == 3000 and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.97 * len(want)
    assert neighbours.nearest(df.limit(0), F.lit(True), 20).count() == 0

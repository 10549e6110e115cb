"""Near duplicates against all pairs, on texts made up for the tests."""

import random

import numpy as np
import pytest

from tessera.llm import similarity


def expected(docs):
    sets = []
    for _, text in docs:
        w = [x.decode() for x in (text or "").encode().lower().split()]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    small = {}
    for i, (d, _) in enumerate(docs):
        small[find(i)] = min(small.get(find(i), d), d)
    return sorted((d, len(sets[i]), small[find(i)]) for i, (d, _) in enumerate(docs))


def corpus(seed, n):
    """Texts with copies, near copies at all distances, a common passage, and odd ones."""
    r = random.Random(seed)
    word = lambda: f"w{int(r.paretovariate(0.6)) % 3000}"
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d e", "a b c d e f"]
    for _ in range(n):
        t = [word() for _ in range(r.choice([3, 8, 40, 120]))]
        if r.random() < 0.3:
            t += passage
        for _ in range(r.choice([1, 1, 2, 6])):
            c = list(t)
            for _ in range(r.choice([0, 1, 2, 4])):
                c[r.randrange(len(c))] = word()
            texts.append(" ".join(c + [word() for _ in range(r.choice([0, 0, 3, 20]))]))
    texts += [" ".join([*t.split()[:-1], str(i)]) for i, t in enumerate([texts[40]] * 60)]
    r.shuffle(texts)
    return list(zip(r.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("seed, piece", [(1, 4_000_000), (2, 2_000)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, seed, piece):
    monkeypatch.setattr(similarity, "PIECE_SHINGLES", piece)
    docs = corpus(seed, 150)
    df = spark.createDataFrame([(*d, "x", 7) for d in docs], "doc_id long, text string, key string, component int")
    assert sorted(map(tuple, similarity.near_duplicates(df).collect())) == expected(docs)


def test_no_documents_and_no_ids(spark):
    schema = "doc_id long, text string"
    assert similarity.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "the same six words as here"), (None, "the same six words as here"), (5, "the same six words as here")]
    got = similarity.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == [(5, 2, 5), (None, 2, None), (None, 2, None)]


def test_tree_finds_every_connection():
    r = np.random.default_rng(3)
    base = np.unique(r.integers(0, 1 << 60, 300, dtype=np.uint64))
    sets = [np.unique(np.concatenate([base[i:], r.integers(0, 1 << 60, i, dtype=np.uint64)])) for i in r.integers(0, 20, 100)]
    sets = sorted(sets, key=len)
    links = similarity.SignatureTree(sets).links(np.zeros(100, int), np.zeros(100, int))
    assert len(links) == 99

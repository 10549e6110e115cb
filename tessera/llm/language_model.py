"""Scores texts with a smoothed n-gram model run as a weighted backoff automaton.

A state is the last two words of a text, or only the last one at its start.  A
word that followed the state in the training texts has an arc, whose weight is
its share of what followed.  Every state also has a failure arc to the state
with one word less, whose weight is what the state leaves to words that are new
after it; the less often a state was seen, the more it leaves.  A word's
probability is the sum over both ways, so all that can follow a state sums to
one.  A text is read once from left to right, and the log-probabilities on the
way add up.

The automaton holds every pair and triple of words of the training texts, so it
grows with them and no task holds it whole.  Texts are dealt into chunks.  Each
chunk asks for the states and arcs that its own texts pass, by sending them, with
how often it has them itself, to the parts of the automaton that they belong to.
A part adds up what all chunks have and answers each of them.  So a word that is
in every text is one number for each chunk, and no part gets more of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import join_path, work_dir

#: Tokens of a chunk (a longer text has a chunk of its own), and numbers that each part of the automaton is asked for.
CHUNK, PART = 1_000_000, 3_000_000
#: What states of one and of two words leave to their failure arcs: (1 + times seen / SCALE) ** -POWER.  These
#: values gave the most likely held-out texts of those tried.
SCALE, POWER = (10.0, 0.3), (0.2, 0.3)
#: Bits kept of the numbers of pairs and triples.  Among 10^13 of them, one in 7,000 shares its number by chance.
KEPT = np.uint64(2**64 - 2**8)
#: Words whose numbers a task remembers.
KNOWN_WORDS = 200_000
#: Stands for the end of a text, and for what precedes its first word.
END = b" "


class _Numbers(dict):
    """A 64-bit hash for each word, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = number = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return number


def _tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and an end."""
    return [*(text or "").encode().lower().split(), END]


def _pack(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, compressed: most high bytes are alike."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar, n: int, kind: type = np.uint64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), n * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (``d``, ``t``, ``train``) as rows of about ``CHUNK`` tokens: the ids and lengths of the texts,
    the numbers of their different words, and the places of all words among these."""
    numbers = _Numbers()
    ids, train, texts, size = [], [], [], 0

    def out() -> pa.RecordBatch:
        words, place, n = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        lengths = np.array([len(t) for t in texts], np.uint64)
        learned = np.array(train, np.uint8)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_pydict(
            {
                "ids": one(pa.concat_arrays(ids)),
                "size": [size],
                "learned": [int(lengths[learned == 1].sum())],
                "lengths": [_pack(lengths)],
                "train": [_pack(learned)],
                "different": [len(words)],
                "words": [_pack(words[order])],
                "tokens": [_pack(rank[place])],
            }
        )

    for batch in batches:
        for i, (text, learn) in enumerate(zip(batch.column(1), batch.column(2))):
            tokens = _tokens(text.as_py())
            ids.append(batch.column(0).slice(i, 1))
            train.append(learn.as_py())
            texts.append(np.fromiter(map(numbers.__getitem__, tokens), np.uint64, len(tokens)))
            size += len(tokens)
            if size >= CHUNK:
                yield out()
                ids, train, texts, size = [], [], [], 0
    if texts:
        yield out()


def _arcs(chunk: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For a chunk's texts on end: where each begins, their lengths, and a number for each word, for it
    with the word before, and for it with the two words before."""
    lengths = _unpack(chunk["lengths"], len(chunk["ids"])).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    word = _unpack(chunk["words"], chunk["different"].as_py())[_unpack(chunk["tokens"], chunk["size"].as_py(), np.uint32)]
    end = np.uint64(_Numbers()[END])
    # Every text ends with END, so END also precedes the next one.
    before = np.concatenate([[end], word[:-1]])
    state = np.concatenate([[end], before[:-1]])
    # A first word has a state of one word only.
    state[starts] = 0
    turned = lambda x: (x << np.uint64(1)) | (x >> np.uint64(63))
    pair = turned(before) ^ word
    return starts, lengths, [word, pair & KEPT, (turned(turned(state)) ^ pair) & KEPT]


def _ask(parts: int):
    """Each chunk's different numbers by part of the automaton, as steps from one to the next, with their
    counts in training texts."""
    bounds = np.array([(part << 64) // parts for part in range(parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = {name: batch.column(name)[i] for name in batch.schema.names}
                _, lengths, arcs = _arcs(chunk)
                learned = np.repeat(_unpack(chunk["train"], len(lengths), np.uint8), lengths)
                for words, numbers in enumerate(arcs, 1):
                    asked, place = np.unique(numbers, return_inverse=True)
                    n = np.bincount(place, learned).astype(np.uint32)
                    cuts = [*np.searchsorted(asked, bounds), len(asked)]
                    spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    steps = [_pack(np.diff(asked[a:b], prepend=np.uint64(0))) for _, a, b in spans]
                    rows = [(chunk["chunk"].as_py(), words, p, b - a, s, _pack(n[a:b])) for (p, a, b), s in zip(spans, steps)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["chunk", "words", "part", "size", "asked", "n"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """One part of the automaton: how often all training texts have what each chunk asks for."""
    rows = asked.to_batches()
    cells = lambda name: [cell for batch in rows for cell in batch.column(name)]
    sizes = [size.as_py() for size in cells("size")]
    numbers = np.concatenate([np.cumsum(_unpack(a, size)) for a, size in zip(cells("asked"), sizes)])
    n = np.concatenate([_unpack(a, size, np.uint32) for a, size in zip(cells("n"), sizes)])
    _, place = np.unique(numbers, return_inverse=True)
    seen = np.bincount(place, n).astype(np.uint64)
    cuts = np.cumsum(sizes)[:-1]
    answers = pa.array([_pack(a) for a in np.split(seen[place], cuts)])
    # How many of the part's numbers are known at all, in its first row.
    known = pa.array([int(np.count_nonzero(seen)), *[0] * (len(sizes) - 1)])
    return asked.select(["chunk", "words", "part", "size"]).append_column("seen", answers).append_column("known", known)


def _run(log_all: float):
    """Takes a chunk's texts through the states and arcs that they pass."""

    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = {name: chunks.column(name)[0] for name in chunks.schema.names}
        starts, lengths, arcs = _arcs(chunk)
        answers = answers.sort_by([("words", "ascending"), ("part", "ascending")])
        seen = []
        for words, numbers in enumerate(arcs, 1):
            own = answers.filter(pc.equal(answers["words"], words))
            counts = np.concatenate([_unpack(a, size.as_py()) for a, size in zip(own["seen"], own["size"])])
            seen.append(counts[np.unique(numbers, return_inverse=True)[1]].astype(np.float64))
        one, two, three = seen
        # How often each state was seen: END, which precedes the first words, as often as there are texts.
        alone = np.log10(one + 1) - log_all
        ends = one[starts[0] + lengths[0] - 1]
        states = [np.concatenate([[ends], one[:-1]]), np.concatenate([[0], two[:-1]])]
        states[1][starts] = 0
        weight = 10**alone
        for state, arc, scale, power in zip(states, (two, three), SCALE, POWER):
            failure = (1 + state / scale) ** -power
            weight = (1 - failure) * arc / np.maximum(state, 1) + failure * weight
        total = lambda values: np.add.reduceat(values, starts)
        columns = [chunk["ids"].values, lengths, total((one > 0).astype(np.int64)), total(alone), total(np.log10(weight))]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["d", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that occur in training texts), ``train_tokens``, ``base_score``
    (log10 by add-one-smoothed word counts) and ``score`` (log10 by the
    automaton).

    The model learns from the rows for which ``training`` is true; repeated
    rows count each time.  NULL and empty texts consist of their end alone.
    Texts of any length are read whole.  Without training texts every word is
    new.  Ids may be NULL or repeat.  An empty table gives no rows."""
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(join_path(folder, name))
        return spark.read.schema(table.schema).parquet(join_path(folder, name))

    source = docs.select(F.col(doc_id).alias("d"), F.col(text).alias("t"), F.coalesce(training, F.lit(False)).alias("train"))
    kind = source.schema["d"].dataType.simpleString()
    columns = f"ids array<{kind}>, size long, learned long, lengths binary, train binary, different long, words binary, tokens binary"
    chunks = written(source.mapInArrow(_chunks, columns).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    size, total = chunks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()

    asked = chunks.mapInArrow(_ask(size // PART + 1), "chunk long, words long, part long, size long, asked binary, n binary")
    answers = written(asked.groupBy("words", "part").applyInArrow(_answer, "chunk long, words long, part long, size long, seen binary, known long"), "answers")
    different = answers.where("words = 1").agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _run(float(np.log10(total + different + 1))), f"d {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(F.col("d").alias(doc_id), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")

"""Byte-level BPE encoding and decoding by depth-first traversal of a word trie.

A text is cut into words by the usual pattern of byte-level tokenizers; merges
never cross words, so each distinct word needs encoding once.  The encoding of
a prefix is fully described by its last token: what comes before that token is
the encoding of a shorter prefix.  So the words of a batch are visited in
sorted order, which is a depth-first walk through their trie, with a stack that
holds the last token of every prefix; words with a common prefix share the part
of the stack that belongs to it.  A token can follow another exactly when no
merge would have joined parts of the two before either was complete.

The vocabulary is read on the driver and broadcast (its size does not depend on
the corpus).  Each task keeps a word table of bounded size.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words that a task remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 300_000
#: Characters whose words are encoded together.
BATCH_CHARS = 4_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabulary files: printable
    characters for themselves, the other bytes for U+0100 and up in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {**{b: chr(b) for b in printable}, **{b: chr(256 + i) for i, b in enumerate(rest)}}


class Vocabulary:
    """Tokens, merges and the pairs of tokens that can be neighbours."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = _byte_letters()
        to_byte = {c: b for b, c in letters.items()}
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        self.ids: dict[bytes, int] = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in to_byte for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (as_bytes(p) for p in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b = self.ids[left], self.ids[right]
            self.rank[a, b] = rank
            self.parts.setdefault(self.ids[left + right], (a, b, rank))
        self.longest = max(map(len, self.ids))
        self._neighbours: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that end (side 1) or begin (side 0) a token while it is
        built, from whole to byte, each with the rank of the merge that takes it in."""
        out, until = [(token, float("inf"))], self.parts.get(token)
        while until:
            out.append((until[side], until[2]))
            until = self.parts.get(until[side])
        return out

    def can_follow(self, a: int, b: int) -> bool:
        known = self._neighbours.get((a, b))
        if known is None:
            # Of equal merges the left one comes first, hence < on the left and <= on the right.
            known = not any(
                (r := self.rank.get((x, y))) is not None and r < x_until and r <= y_until
                for x, x_until in self._edge(a, 1)
                for y, y_until in self._edge(b, 0)
            )
            if len(self._neighbours) > 2_000_000:
                self._neighbours.clear()
            self._neighbours[a, b] = known
        return known

    def encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each word, in sorted order, with its token ids."""
        ids, known, longest = self.ids, self._neighbours, self.longest
        last: list[tuple[int, int]] = [(-1, 0)]  # for each prefix length: last token, where it starts
        before = b""
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = ids.get(word[start:end])
                    if token is not None:
                        pair = (last[start][0], token)
                        fits = known.get(pair)
                        if start == 0 or (self.can_follow(*pair) if fits is None else fits):
                            last.append((token, start))
                            break
            out, end = [], len(word)
            while end:
                token, end = last[end]
                out.append(token)
            yield word, out[::-1]
            before = word


def _pack(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _batches(column: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column in runs of about BATCH_CHARS."""
    run, size = [], 0
    for value in column:
        text = value.as_py() or ""
        run.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``ids``): token ids of every whole text, packed as
    little-endian unsigned 32-bit integers.  ``tokenizer_json`` is the content
    of a byte-level BPE tokenizer file; the strings of its special tokens
    become those tokens.  NULL and empty texts have no ids; other columns are
    ignored and repeated rows encoded each."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, known = Vocabulary(shared.value), {}
        cut = regex.compile(_WORD).findall
        specials = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")") if vocab.special else None
        special = {t: _pack([i]) for t, i in vocab.special.items()}
        for batch in batches:
            packed: list[bytes] = []
            for texts in _batches(batch.column(1)):
                words = []
                for t in texts:
                    if specials and any(s in t for s in special):
                        words.append([w for p in specials.split(t) for w in ([p] if p in special else cut(p))])
                    else:
                        words.append(cut(t))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known.update(special)
                new = {w.encode(): w for w in set().union(*words).difference(known)}
                for word, ids in vocab.encode_words(list(new)):
                    known[new[word]] = _pack(ids)
                packed += [b"".join([known[w] for w in ws]) for ws in words]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["d", "ids"])

    source = docs.select(F.col(doc_id).alias("d"), F.col(text).cast("string").alias("t"))
    return source.mapInArrow(run, f"d {source.schema['d'].dataType.simpleString()}, ids binary").withColumnRenamed("d", doc_id)


def decode(encoded: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``encoded`` with its packed ids and, as ``text``, what they stand for.
    Bytes that are not UTF-8 become replacement characters; NULL ids give an
    empty text."""
    import numpy as np

    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Vocabulary(shared.value).tokens.__getitem__
        for batch in batches:
            texts = [b"".join(map(tokens, np.frombuffer(x.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["d", "ids", "text"])

    source = encoded.select(F.col(doc_id).alias("d"), F.col(ids).alias("ids"))
    return source.mapInArrow(run, f"d {source.schema['d'].dataType.simpleString()}, ids binary, text string").withColumnRenamed("d", doc_id)

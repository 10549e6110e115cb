"""Token ids of a corpus in compressed shard files that can be searched.

A file holds the ids of consecutive documents as a wavelet matrix: one bit
plane per binary digit of the ids, from the highest down, where each plane is
ordered by the bits before it.  With counts of ones at regular distances this
gives the token at a position, how often a token occurs before a position, and
where it occurs for the k-th time, without unpacking the file.

Documents are dealt to tasks by ranges of their ids; a task writes one file for
every ``FILE_TOKENS`` tokens or so, through Spark's writer, which commits only
complete files on any store and repeats a lost task safely.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import chunks

FILE_TOKENS = 4_000_000
#: Bytes of text that are encoded together.
CHUNK_BYTES = 4 << 20
#: Distinct pieces of at most so many characters that a task remembers; beyond it, it starts anew.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 300_000, 40
#: Bits between two stored counts of ones.
BLOCK = 512


class WaveletMatrix:
    """Built from ids with :meth:`build`, or from the bytes of :meth:`dump`."""

    def __init__(self, n: int, planes: list[tuple[np.ndarray, np.ndarray]]):
        self.n, self.planes = n, planes  # of each plane: packed bits, ones before each block

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        if ids.max(initial=0) < 1 << 16:
            ids = ids.astype(np.uint16)
        for shift in reversed(range(int(ids.max(initial=0)).bit_length())):
            bits = ids & (1 << shift) != 0
            packed = np.packbits(np.pad(bits, (0, -len(bits) % BLOCK)))
            ones = np.bitwise_count(packed).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            planes.append((packed, np.concatenate([[0], np.cumsum(ones)]).astype("<u4")))
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), planes)

    def dump(self) -> bytes:
        head = np.array([self.n, len(self.planes)], "<u8").tobytes()
        return head + b"".join(x.tobytes() for plane in self.planes for x in plane)

    @classmethod
    def load(cls, data: bytes) -> WaveletMatrix:
        n, levels = (int(x) for x in np.frombuffer(data, "<u8", 2))
        blocks, at, planes = -(-n // BLOCK), 16, []
        for _ in range(levels):
            packed = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at)
            at += packed.nbytes
            ones = np.frombuffer(data, "<u4", blocks + 1, at)
            at += ones.nbytes
            planes.append((packed, ones))
        return cls(n, planes)

    def _ones(self, level: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        packed, ones = self.planes[level]
        block = i // BLOCK
        bits = np.unpackbits(packed[block * BLOCK // 8 : -(-i // 8)])[: i - block * BLOCK]
        return int(ones[block]) + int(bits.sum())

    def _zeros(self, level: int) -> int:
        return self.n - int(self.planes[level][1][-1])

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][0][i // 8]) >> (7 - i % 8) & 1

    def token(self, i: int) -> int:
        """The token at position ``i``."""
        out = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._ones(level, i)
            i = self._zeros(level) + ones if bit else i - ones
            out = out * 2 + bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``."""
        a, b = self._range(token, self.n if end is None else end)
        return b - a

    def find(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence (from 0) of ``token``."""
        start, end = self._range(token, self.n)
        if not 0 <= k < end - start:
            raise IndexError(f"token {token} occurs {end - start} times")
        i = start + k
        for level in reversed(range(len(self.planes))):
            zeros = self._zeros(level)
            one = i >= zeros
            want = i - zeros if one else i
            lo, hi = 0, self.n - 1  # the first position with more than ``want`` such bits up to it
            while lo < hi:
                mid = (lo + hi) // 2
                ones = self._ones(level, mid + 1)
                lo, hi = (lo, mid) if (ones if one else mid + 1 - ones) > want else (mid + 1, hi)
            i = lo
        return i

    def ids(self) -> np.ndarray:
        """All tokens in order, put together from the last plane up."""
        out = np.zeros(self.n, np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level][0], count=self.n).view(bool)
            zeros, above = self._zeros(level), np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] + (1 << (len(self.planes) - 1 - level))
            out = above
        return out


#: A-Z in lower case, and white space as plain spaces.
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\r\v\f", string.ascii_lowercase.encode() + b" " * 5)
#: Words that normalizing and splitting leave as they are.
_WORD = re.compile("[a-zß-öø-ÿ]+")


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once per chunk.

    It suits tokenizers that lower-case, drop white space and never join a letter
    with punctuation after it: texts are cut at both places.  Plain words go
    straight to the merges, without the tokenizer's own preparation.  A text that holds a
    special token in any case is encoded whole, because those are matched as written."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.known = Tokenizer.from_str(tokenizer_json), {}
        merges = json.loads(tokenizer_json) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
        self.merges = Tokenizer.from_str(json.dumps(merges))
        self.merges.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.merges.no_truncation()
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[str]) -> dict[str, bytes]:
        words = [p for p in pieces if _WORD.fullmatch(p)]
        others = [p for p in pieces if not _WORD.fullmatch(p)]
        coded = self.merges.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, ends = np.array(coded.ids, "<u4"), np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))).tolist()
        packed = ids.tobytes()
        found = {w: packed[4 * a : 4 * b] for w, a, b in zip(words, [0, *ends], ends)}
        return found | dict(zip(others, self._ids(others)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = pc.fill_null(texts, "")
        valid, ends, data = texts.buffers()
        plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_PLAIN))
        lowered = pa.Array.from_buffers(texts.type, len(texts), [None, ends, plain], offset=texts.offset)
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(lowered, token).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.replace_substring_regex(lowered, r"([a-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])", r"\1 \2"), " ")
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        fresh = self._pieces(new)
        found = [fresh[p] if p in fresh else self.known[p] for p in pieces]
        self.known.update((p, ids) for p, ids in fresh.items() if len(p) <= REMEMBERED_LENGTH)
        # The ids of all pieces in the order of the texts.
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        flat, begins, order = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        lengths = sizes[order]
        stops = np.cumsum(lengths)
        ids = flat[np.repeat(begins[order] - (stops - lengths), lengths) + np.arange(lengths.sum())]
        bounds = np.append(0, stops)[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
        encoded = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(whole):
            encoded[i] = self._ids([texts[i].as_py()])[0]
        return encoded


def write_token_files(
    docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every whole text, appends ``end_id``, and writes the ids in
    ascending order of ``doc_id`` to new files in ``folder``.

    ``tokenizer_json`` is the content of a tokenizer file of the kind that
    :class:`PieceEncoder` describes.  NULL and empty texts
    have the end id only.  Documents without an id come first."""
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("d"), F.col(text).alias("t"))
    cuts = source.approxQuantile("d", [i / tasks for i in range(1, tasks)], 0.2 / tasks) if tasks > 1 else []
    shared = spark.sparkContext.broadcast((tokenizer_json, np.array(cuts)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, cuts = shared.value
        encoder, end = PieceEncoder(spec), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for chunk in chunks(batch, 1, CHUNK_BYTES):
                packed = [ids + end for ids in encoder.encode(chunk.column(1))]
                task = np.searchsorted(cuts, chunk.column(0).to_numpy(), side="right")
                yield pa.RecordBatch.from_arrays([chunk.column(0), pa.array(packed, pa.binary()), pa.array(task, pa.int32())], ["d", "ids", "task"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_, parts, size, nth = [], [], 0, TaskContext.get().partitionId() << 32

        def file() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            lengths = np.array([len(p) for p in parts], np.int64)
            columns = [pa.array([nth]), pa.array([size]), pa.array([docs_]), pa.array([lengths]), pa.array([matrix.dump()], pa.large_binary())]
            return pa.RecordBatch.from_arrays(columns, ["file", "n_tokens", "doc_ids", "lengths", "tokens"])

        for batch in batches:
            for d, ids in zip(*batch.columns[:2]):
                docs_.append(d.as_py())
                parts.append(np.frombuffer(ids.as_py(), "<u4"))
                size += len(parts[-1])
                if size >= FILE_TOKENS:
                    yield file()
                    docs_, parts, size, nth = [], [], 0, nth + 1
        if parts:
            yield file()

    encoded = source.mapInArrow(encode, "d long, ids binary, task int")
    placed = encoded.repartitionById(tasks, F.col("task")).sortWithinPartitions("d", F.xxhash64("ids"))
    files = placed.select("d", "ids").mapInArrow(build, "file long, n_tokens long, doc_ids array<long>, lengths array<long>, tokens binary")
    files.write.option("maxRecordsPerFile", 1).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``) of every document in
    the files: ids of all documents before it, its own ids with the end id, and
    the checksum of those as little-endian unsigned 32-bit integers."""
    files = spark.read.parquet(folder)
    # One narrow row per file, so a single ordered window is small.  Files are numbered in the order of their documents.
    starts = files.select("file", (F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")).alias("file_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, doc_ids, lengths, tokens in zip(*batch.columns):
                ids, ends = WaveletMatrix.load(tokens.as_py()).ids().astype("<u4"), np.cumsum(lengths.values.to_numpy())
                begins = ends - lengths.values.to_numpy()
                d = doc_ids.values
                sums = pa.array([crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)], pa.int64())
                number = pa.array(np.full(len(d), file.as_py()))
                yield pa.RecordBatch.from_arrays([d, number, pa.array(begins), pa.array(ends - begins), sums], ["doc_id", "file", "own_start", "n_tokens", "ids_crc32"])

    read = files.select("file", "doc_ids", "lengths", "tokens").mapInArrow(unpack, "doc_id long, file long, own_start long, n_tokens long, ids_crc32 long")
    return read.join(starts, "file").select("doc_id", (F.col("file_start") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")

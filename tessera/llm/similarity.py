"""Finds documents whose word shingles overlap, with signature trees.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  Documents with equal sets are one from the start.
The rest meet in three steps, none of which loses a link:

1. If shingles are put in one order for all documents, two sets that link must
   share one among the first fifth of each.  The order starts with shingles
   that only one set has, so a set with more than a fifth of these meets
   nobody; rare ones follow, so few unrelated documents meet.  Sizes of sets that link are close
   too, so only sets in the same or in neighbouring bands of size meet.  Those
   that do, directly or through others, form a neighbourhood.
2. A neighbourhood with very much text is cut into blocks that are compared two
   at a time.
3. In each neighbourhood or pair of blocks a tree is built whose nodes hold the OR of their documents'
   shingle bitmaps and the range of their sizes.  It is walked against itself:
   a pair of nodes is dropped when the largest overlap that their bitmaps and
   sizes allow is too small, or when all their documents are already connected.
   The pairs that remain are compared exactly.

Only links that connect something new are returned, so a group of thousands of
near copies gives thousands of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.traversal import connected_components
from tessera.session import checkpoint_root

SHINGLE_WORDS = 5
#: Links need PART[0] / PART[1] of the union in common.
PART = (4, 5)
#: Cells of the table that tells how common a shingle is.
RARITY_BITS = 20
#: Shingles that a task compares among its own documents, and in a bucket.
DEALT_SHINGLES, BUCKET_SHINGLES = 1_000_000, 4_000_000
#: Shingles in one piece of a neighbourhood.
PIECE_SHINGLES = 4_000_000
SIGNATURE_BITS = 8192
#: A band spans this many times the factor by which sizes of linked sets differ.
BAND_STEPS = 3
#: More than there are bands.
BANDS = 256
FANOUT = 16


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def _shingles(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = (text or "").encode().lower().split()
    if len(hashes) > 500_000:
        hashes.clear()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    if not width:
        return h
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ h[i : len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _describe(docs: DataFrame) -> DataFrame:
    """For each document (``d``, ``n``, ``key``, ``v``,
    ``bands``), and from each task parts of
    the table of how common shingles are (``part``, ``counts``)."""
    parts, names = 64, ["d", "n", "key", "v", "bands", "part", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = _WordHashes(), np.zeros(1 << RARITY_BITS, np.int32)
        for batch in batches:
            n, keys = [], []
            for text in batch.column(1):
                s = _shingles(text.as_py(), hashes)
                np.add.at(counts, _cell(s), 1)
                n.append(len(s))
                keys.append(blake2b(s.tobytes(), digest_size=16).digest())
            none = lambda t: pa.nulls(len(n), t)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(map(_vertex, keys), pa.int64()), pa.array(map(_bands, n), pa.list_(pa.int32())), none(pa.int32()), none(pa.binary())], names)
        none = lambda t: pa.nulls(parts, t)
        rows = [c.astype("<i4").tobytes() for c in np.split(counts, parts)]
        yield pa.RecordBatch.from_arrays([none(pa.int64()), none(pa.int64()), none(pa.binary()), none(pa.int64()), none(pa.list_(pa.int32())), pa.array(range(parts), pa.int32()), pa.array(rows, pa.binary())], names)

    return docs.mapInArrow(run, "d long, n long, key binary, v long, bands array<int>, part int, counts binary")


def _rarity(described: DataFrame) -> np.ndarray:
    """The whole table: its size does not depend on the corpus."""

    def add(key, part):
        return part.iloc[:1].assign(counts=sum(np.frombuffer(c, "<i4").astype("<i8") for c in part["counts"]).tobytes())

    rows = described.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(r["counts"], "<i8") for r in sorted(rows)])


def _vertex(key: bytes) -> int:
    return int.from_bytes(key[:7], "little") >> 3


def _bands(n: int) -> list[int]:
    """The bands of size in which a set meets others: its own, and the one
    below if sets there can be close enough in size to link."""
    steps = np.log(n) / np.log(PART[1] / PART[0]) + 1e-9 if n else 0
    own = int(steps / BAND_STEPS)
    return [own, own - 1] if steps < own * BAND_STEPS + 1 + 1e-6 else [own]


def _shared_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """(``v``, ``shared``): of each set, the shingles that other sets have too.

    Shingles are dealt to buckets by their value.  A task looks for shared ones
    among its own documents first and passes on at most two owners of each, so
    the most common shingle makes no bucket large."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sets, size = _WordHashes(), {}, 0

        def out() -> pa.RecordBatch:
            v = np.fromiter(sets, np.int64, len(sets))
            shingles = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(v)), [len(s) for s in sets.values()])
            order = np.argsort(shingles, kind="stable")
            _, begin, count = np.unique(shingles[order], return_index=True, return_counts=True)
            nth, owners = np.empty_like(owner), np.empty_like(owner)
            nth[order] = np.arange(len(order)) - np.repeat(begin, count)
            owners[order] = np.repeat(count, count)
            bucket = (shingles % np.uint64(buckets)).astype(np.int64)
            rows = []

            def add(bucket: int, known: bool, chosen: np.ndarray) -> None:
                if len(chosen):
                    who, n = np.unique(owner[chosen], return_counts=True)
                    rows.append((bucket, known, v[who].tobytes(), n.astype(np.int32).tobytes(), shingles[chosen].tobytes()))

            add(int(v[0] % buckets), True, np.flatnonzero(owners > 1))
            few = np.flatnonzero(nth < 2)
            few = few[np.argsort(bucket[few], kind="stable")]
            for i, chosen in enumerate(np.split(few, np.searchsorted(bucket[few], np.arange(1, buckets)))):
                add(i, False, chosen)
            types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "known", "sets", "lengths", "shingles"])

        for batch in batches:
            for text in batch.column(0):
                s = _shingles(text.as_py(), hashes)
                if len(s):
                    v = _vertex(blake2b(s.tobytes(), digest_size=16).digest())
                    size += 0 if v in sets else len(s)
                    sets[v] = s
                if size > DEALT_SHINGLES:
                    yield out()
                    sets, size = {}, 0
        if sets:
            yield out()

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        v = np.repeat(np.frombuffer(b"".join(rows["sets"]), np.int64), np.frombuffer(b"".join(rows["lengths"]), np.int32))
        shingles = np.frombuffer(b"".join(rows["shingles"]), np.int64)
        known = np.repeat(rows["known"].to_numpy(bool), rows["shingles"].map(len) // 8)
        order = np.flatnonzero(~known)
        order = order[np.argsort(shingles[order])]
        s, owner = shingles[order], v[order]
        begin = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]])[: len(s)])
        several = np.minimum.reduceat(owner, begin) < np.maximum.reduceat(owner, begin) if len(s) else np.zeros(0, bool)
        found = order[np.repeat(several, np.diff(np.append(begin, len(s))))]
        chosen = np.concatenate([np.flatnonzero(known), found])
        return pd.DataFrame({"v": v[chosen], "shingle": shingles[chosen]})

    dealt = docs.select("t").mapInArrow(deal, "bucket int, known boolean, sets binary, lengths binary, shingles binary")
    return dealt.groupBy("bucket").applyInPandas(find, "v long, shingle long").groupBy("v").agg(F.collect_set("shingle").alias("shared"))


def _first_shingles(sets: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(``shingle``, ``v``): of each set, the shingles of which any other set
    that links to it must share one; once for each band in which it meets
    others.  ``v`` names the set and the band.  ``sets`` has ``v``, ``n`` and
    ``shared``; shingles of no other set come first in the order and are left out."""
    common = sets.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, of, n = [np.zeros(0, np.uint64)], [], []
            for v, size, shared in zip(*batch.columns):
                s, size = shared.values.to_numpy().view(np.uint64), size.as_py()
                need = -(-size * PART[0] // PART[1])
                rare = s[np.lexsort((s, common.value[_cell(s)]))[: len(s) - need + 1]]
                for low in _bands(size):
                    shingles.append(rare ^ np.uint64((low + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
                    of.append(v.as_py() * BANDS + low + 1)
                    n.append(len(rare))
            v = np.repeat(np.array(of, np.int64), n)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(v)], ["shingle", "v"])

    enough = F.size("shared") * PART[1] >= F.col("n") * PART[0]
    return sets.where(enough).select("v", "n", "shared").mapInArrow(run, "shingle long, v long")


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(sets), SIGNATURE_BITS // 64), np.uint64)
    for row, s in zip(out, sets):
        bits = np.zeros(SIGNATURE_BITS, bool)
        bits[(s % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
        row[:] = np.packbits(bits).view(np.uint64)
    return out


class SignatureTree:
    """Levels of nodes over sets in order of size; level 0 are the sets.  A node
    has the OR of its bitmaps, its least and greatest size, and the most
    shingles that any of its sets has beyond its own bits."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = _bitmaps(sets)
        self.sets = sets
        self.levels = [(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1))]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, beyond = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(beyond, at)))

    def can_link(self, level: int, a: int, b: np.ndarray) -> np.ndarray:
        """Which nodes ``b`` may hold a set that links to one in node ``a``."""
        bits, low, high, beyond = self.levels[level]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(beyond[a], beyond[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return overlap * (PART[0] + PART[1]) >= PART[0] * (low[a] + low[b])

    def links(self, blocks: np.ndarray, bands: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of linked sets that connect all that is linked.  With two
        blocks, only sets of different blocks are compared; sets that are both
        in the upper band (1, not 0) are left to that band's neighbourhoods."""
        root, out = list(range(len(self.sets))), []
        across = blocks.min() != blocks.max()

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        def compare(i: int, j: int) -> None:
            if (across and blocks[i] == blocks[j]) or (bands[i] and bands[j]):
                return
            a, b = find(i), find(j)
            if a != b:
                common = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if common * PART[1] >= PART[0] * (len(self.sets[i]) + len(self.sets[j]) - common):
                    root[b] = a
                    out.append((i, j))

        top = len(self.levels) - 1
        stack = [(top, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                compare(a, b)
                continue
            width = FANOUT**level
            inside = {find(i) for x in (a, b) for i in range(x * width, min((x + 1) * width, len(root)))} if level == 1 else ()
            if len(inside) == 1:
                continue
            n = len(self.levels[level - 1][0])
            for x in range(a * FANOUT, min((a + 1) * FANOUT, n)):
                y = np.arange(max(b * FANOUT, x + (level == 1)), min((b + 1) * FANOUT, n))
                stack += [(level - 1, x, int(i)) for i in y[self.can_link(level - 1, x, y)]]
        return out


def _links_in_pieces(rows: DataFrame) -> DataFrame:
    """(``a``, ``b``): links between the documents of each piece.  ``rows`` has
    ``piece``, ``block``, ``band`` (0 or 1), ``d`` and ``t``, sorted by piece in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, piece, members = _WordHashes(), None, []

        def out() -> pa.RecordBatch:
            members.sort(key=lambda m: (len(m[3]), m[2]))
            blocks, bands = (np.array([m[i] for m in members]) for i in (0, 1))
            found = SignatureTree([m[3] for m in members]).links(blocks, bands)
            ends = [pa.array([members[pair[i]][2] for pair in found], pa.int64()) for i in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in batches:
            for p, block, band, d, t in zip(*batch.columns):
                if p.as_py() != piece:
                    if len(members) > 1:
                        yield out()
                    piece, members = p.as_py(), []
                members.append((block.as_py(), band.as_py(), d.as_py(), _shingles(t.as_py(), hashes)))
        if len(members) > 1:
            yield out()

    return rows.select("piece", "block", "band", "d", "t").mapInArrow(run, "a long, b long")


def _smallest_in_component(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) with the smallest id of each component."""
    turned = connected_components(links.select((-F.col("a")).alias("a"), (-F.col("b")).alias("b")), "a", "b")
    return turned.select((-F.col("id")).alias("id"), (-F.col("component")).alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to.

    Words are what white space separates, with A-Z in lower case.  A text with
    fewer than five words has one shingle, all of it; NULL, empty and blank
    texts have none and link with nothing.  Documents without an id link with
    nothing either and have no component.  Rows that share an id are joined
    through it.  Other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("d"), F.col(text).alias("t"))
    described = _describe(source).checkpoint()
    rarity = _rarity(described)
    each = described.where("part is null").select("d", "n", "key", "v", "bands")
    # Checkpointed so that the joins below can split a set with very many copies.
    first = each.where("n > 0 and d is not null").groupBy("key", "v", "n", "bands").agg(F.min("d").alias("d")).checkpoint()

    total = first.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_SHINGLES))
    shared_shingles = _shared_shingles(source.where("d is not null"), buckets)
    prefixes = _first_shingles(first.join(shared_shingles, "v"), rarity).persist(StorageLevel.DISK_ONLY)
    shared = prefixes.groupBy("shingle").agg(F.min("v").alias("a"), F.max("v").alias("last")).where("a < last").select("shingle", "a").checkpoint()
    met = prefixes.join(shared, "shingle").where("v <> a").select("a", F.col("v").alias("b")).distinct().checkpoint()
    prefixes.unpersist()
    neighbourhood = connected_components(met, "a", "b")

    low, band = F.explode("bands").alias("low"), F.col("bands")[0].alias("band")
    pieces = (
        first.select("d", "n", "v", band, low)
        .join(neighbourhood, F.col("v") * BANDS + F.col("low") + 1 == F.col("id"))
        .select("component", "d", "n", "band", "low")
    )
    sizes = (
        pieces.groupBy("component")
        .agg(F.ceil(F.sum("n") / PIECE_SHINGLES).cast("int").alias("blocks"), F.count_if(F.col("band") == F.col("low")).alias("own"))
        .where("own > 0")
        .select("component", "blocks")
        .checkpoint()
    )
    block = F.pmod(F.xxhash64("d"), F.col("blocks")).cast("int")
    dealt = (
        pieces.join(sizes, "component")
        .withColumn("block", block)
        .select("component", "low", "band", "d", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("piece"), "block", (F.col("band") - F.col("low")).alias("band"), "d")
    )
    placed = dealt.join(source, "d").repartition("piece").sortWithinPartitions("piece")
    links = _links_in_pieces(placed).checkpoint()
    component = _smallest_in_component(links).checkpoint()
    of_set = first.join(component, F.col("d") == F.col("id"), "left").select("key", F.coalesce("component", "d").alias("c")).checkpoint()
    component_id = F.when(F.col("d").isNotNull(), F.coalesce("c", "d"))
    return each.join(of_set, "key", "left").select(F.col("d").alias(doc_id), F.col("n").alias("n_shingles"), component_id.alias("component_id"))

"""Ranked search by terms: the documents that match each query text best.

A term scores higher the rarer it is among all documents and the more often it
occurs in a document for its length.  Each document's term scores are folded
into a sketch: every term is hashed to one of a fixed number of places, and a
place keeps the greatest score.  One matrix product looks up a batch of queries
in a batch of sketches; the sums are never below the true scores.  Documents are
then scored exactly in descending order of these bounds, until the next bound is
below a query's last rank so far.  Tasks pass on only their own best documents.

All documents are read twice, for the term counts and for the search, and never
shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from tessera.llm.text import chunks

#: Places of a sketch.  More make the bounds tighter and the product larger.
PLACES = 4096
#: Bytes of text and documents whose sketches are held at once.
CHUNK_BYTES, CHUNK_ROWS = 2 << 20, 1024
#: Documents scored exactly between two looks at the threshold.
STEP = 16
#: Characters of query text that are searched for in one pass over the documents.
QUERY_CHARS = 1 << 20
#: Per cent of a document's length that count against its terms.
LENGTH_SHARE = 75
#: Stands for a missing id, which ranks last among equal scores.
NO_ID = (1 << 63) - 1

_GAPS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_TERM_BYTES = bytes.maketrans((_GAPS + string.ascii_uppercase).encode(), (" " * len(_GAPS) + string.ascii_lowercase).encode())


def terms_of(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, only A-Z lower-cased."""
    return text.encode().translate(_TERM_BYTES).split()


class TermCounts:
    """How often each distinct term occurs in each text of a chunk."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        filled = pc.not_equal(split.flatten(), "").to_numpy(zero_copy_only=False)
        coded = split.flatten().filter(pa.array(filled)).dictionary_encode()
        ends = np.append(0, np.cumsum(filled))[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
        self.terms = coded.dictionary
        self.lengths = np.diff(ends)
        text = np.repeat(np.arange(len(texts)), self.lengths)
        #: text * distinct terms + term, in ascending order, and its occurrences.
        self.keys, self.counts = np.unique(text * len(self.terms) + coded.indices.to_numpy(), return_counts=True)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Each distinct term's place in ``vocabulary``, or -1."""
        return pc.fill_null(pc.index_in(self.terms, value_set=vocabulary), -1).to_numpy()

    def text(self) -> np.ndarray:
        return self.keys // max(1, len(self.terms))

    def term(self) -> np.ndarray:
        return self.keys % max(1, len(self.terms))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of (id, text) with everything that is no term made a space."""
    for batch in batches:
        text = pc.fill_null(batch.column(1), "")
        if text.nbytes and text.buffers()[2] is not None:
            valid, ends, data = text.buffers()
            plain = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES))
            text = pa.Array.from_buffers(text.type, len(text), [valid, ends, plain], offset=text.offset)
        yield from chunks(pa.RecordBatch.from_arrays([batch.column(0), text], ["id", "text"]), 1, CHUNK_BYTES, CHUNK_ROWS)


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= QUERY_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[Row], item_type: str, item_arrow: pa.DataType, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [terms_of(row.text) for row in block]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for terms in asked for t in terms))}
    known = spark.sparkContext.broadcast(pa.array([t.decode() for t in vocabulary], pa.string()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents with each term; then all documents that have terms, and all terms.
        totals = np.zeros(len(known.value) + 2, np.int64)
        for chunk in _texts(batches):
            found = TermCounts(chunk.column(1))
            place = found.places_in(known.value)[found.term()]
            totals[:-2] += np.bincount(place[place >= 0], minlength=len(known.value))
            totals[-2:] += (found.lengths > 0).sum(), found.lengths.sum()
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["place", "n"])

    counted = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for row in counted:
        totals[row.place] = row.n
    n_docs, n_terms = int(totals[-2]), max(1, int(totals[-1]))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in totals[:-2]], np.int64)
    # Each query's distinct terms with their weights times how often it repeats them.
    wanted = []
    for terms in asked:
        places, repeats = np.unique(np.array([vocabulary[t] for t in terms], np.int64), return_counts=True)
        wanted.append((places, weights[places] * repeats))
    lookup = np.zeros((PLACES, len(block)))
    hashed = np.array([crc32(t) % PLACES for t in vocabulary], np.int64)
    for i, (places, weight) in enumerate(wanted):
        np.add.at(lookup[:, i], hashed[places], weight)
    shared = spark.sparkContext.broadcast((wanted, lookup, [row.item for row in block]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, lookup, items = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for chunk in _texts(batches):
            found, ids = TermCounts(chunk.column(1)), chunk.column(0).to_numpy()
            if not len(found.terms):
                continue
            text = found.text()
            against = 100 - LENGTH_SHARE + LENGTH_SHARE * found.lengths * n_docs // n_terms
            scores = 1_000_000_000 * found.counts // (1000 * found.counts + 8 * against[text])
            hashed = [crc32(t) % PLACES for t in found.terms.cast(pa.binary()).to_numpy(zero_copy_only=False)]
            place = np.array(hashed, np.int64)[found.term()]
            sketches = np.zeros(len(ids) * PLACES)
            np.maximum.at(sketches, text * PLACES + place, scores)
            # Whole numbers below 2**53, so the sums are exact.
            bounds = sketches.reshape(len(ids), PLACES) @ lookup
            own = np.full(len(known.value), -1, np.int64)
            at = found.places_in(known.value)
            own[at[at >= 0]] = np.flatnonzero(at >= 0)
            for i, (places, weight) in enumerate(wanted):
                here = own[places] >= 0
                terms, weight = own[places[here]], weight[here]
                top, top_ids = best[i]
                least = max(1, top[-1] if len(top) == k else 1)
                hopeful = np.flatnonzero(bounds[:, i] >= least)
                hopeful = hopeful[np.argsort(-bounds[hopeful, i], kind="stable")]
                for a in range(0, len(hopeful), STEP):
                    if bounds[hopeful[a], i] < least:
                        break
                    some = hopeful[a : a + STEP]
                    keys = some[:, None] * len(found.terms) + terms
                    nearest = np.minimum(np.searchsorted(found.keys, keys), len(found.keys) - 1)
                    exact = (np.where(found.keys[nearest] == keys, scores[nearest], 0) * weight).sum(axis=1)
                    top, top_ids = np.append(top, exact[exact > 0]), np.append(top_ids, ids[some[exact > 0]])
                    order = np.lexsort((top_ids, -top))[:k]
                    top, top_ids = top[order], top_ids[order]
                    least = max(1, top[-1] if len(top) == k else 1)
                best[i] = top, top_ids
        query = np.repeat(np.arange(len(items)), [len(top) for top, _ in best])
        columns = [pa.array(query), pa.array(items, item_arrow).take(pa.array(query))]
        columns += [pa.array(np.concatenate(part)) for part in list(zip(*best))[::-1]]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item", "doc", "score"])

    ranked = docs.mapInArrow(search, f"query long, item {item_type}, doc long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """(``query_id``, ``rank``, ``doc_id``, ``score``): the ``k`` best documents
    for each row of ``queries``, best first, equal scores by ascending id.

    The queries pass through the driver in blocks of about ``QUERY_CHARS``
    characters, each with its own pass over the documents.  Texts are used whole;
    NULL and empty ones have no terms, and a query without terms or matches has
    no row.  Repeated rows count and rank one by one.  Ids of documents are whole
    numbers; a missing one ranks last.  Other columns are ignored."""
    source = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).alias("text")).where(F.col("text").isNotNull())
    kind = asked.schema["item"].dataType
    found = [_search_block(source, block, kind.simpleString(), to_arrow_type(kind), k) for block in _blocks(asked)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"item {kind.simpleString()}, rank int, doc long, score long")]
    columns = [F.col("item").alias(query_id), "rank", F.nullif("doc", F.lit(NO_ID)).alias(doc_id), "score"]
    return reduce(DataFrame.unionAll, [f.select(*columns) for f in found])

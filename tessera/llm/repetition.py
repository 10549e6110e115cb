"""Periodic runs: stretches of a text in which the same words recur at a fixed
distance, as left by stuck generators, templates and broken page joins.

The texts of a chunk share one grammar.  Round by round, the pairs of
neighbouring symbols that occur most often are replaced by new symbols
(Re-Pair), and what is left of each text is halved into a balanced tree.  Every
run crosses the middle of some symbol that holds it whole.  So only runs across
the middle of each symbol are looked for, once per symbol and not once per
occurrence; they are then placed wherever the symbol stands, and stretches that
lie within a longer one of the same period are dropped.

The work is local to each text, so rows are never shuffled and a lost executor
costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import chunks

#: Bytes of text that share one grammar; a longer text has its own.
CHUNK_BYTES = 2 << 20
#: Periods tried at once.
TRIED = 1 << 20
#: A run repeats its period this often, and has this many words, at least.
REPEATS, LEAST_WORDS = 4, 6


def _pair_symbols(words: np.ndarray, first_words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Symbols made of two neighbouring ones, in groups of those made together.

    Yields, for each group, (begin, middle, end) of one occurrence of each new
    symbol, and (symbol's number in the group, begin) of all occurrences."""
    starts_text = np.zeros(len(words) + 1, bool)
    starts_text[first_words] = starts_text[-1] = True
    symbols, at = words.astype(np.int64), np.arange(len(words) + 1)
    made = int(symbols.max(initial=0)) + 1
    live = ~starts_text[at[1:-1]]  # the pair that begins here may occur again
    while live.any():
        places = np.flatnonzero(live)
        pairs = symbols[places] * made + symbols[places + 1]
        _, kind, count = np.unique(pairs, return_inverse=True, return_counts=True)
        again = count[kind] > 1
        live[places[~again]] = False
        places, kind = places[again], kind[again]
        rank = np.zeros(len(symbols) + 1, np.int64)  # of the pair at each place, from index 1
        rank[places + 1] = count[kind] * (len(count) + 1) + kind + 1
        best = (rank[places + 1] >= rank[places]) & (rank[places + 1] >= rank[places + 2])
        places, kind = places[best], kind[best]
        if not len(places):
            break
        # Only equal pairs, as in a a a, can still overlap: take every other one.
        chain = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, np.arange(len(places)), 0))
        taken = (np.arange(len(places)) - chain) % 2 == 0
        places, kind = places[taken], kind[taken]
        _, one, symbol = np.unique(kind, return_index=True, return_inverse=True)
        yield at[places[one]], at[places[one] + 1], at[places[one] + 2], symbol, at[places]
        symbols[places] = made + symbol
        made += len(one)
        live = np.append(live, False)
        live[places] = live[places - 1] = True
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, at, live = symbols[kept], at[np.append(kept, True)], live[kept]
        live = live[:-1] & ~starts_text[at[1:-1]]
    while len(at) > 2:
        begins = starts_text[at[:-1]]
        place = np.arange(len(at) - 1)
        place -= np.maximum.accumulate(np.where(begins, place, 0))
        left = np.flatnonzero((place[:-1] % 2 == 0) & ~begins[1:])
        if not len(left):
            break
        yield at[left], at[left + 1], at[left + 2], np.arange(len(left)), at[left]
        at = np.delete(at, left + 1)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words of ``a`` and ``b`` are the same."""
    n, done, size = min(len(a), len(b)), 0, 32
    while done < n:
        step = min(size, n - done)
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + step, 2 * size
    return n


def _candidates(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """(symbol, period) for which a run may cross the symbol's middle.

    Such a run has half its words on one side at least, so three places there
    are compared with those one period on; few other pairs pass."""
    found = [np.zeros((2, 0), np.int64)]
    for side, room in ((1, end - middle), (-1, middle - begin)):
        most = np.where(room >= LEAST_WORDS // 2, np.minimum(room // 2, (end - begin) // REPEATS), 0)
        total = np.cumsum(most)
        a = 0
        while a < len(most):
            b = max(a + 1, int(np.searchsorted(total, total[a] - most[a] + TRIED, side="right")))
            symbol = np.repeat(np.arange(a, b), most[a:b])
            period = np.arange(len(symbol)) - np.repeat(total[a:b] - most[a:b] - (total[a] - most[a]), most[a:b]) + 1
            for part in (0, 1, 2):
                within = np.maximum(LEAST_WORDS // 2, REPEATS // 2 * period) - period - 1
                x = middle[symbol] - (side < 0) + side * (within * part // 2)
                same = words[x] == words[x + side * period]
                symbol, period = symbol[same], period[same]
            found.append(np.stack([symbol, period]))
            a = b
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _crossing_runs(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (symbol, start within it, length, period) of all runs over the
    middle of each symbol, as far as the symbol reaches."""
    runs, known, last = [], [], -1
    for symbol, period in _candidates(words, begin, middle, end).T.tolist():
        if symbol != last:
            known, last = [], symbol
        a, m, b = int(begin[symbol]), int(middle[symbol]), int(end[symbol])
        for x in (m, m - period):  # the run holds both words of one of these pairs
            if x < a or x + period >= b or words[x] != words[x + period]:
                continue
            # A known run with a divisor of this period would only be found again.
            if any(period % p == 0 and start <= x and x + period < stop and stop - start >= 2 * period for start, stop, p in known):
                continue
            stop = x + period + _agree(words[x : b - period], words[x + period : b])
            start = x - _agree(words[a:x][::-1], words[a + period : x + period][::-1])
            if stop - start >= max(LEAST_WORDS, REPEATS * period):
                known.append((start, stop, period))
                runs.append((symbol, start - a, stop - start, period))
    return np.array(runs, np.int64).reshape(-1, 4)


def find_runs(words: np.ndarray, first_words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.
    ``words`` holds the word ids of one or more texts, one after the other, and
    ``first_words`` where each text that has words begins."""
    placed = [np.zeros((0, 3), np.int64)]
    for begin, middle, end, symbol, at in _pair_symbols(words, first_words):
        long = np.flatnonzero(end - begin >= LEAST_WORDS)
        runs = _crossing_runs(words, begin[long], middle[long], end[long])
        if len(runs):
            order = np.argsort(symbol, kind="stable")
            own = long[runs[:, 0]]
            low, high = np.searchsorted(symbol[order], own), np.searchsorted(symbol[order], own, side="right")
            run = np.repeat(np.arange(len(runs)), high - low)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            starts = at[order[low[run] + nth]] + runs[run, 1]
            placed.append(np.column_stack([starts, runs[run, 2], runs[run, 3]]))
    start, length, period = np.concatenate(placed).T
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    reach = start + length + period * (len(words) + 1)  # later periods reach further than all earlier ones
    longest = np.diff(np.maximum.accumulate(reach), prepend=-1) > 0
    start, length, period = start[longest], length[longest], period[longest]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    runs = np.column_stack([start, length, period])[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _analyse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for chunk in chunks(batch, 1, CHUNK_BYTES):
            split = pc.ascii_split_whitespace(pc.fill_null(chunk.column(1), ""))
            filled = pc.not_equal(split.flatten(), "").to_numpy(zero_copy_only=False)
            words = split.flatten().filter(pa.array(filled))
            lengths = pc.list_value_length(split).to_numpy()
            ends = np.append(0, np.cumsum(filled))[np.append(0, np.cumsum(lengths))]
            ids = words.dictionary_encode().indices.to_numpy()
            runs = find_runs(ids, ends[:-1][np.diff(ends) > 0])
            # Words in a run after its first period are repeats.
            depth = np.zeros(len(ids) + 1, np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(depth[:-1]) == 0
            kept_ends = np.append(0, np.cumsum(kept))[ends]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), words.filter(pa.array(kept))), " ")
            run_ends = np.searchsorted(runs[:, 0], ends)
            text_start = np.repeat(ends[:-1], np.diff(run_ends))
            columns = [pa.array(c) for c in (runs[:, 0] - text_start, runs[:, 1], runs[:, 2])]
            found = pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kinds)))
            yield pa.RecordBatch.from_arrays([chunk.column(0), found, texts], ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``runs``, ``collapsed``) for every row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0.  A run is
    a stretch with smallest period q, of at least 6 words and 4 periods, that
    cannot be extended.  ``runs`` lists (start, length, period) by start, then
    period; ``collapsed`` is the text without the repeats, that is, without the
    words of a run after its first period, joined by single spaces.

    A NULL or empty text has no runs and an empty ``collapsed``.  Repeated rows
    each give a row.  Long texts are handled whole, in memory in proportion to
    their length.  Other columns are ignored."""
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return source.mapInArrow(_analyse, schema).withColumnRenamed("id", doc_id)

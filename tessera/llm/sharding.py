"""Splits documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text and then by id, so equal texts
lie side by side.  A histogram over that order gives the exact bytes and rows
below every cell's first key; cells in which a shard would have to end are
counted again in finer cells until each splitter is within tolerance or falls
between two documents.  Only then do the rows move, once, each to the task that
its position between the splitters names.  A text with very many copies is
split by id like any other run of rows.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: How far a splitter may be from its place, as a part of a shard's bytes.
TOLERANCE = 0.001
#: Cells for each task in the first count, and for each cell that is refined.
CELLS = 64
_HASH_BITS = 62
_LOW = (1 << 33) - 1


@dataclass(frozen=True)
class _Cell:
    first: tuple[int, int]
    last: tuple[int, int]
    size: int
    rows: int
    bin: int  # of the first count


def _count(keys: DataFrame, *by: Column) -> list:
    key = F.struct("h", "id")
    names = [f"b{i}" for i in range(len(by))]
    return (
        keys.groupBy(*[c.alias(n) for c, n in zip(by, names)])
        .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )


def _cells(rows: list, of: int | None = None) -> list[_Cell]:
    return [_Cell(tuple(r["first"]), tuple(r["last"]), r["size"], r["rows"], r["b0"] if of is None else of) for r in rows]


def _refine(keys: DataFrame, cells: list[_Cell]) -> dict[tuple[int, int], list[_Cell]]:
    """Finer cells for each of ``cells``, from one pass over the keys."""
    which, part = F.lit(None).cast("int"), F.lit(0)
    for i, c in enumerate(cells):
        axis = 0 if c.first[0] < c.last[0] else 1
        lo, hi = c.first[axis], c.last[axis]
        own = (F.col("h") == lo) if axis == 0 and lo == hi else F.col("h").between(c.first[0], c.last[0])
        if axis == 1:
            own = own & F.col("id").between(lo, hi)
        offset = F.col("h" if axis == 0 else "id").cast("decimal(38,0)") - F.lit(str(lo)).cast("decimal(20,0)")
        finer = F.floor(offset * CELLS / F.lit(str(hi - lo + 1)).cast("decimal(20,0)")).cast("int")
        which, part = F.when(own, i).otherwise(which), F.when(own, finer).otherwise(part)
    out: dict[tuple[int, int], list[_Cell]] = {c.first: [] for c in cells}
    for r in _count(keys.withColumn("which", which).where("which is not null"), F.col("which"), part):
        c = cells[r["b0"]]
        out[c.first] += _cells([r], c.bin)
    return out


def _splitters(keys: DataFrame, shards: int, per_shard: int) -> tuple[list[_Cell], list[int], list[int], int]:
    """All cells in order; the cells (by index) that start a task's range; the
    shard of each range; the number of bins of the first count."""
    bins = CELLS * shards * per_shard
    width = (1 << _HASH_BITS) // bins + 1
    cells = sorted(_cells(_count(keys, F.floor(F.col("h") / F.lit(width)).cast("int"))), key=lambda c: c.first)
    total = sum(c.size for c in cells)
    ranges = shards * per_shard
    slack = {True: TOLERANCE * total / shards, False: 0.25 * total / ranges}
    while True:
        below = [0]
        for c in cells:
            below.append(below[-1] + c.size)
        starts, coarse = [0], {}
        for s in range(1, ranges):
            target = total * s / ranges
            i = bisect_left(below, target)
            i = i if i == 0 or below[i] - target <= target - below[i - 1] else i - 1
            starts.append(i)
            if abs(below[i] - target) > slack[s % per_shard == 0]:
                j = min(len(cells) - 1, i if below[i] < target else i - 1)
                if cells[j].first != cells[j].last:
                    coarse[cells[j].first] = cells[j]
        if not coarse:
            return cells, starts, [s // per_shard for s in range(ranges)], bins
        finer = _refine(keys, list(coarse.values()))
        cells = sorted([x for c in cells for x in finer.get(c.first, [c])], key=lambda c: c.first)


def _literal(values: list[int]) -> Column:
    """A constant array, built as one string so that a long one plans quickly."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def shard_by_bytes(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with three more columns (replacing any of these names):
    ``size`` (UTF-8 bytes of the text plus one), ``shard`` (0 to ``shards``-1)
    and ``slot`` (position in the shard, from 0 without gaps).

    The bytes of the shards differ by at most a thousandth or so, or by one
    document where documents are larger than that.  A NULL text has size 1.
    Rows without an id sort first; repeated rows get a slot each.  An empty
    table stays empty."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    h = F.xxhash64(F.col(text)).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))
    lowest = F.lit(-(1 << 63)).cast("long")
    key_id = F.coalesce(F.col(doc_id).cast("long"), lowest)
    keys = docs.select(h.alias("h"), key_id.alias("id"), size.alias("size")).checkpoint()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_shard = max(1, round(tasks / shards))
    cells, starts, shard_of, bins = _splitters(keys, shards, per_shard)
    kept = docs.withColumns({"size": size, "__h": h, "__id": key_id})
    if not cells:
        return kept.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).drop("__h", "__id")

    rows = [0]
    for c in cells:
        rows.append(rows[-1] + c.rows)
    # The range of a row: those that start at or before its bin of the first
    # count, and those that start inside the bin and not after the row.
    first_of: dict[int, int] = {}
    for i, c in enumerate(cells):
        first_of.setdefault(c.bin, i)
    at_bin, inside = [0] * bins, {}
    for r, i in enumerate(starts[1:], 1):
        if i == len(cells):
            continue
        b = cells[i].bin
        if first_of[b] == i:
            at_bin[b] += 1
        else:
            inside.setdefault(b, []).append(cells[i].first)
    base, run = [], 0
    for b in range(bins):
        run += at_bin[b]
        base.append(run)
        run += len(inside.get(b, []))
    width = (1 << _HASH_BITS) // bins + 1
    own_bin = F.floor(F.col("__h") / F.lit(width)).cast("int")
    place = F.get(_literal(base), own_bin)
    for b, firsts in inside.items():
        after = F.lit(0)
        for fh, fid in firsts:
            after = after + F.when((F.col("__h") > fh) | ((F.col("__h") == fh) & (F.col("__id") >= fid)), 1).otherwise(0)
        place = place + F.when(own_bin == b, after).otherwise(0)
    ranges = len(starts)
    below = [rows[i] for i in starts]
    first_range = [next(r for r in range(ranges) if shard_of[r] == s) for s in range(shards)]
    offset = [below[r] - below[first_range[shard_of[r]]] for r in range(ranges)]
    moved = (
        kept.withColumn("__range", place.cast("int"))
        .repartitionById(ranges, F.col("__range"))
        .sortWithinPartitions("__h", "__id")
    )
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW))
    offsets = F.split(F.lit(",".join(map(str, offset))), ",").cast("array<long>")
    return moved.withColumns(
        {"shard": F.get(_literal(shard_of), F.col("__range")), "slot": F.get(offsets, F.col("__range")) + in_range}
    ).drop("__h", "__id", "__range")

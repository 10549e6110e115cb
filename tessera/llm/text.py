"""What the text operators share: column expressions and steps over Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def alphanumeric_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case.
    NULL has none.  One character map and a split at a single character are
    several times faster than a split by a regular expression."""
    gaps = "".join(c for c in map(chr, range(128)) if not c.isalnum())
    mapped = F.translate(F.coalesce(text, F.lit("")), gaps + string.ascii_uppercase, " " * len(gaps) + string.ascii_lowercase)
    return F.array_remove(F.split(mapped, " ", -1), "")


def chunks(batch: pa.RecordBatch, column: int, most_bytes: int, most_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with at most ``most_bytes`` of text in ``column``
    and ``most_rows`` rows; a longer text has a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    a = 0
    while a < len(sizes):
        before = sizes[a - 1] if a else 0
        b = min(a + most_rows, max(a + 1, int(np.searchsorted(sizes, before + most_bytes, side="right"))))
        yield batch.slice(a, b - a)
        a = b

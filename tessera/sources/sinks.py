"""Text outputs: one formatted line per row, headerless."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tessera.functions.formatting import joined


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint directory, so that writing it
    and returning it do not both recompute its plan."""
    from tessera.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def write_lines(df: DataFrame, path: str, line: Column) -> None:
    """Write ``line`` for every row of ``df`` as text part files.  When ``df``
    is sorted, part files follow the order (part-00000 holds the first rows)."""
    df.select(line.alias("value")).write.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write all columns joined by ``sep``; NULL becomes an empty field."""
    write_lines(df, path, joined(sep, *[df[c] for c in df.columns]))

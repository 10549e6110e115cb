"""Output line layouts: comma, tab, 'a<TAB>b c' and '(a,b)'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    # Plain decimal or string text; a NULL field becomes an empty field so that
    # field positions never shift.
    return F.coalesce(c.cast("string"), F.lit(""))


def joined(sep: str, *cols: Column) -> Column:
    """Fields joined by ``sep``."""
    out = _text(cols[0])
    for c in cols[1:]:
        out = F.concat(out, F.lit(sep), _text(c))
    return out


def parenthesised(*cols: Column) -> Column:
    """'(a,b,...)'."""
    return F.concat(F.lit("("), joined(",", *cols), F.lit(")"))

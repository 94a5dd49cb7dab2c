"""Text keys and markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.arithmetic import ColumnLike, _col


def lookup_key(*parts: ColumnLike) -> Column:
    """Concatenate the parts as text with no separator; NULL if any part is NULL."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def contains_marker(columns: list[ColumnLike], marker: str, null_masks_left: bool = True) -> Column:
    """Case-sensitive test that any column contains ``marker``; never NULL.

    With ``null_masks_left`` (the run's established behaviour) the columns are OR-ed left to right
    and a NULL running result counts as false before the next column is added: a NULL first
    column therefore hides a match in the second, while later columns still count. Without it the
    test is a plain OR with NULL as false.
    """
    tests = [_col(c).contains(marker) for c in columns]
    if not null_masks_left:
        out = F.lit(False)
        for t in tests:
            out = out | F.coalesce(t, F.lit(False))
        return out
    acc = tests[0]
    for t in tests[1:]:
        acc = F.when(acc.isNull(), F.lit(False)).otherwise(acc | F.coalesce(t, F.lit(False)))
    return F.coalesce(acc, F.lit(False))

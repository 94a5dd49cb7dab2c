"""Rule selection: first matching condition wins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.arithmetic import ColumnLike, _col


def select_by_rules(rules: Iterable[tuple[Column, ColumnLike]], default: ColumnLike | None = None) -> Column:
    """Value of the first rule whose condition is true; a NULL condition counts as false."""
    out = None
    for condition, value in rules:
        v = _col(value)
        out = F.when(condition, v) if out is None else out.when(condition, v)
    if out is None:
        return _col(default) if default is not None else F.lit(None)
    return out.otherwise(_col(default)) if default is not None else out


def keep_if(test: Column, value: ColumnLike, replacement: ColumnLike) -> Column:
    """``value`` where ``test`` is true, else ``replacement``; an unknown test takes the replacement.

    This is how floors and caps are applied, so a missing comparison never keeps a value.
    """
    return F.when(test, _col(value)).otherwise(_col(replacement))

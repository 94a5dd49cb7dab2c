"""Date parsing and day arithmetic for text dates such as ``2025-09-15T00:00:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.arithmetic import ColumnLike, _col


def parse_date_prefix(text: ColumnLike, strict: bool = True) -> Column:
    """Date in the first ten characters of ``text`` (``yyyy-MM-dd``); NULL stays NULL.

    In strict mode a non-NULL text whose prefix is not a valid calendar date fails the job, so a
    malformed export is never priced silently. The lenient mode returns NULL instead, for
    validation and quarantine.
    """
    raw = _col(text)
    parsed = F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd")
    if not strict:
        return parsed
    return (F.when(raw.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit("malformed date text: "), raw)).cast("date"))
            .otherwise(parsed))


def days_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def weeks_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Whole-day difference divided by seven, as a double."""
    return days_between(end, start).cast("double") / F.lit(7.0)

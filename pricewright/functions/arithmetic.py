"""Division and rounding with explicit semantics.

Two conventions meet in the run. Margin and stock metrics follow IEEE float rules: ``x / 0`` is
plus or minus infinity by the sign of ``x`` and ``0 / 0`` is missing. Prices follow SQL rules: a
zero divisor gives NULL. Spark with ANSI mode raises on both, so each division names its
convention. NaN never leaves these helpers: it becomes NULL, because Spark orders NaN above every
number while the run treats it as missing in comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | float | int



def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(value: ColumnLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def nan_to_null(value: ColumnLike) -> Column:
    """NaN becomes NULL; infinities are kept."""
    return F.nanvl(_col(value).cast("double"), _null_double())


def ieee_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Float division: ``x / 0`` is +/-infinity by the sign of ``x``, ``0 / 0`` and NaN are NULL."""
    a, b = _col(numerator).cast("double"), _col(denominator).cast("double")
    by_zero = (F.when(a > 0, F.lit(float("inf")))
               .when(a < 0, F.lit(float("-inf")))
               .otherwise(_null_double()))
    return nan_to_null(F.when(b == 0, by_zero).otherwise(a / b))


def null_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """SQL division: NULL on a zero divisor; NaN is NULL."""
    return nan_to_null(F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")))


def round_half_even(value: ColumnLike, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to even, computed as ``rint(x * 10^d) / 10^d``.

    This is the float rounding of array libraries (0.5015 -> 0.501 at three digits), which
    ``bround`` does not reproduce because it rounds the decimal expansion instead.
    """
    x = _col(value).cast("double")
    if digits == 0:
        return F.rint(x)
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(value: ColumnLike, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties away from zero (SQL ``ROUND``)."""
    return F.round(_col(value).cast("double"), digits)


def strict_least(*values: ColumnLike) -> Column:
    """Smallest argument, or NULL when any argument is NULL (SQL scalar ``MIN``)."""
    cols = [_col(v) for v in values]
    return F.when(_all_not_null(cols), F.least(*cols))


def strict_greatest(*values: ColumnLike) -> Column:
    """Largest argument, or NULL when any argument is NULL (SQL scalar ``MAX``)."""
    cols = [_col(v) for v in values]
    return F.when(_all_not_null(cols), F.greatest(*cols))


def _all_not_null(cols: list[Column]) -> Column:
    test = cols[0].isNotNull()
    for c in cols[1:]:
        test = test & c.isNotNull()
    return test

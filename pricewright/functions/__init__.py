"""Column expressions shared by the operators: division and rounding with the run's numeric
semantics, date parsing, text keys and rule selection. Everything returns a native ``Column``, so
expressions stay inside whole-stage code generation."""

from pricewright.functions.arithmetic import (
    ieee_divide,
    nan_to_null,
    null_divide,
    round_half_even,
    round_half_up,
    strict_greatest,
    strict_least,
)
from pricewright.functions.dates import days_between, parse_date_prefix, weeks_between
from pricewright.functions.rules import keep_if, select_by_rules
from pricewright.functions.text import contains_marker, lookup_key

__all__ = [
    "contains_marker",
    "days_between",
    "ieee_divide",
    "keep_if",
    "lookup_key",
    "nan_to_null",
    "null_divide",
    "parse_date_prefix",
    "round_half_even",
    "round_half_up",
    "select_by_rules",
    "strict_greatest",
    "strict_least",
    "weeks_between",
]

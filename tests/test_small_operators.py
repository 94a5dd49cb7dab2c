"""Library operators the weekly run does not call directly, and numeric helpers as properties."""

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.functions import ieee_divide, null_divide, round_half_even, round_half_up
from pricewright.operators.catalog import drop_null_keys, fill_defaults, project_columns
from pricewright.operators.joins import count_matches, flag_membership, lookup_first


def test_membership_counts_and_first_lookup(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "sku string")
    # Invented lookup rows: a repeated key, a NULL key and a late first row.
    lookup = spark.createDataFrame([("a", 0.1, 3), ("a", 0.2, 1), (None, 0.9, 0), ("c", 0.3, 5)],
                                   "sku string, v double, seq long")
    flags = {(r.sku, r.member) for r in flag_membership(rows, lookup, "member").collect()}
    assert flags == {("a", "Y"), ("b", "N"), (None, "N")}
    assert rows.count() == flag_membership(rows, lookup, "member").count()
    counts = sorted((r.sku or "", r.n) for r in count_matches(rows, lookup, "n").collect())
    assert counts == [("", 0), ("a", 2), ("a", 2), ("b", 0)]
    first = {r.sku: r.v for r in lookup_first(rows, lookup, "v", "seq").collect()}
    assert first == {"a": 0.2, "b": None, None: None}


def test_projection_defaults_and_null_keys(spark):
    df = spark.createDataFrame([("a", None), (None, 3)], "sku string, qty long")
    out = project_columns(df, ["sku", "qty", "missing"], {"qty": "units"}, {"run": "w1"})
    assert out.columns == ["sku", "units", "missing", "run"]
    filled = fill_defaults(df, {"qty": 0})
    assert sorted(r.qty for r in filled.collect()) == [0, 3]
    assert [r.sku for r in drop_null_keys(df).collect()] == ["a"]


def ieee(a, b):
    if a is None or b is None:
        return None
    if b == 0:
        return math.copysign(math.inf, a) if a != 0 else None
    q = a / b
    return None if math.isnan(q) else q


finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(finite | st.just(0.0) | st.none(), finite | st.just(0.0) | st.none()),
                min_size=1, max_size=60))
def test_division_matches_float_semantics(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double")
    got = df.select(ieee_divide("a", "b").alias("i"), null_divide("a", "b").alias("s")).collect()
    for (a, b), row in zip(pairs, got):
        assert row.i == ieee(a, b)
        expected = None if a is None or b is None or b == 0 else a / b
        assert row.s == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e5, max_value=1e5, allow_nan=False), min_size=1, max_size=60))
def test_rounding_matches_decimal_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_half_up("x", 0).alias("u0"), round_half_up("x", 2).alias("u2"),
                    round_half_even("x", 3).alias("e3")).collect()
    for v, row in zip(values, got):
        assert row.u0 == float(Decimal(repr(v)).quantize(Decimal("1"), ROUND_HALF_UP))
        assert row.u2 == float(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert row.e3 == round(v * 1000.0) / 1000.0

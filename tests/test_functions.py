import math

import pytest
from pyspark.sql import functions as F

from pricewright.functions import (
    contains_marker,
    ieee_divide,
    null_divide,
    parse_date_prefix,
    round_half_even,
    round_half_up,
    strict_greatest,
    strict_least,
)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_ieee_divide(spark):
    assert one(spark, ieee_divide(F.lit(1.0), F.lit(0.0))) == math.inf
    assert one(spark, ieee_divide(F.lit(-2.0), F.lit(0.0))) == -math.inf
    assert one(spark, ieee_divide(F.lit(0.0), F.lit(0.0))) is None
    assert one(spark, ieee_divide(F.lit(float("inf")), F.lit(float("inf")))) is None
    assert one(spark, ieee_divide(F.lit(None).cast("double"), F.lit(0.0))) is None
    assert one(spark, ieee_divide(F.lit(3.0), F.lit(2.0))) == 1.5


def test_null_divide(spark):
    assert one(spark, null_divide(F.lit(1.0), F.lit(0.0))) is None
    assert one(spark, null_divide(F.lit(3.0), F.lit(2.0))) == 1.5


def test_rounding(spark):
    assert one(spark, round_half_even(F.lit(0.5015), 3)) == 0.501
    assert one(spark, round_half_even(F.lit(12.5), 0)) == 12.0
    assert one(spark, round_half_even(F.lit(-12.43), 0)) == -12.0
    assert one(spark, round_half_up(F.lit(209.5), 0)) == 210.0
    assert one(spark, round_half_up(F.lit(-2.5), 0)) == -3.0
    assert one(spark, round_half_up(F.lit(0.285), 2)) == 0.29


def test_strict_least_greatest(spark):
    assert one(spark, strict_least(F.lit(1.0), F.lit(None).cast("double"))) is None
    assert one(spark, strict_greatest(F.lit(1.0), F.lit(2.0))) == 2.0
    assert one(spark, strict_least(F.lit(1.0), F.lit(2.0))) == 1.0


@pytest.mark.parametrize("flags,expected", [
    (("Added", "No", "No"), True),
    ((None, "Added", "No"), False),   # a missing first flag hides the second
    ((None, "No", "Added"), True),    # but not the third
    (("No", None, "Added"), True),
    (("No", "No", None), False),
    (("ADDED", "No", "No"), False),   # case-sensitive
])
def test_contains_marker(spark, flags, expected):
    df = spark.createDataFrame([flags], "a string, b string, c string")
    assert df.select(contains_marker(["a", "b", "c"], "dded").alias("v")).first().v is expected


def test_parse_date_prefix(spark):
    df = spark.createDataFrame([("2025-09-15T00:00:00",), ("2025-09-15 10:11:12",), (None,)], "d string")
    out = [r.v for r in df.select(parse_date_prefix("d").alias("v")).collect()]
    assert [str(v) if v else None for v in out] == ["2025-09-15", "2025-09-15", None]


def test_parse_date_prefix_strict_fails_on_malformed(spark):
    # Made-up malformed date text, to check that a bad export fails loudly.
    df = spark.createDataFrame([("2025-13-45T00:00:00",)], "d string")
    with pytest.raises(Exception, match="malformed date text"):
        df.select(parse_date_prefix("d")).collect()
    lenient = df.select(parse_date_prefix("d", strict=False).alias("v")).first().v
    assert lenient is None

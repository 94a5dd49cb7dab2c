"""Each job with reference SQL gives the same rows as that SQL run by DuckDB over the same tables."""

import pytest

from pricewright.plans import backfill, queries
from pricewright.plans.reference_sql import REFERENCE_SQL
from pricewright.streaming import jobs as streams
from tests.compare import compare, duckdb_over, spark_and_sql

BATCH = [n for n in REFERENCE_SQL if hasattr(queries, n)]
STREAM = [n for n in REFERENCE_SQL if hasattr(streams, n)]


def job(name):
    return getattr(queries, name, None) or getattr(streams, name, None) or getattr(backfill, name)


def check(spark, folder, name):
    df = job(name)(spark, folder)
    spark_rows, sql_rows = spark_and_sql(df, duckdb_over(folder), REFERENCE_SQL[name])
    differing, only_spark, only_sql = compare(spark_rows, sql_rows)
    assert differing == 0, f"{name}: only in Spark {only_spark}, only in SQL {only_sql}"
    return len(spark_rows)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sf001(spark, data_root, name):
    check(spark, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_on_odd_rows(spark, data_root, name):
    """The odd tables carry NULLs, repeated rows and repeated keys in every column."""
    check(spark, f"{data_root}/odd", name)


@pytest.mark.parametrize("name", STREAM)
def test_stream_matches_reference(spark, data_root, name):
    check(spark, f"{data_root}/sf0.001", name)

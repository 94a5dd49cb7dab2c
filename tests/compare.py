"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["products", "carryovers", "price_books", "promos", "promo_exclusions", "price_archive",
          "brand_exclusions", "variable_costs", "protected_subcategories"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if math.isinf(value):
            return value
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(spark_rows, sql_rows, digits: int = 9) -> tuple[int, list, list]:
    """Number of differing rows and samples of rows only in Spark / only in SQL."""
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    only_a, only_b = a - b, b - a
    return (sum(only_a.values()) + sum(only_b.values()),
            list(only_a.elements())[:3], list(only_b.elements())[:3])


def spark_and_sql(spark_df, con, sql: str):
    """Collect both sides with the Spark column order."""
    cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    order = [rel.columns.index(c) for c in cols]
    sql_rows = [tuple(row[i] for i in order) for row in rel.fetchall()]
    return spark_rows, sql_rows

"""Writers for snapshots, the dated price archive and the run's reports.

All of them write beside what is there and then switch readers over (see ``publishing``): a rerun replaces
its own date, also with no rows, other dates stay, and a run that fails leaves the old rows readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from pricewright.sources.publishing import Publication
from pricewright.sources.tables import cast_by_name


def dated(calc_date) -> str:
    """The part of a publication that holds one calculation date."""
    return f"calc_date={calc_date}"


def write_dated(df: DataFrame, root: str, calc_date: str, fmt: str = "parquet") -> int:
    """Replace the rows of ``calc_date`` in the table at ``root``; returns how many there are now."""
    table = Publication(df.sparkSession, root, fmt)
    return table.publish({"": df.drop("calc_date")}, dated(calc_date))[""]


def read_dated(spark: SparkSession, root: str, dates: list | None = None, fmt: str = "parquet",
               schema: StructType | str | None = None) -> DataFrame:
    """The table at ``root`` with its ``calc_date``; with ``dates``, only their files are read."""
    return Publication(spark, root, fmt).read("", None if dates is None else [dated(d) for d in dates], schema)


def write_archive(df: DataFrame, root: str, calc_date: str) -> int:
    """Save the week's archive prices as the rows of ``calc_date`` in the archive at ``root``."""
    return write_dated(df, root, calc_date)


def format_decimals(df: DataFrame, digits: int = 2) -> DataFrame:
    """Render float columns as text with ``digits`` decimals (NULL stays NULL), for CSV reports."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(c.isNotNull(), F.format_string(f"%.{digits}f", c)).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_snapshot_csv(df: DataFrame, root: str) -> int:
    """Save a header CSV snapshot of a whole table, replacing the one at ``root``."""
    return Publication(df.sparkSession, root, "csv").publish({"": df})[""]


def read_snapshot_csv(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The CSV snapshot at ``root``, typed by ``schema``."""
    raw = Publication(spark, root, "csv").read()
    return raw if schema is None else cast_by_name(raw, schema)


def write_reports(tables: dict[str, DataFrame], root: str, calc_date: str | None = None,
                             fmt: str = "parquet") -> dict[str, int]:
    """Replace the named tables under ``root`` all at once and return the rows written of each.

    With ``calc_date`` only that date's rows are replaced; without it the whole tables are, as for the
    undated upload copy. CSV output renders floats at two decimals.
    """
    out = {name: format_decimals(df) if fmt == "csv" else df for name, df in tables.items()}
    return Publication(next(iter(tables.values())).sparkSession, root, fmt).publish(
        out, "" if calc_date is None else dated(calc_date))

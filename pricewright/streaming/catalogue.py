"""Streaming intake of the seasonal export, with malformed rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.config import RunConfig
from pricewright.functions import parse_date_prefix
from pricewright.operators.catalog import catalogue_intake

INTAKE_COLUMNS = ["sku", "brand", "season", "season_group", "subcat", "subcat_merch",
                  "publishing_day", "available_qty", "eur_cost_price", "net_whs_value", "pb_im",
                  "pb_row1", "segment"]


def _bad_date(df: DataFrame) -> F.Column:
    return F.col("publishing_date").isNotNull() & parse_date_prefix("publishing_date", strict=False).isNull()


def intake_rows(source: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows the weekly run prices: well-dated rows through the batch intake, in its columns."""
    good = source.where(~_bad_date(source))
    return catalogue_intake(good, cfg, strict_dates=False).select(*INTAKE_COLUMNS)


def quarantine_rows(source: DataFrame) -> DataFrame:
    """Rows whose publishing date is malformed, with the reason."""
    return source.where(_bad_date(source)).withColumn("reason", F.lit("bad_date"))


def start_intake(source: DataFrame, cfg: RunConfig, intake_path: str, quarantine_path: str,
                 checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two append streams (kept rows, quarantined rows), each with its own checkpoint.

    Both use the file sink, whose commit log makes every row land exactly once across restarts.
    """
    queries = []
    for name, rows, path in (("intake", intake_rows(source, cfg), intake_path),
                             ("quarantine", quarantine_rows(source), quarantine_path)):
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint_root}/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries

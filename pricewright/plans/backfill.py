"""Weekly backfill: rerun the run for past calculation dates, oldest first.

Each run holds carry-over IM prices at the archive the previous run wrote (the ratchet), so the
runs form a chain. Every run writes its archive partition before the next starts: the written
table is what the next run reads, which also cuts the lineage between runs. The loop is over a
handful of dates on the driver; every run is an ordinary distributed job.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.config import RunConfig
from pricewright.plans.weekly_run import run_pricing
from pricewright.session import fresh_dir, output_dir
from pricewright.sources.sinks import read_dated, write_archive
from pricewright.sources.snapshots import inputs_as_of
from pricewright.sources.tables import PricingInputs, load_inputs


def weekly_backfill(inputs: PricingInputs, dates: list[str], archive_root: str,
                    cfg: RunConfig = RunConfig(), snapshots: str | None = None) -> DataFrame:
    """Run the weekly pricing for each date in ``dates`` in order and return the archive rows.

    The first run ratchets against the latest run of ``inputs.price_archive`` before its date;
    each later run against the rows the previous run wrote under ``archive_root``. With ``snapshots``, the
    folder of ``save_snapshots``, each run uses the lists as they were on its date.
    """
    spark = inputs.products.sparkSession
    previous_archive = inputs.price_archive
    ordered = sorted(dict.fromkeys(dates))
    for calc_date in ordered:
        run_cfg = replace(cfg.with_calc_date(calc_date), ratchet_carryovers=True)
        prior = previous_archive.where(F.col("calc_date") < F.lit(calc_date).cast("date"))
        previous_date = prior.agg(F.max("calc_date")).scalar()
        then = inputs if snapshots is None else inputs_as_of(inputs, snapshots, calc_date)
        run = run_pricing(then.replace(price_archive=one_row_per_sku(prior)), run_cfg, previous_date)
        write_archive(run.archive, archive_root, calc_date)
        previous_archive = read_dated(spark, archive_root)
    if not ordered:
        return spark.createDataFrame([], "sku string, pb_im_arc double, pb_ce_arc double, "
                                         "pb_xsln1_arc double, calc_date date")
    return read_dated(spark, archive_root, ordered).select("sku", "pb_im_arc", "pb_ce_arc", "pb_xsln1_arc", "calc_date")


def one_row_per_sku(archive: DataFrame) -> DataFrame:
    """Each run's lowest archived prices per SKU, so that a SKU on several rows doesn't multiply."""
    prices = ["pb_im_arc", "pb_ce_arc", "pb_xsln1_arc"]
    return (archive.where(F.col("sku").isNotNull()).groupBy("sku", "calc_date")
            .agg(*[F.min(p).alias(p) for p in prices]).select("sku", *prices, "calc_date"))


def archive_run_dates(archive: DataFrame) -> list[str]:
    """Distinct run dates of an archive (one per weekly run, so a short list)."""
    rows = archive.where(F.col("calc_date").isNotNull()).select("calc_date").distinct().collect()
    return sorted(r.calc_date.isoformat() for r in rows)


def weekly_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the weekly pricing for every run date of the given archive, oldest first.

    Lists that published runs saved on or before a date are used as they were then.
    """
    inputs = load_inputs(spark, tables_dir)
    dates = archive_run_dates(inputs.price_archive)
    return weekly_backfill(inputs, dates, f"{fresh_dir(spark, 'backfill')}/archive",
                           snapshots=f"{output_dir(spark, 'published', tables_dir)}/inputs")

"""Publishing a run: detail, summary and upload reports, and the dated archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.config import RunConfig
from pricewright.plans.weekly_run import SEGMENT_NAMES, PricingRun, run_pricing
from pricewright.session import fresh_dir, output_dir
from pricewright.sources.sinks import write_archive, write_reports
from pricewright.sources.snapshots import save_snapshots
from pricewright.sources.tables import load_inputs

# Sheet of each published table in the reports' own naming.
SHEETS = {"new": "SS26", "current": "AW25", "last": "SS25", "old": "OLD", "carryover": "CO", "reseller": "AB",
          "all_prices": "ALL"}


def detail_report(run: PricingRun) -> dict[str, DataFrame]:
    """Every intermediate column of the five policies and of reseller pricing."""
    return {f"detail/{seg}": run.detail(seg) for seg in SEGMENT_NAMES} | {"detail/reseller": run.reseller_detail}


def summary_report(run: PricingRun) -> dict[str, DataFrame]:
    """All prices, the five segment summaries and the reseller summary."""
    return ({"summary/all_prices": run.consolidated} | {f"summary/{seg}": run.summary(seg) for seg in SEGMENT_NAMES}
            | {"summary/reseller": run.reseller_summary})


def publish_run(run: PricingRun, root: str, fmt: str = "parquet", stage_root: str | None = None) -> dict[str, int]:
    """Publish the archive and all three reports of a run and return the rows written of each table.

    Detail and summary tables of the date are replaced together under ``<root>/reports``, the undated upload
    copy under ``<root>/upload``, and, always as Parquet, the archive under ``<root>/archive`` and the lists that
    the run used under ``<root>/inputs``, for later reruns of this date. What the
    tables share is first written once under ``stage_root`` (default: a fresh folder under the session's
    shared work folder).
    """
    spark, date = run.inputs.products.sparkSession, run.cfg.calc_date
    save_snapshots(run.inputs, f"{root}/inputs", date)
    run = run.materialize(stage_root or fresh_dir(spark, "stage", date))
    written = write_reports(detail_report(run) | summary_report(run), f"{root}/reports", date, fmt)
    upload = {"all_prices": run.consolidated, "reseller": run.reseller_summary}
    written |= {f"upload/{name}": rows for name, rows in write_reports(upload, f"{root}/upload", None, fmt).items()}
    return written | {"archive": write_archive(run.archive, f"{root}/archive", date)}


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weekly pricing, publish all its reports, and count the rows of each published table."""
    run = run_pricing(load_inputs(spark, tables_dir), RunConfig())
    written = publish_run(run, output_dir(spark, "published", tables_dir))
    rows = [(report, SHEETS[table], n) for name, n in written.items()
            for report, _, table in [name.partition("/")] if table]
    return spark.createDataFrame(rows, "report string, sheet string, rows long")

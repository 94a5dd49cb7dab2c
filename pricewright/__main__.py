"""Run one week: ``python -m pricewright --tables DIR --out DIR [--calc-date YYYY-MM-DD]``.

Reads the input tables (``<name>.parquet`` under ``--tables``), prices the catalogue and writes
the dated archive and the detail, summary and upload reports under ``--out``, then prints the rows written of
each table. Under ``spark-submit`` the session comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from pricewright.config import RunConfig
from pricewright.plans.reports import publish_run
from pricewright.plans.weekly_run import run_pricing
from pricewright.sources import load_inputs


def main(argv: list[str] | None = None) -> dict[str, int]:
    parser = argparse.ArgumentParser(prog="pricewright", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet input tables")
    parser.add_argument("--out", required=True, help="folder for the archive and reports")
    parser.add_argument("--calc-date", default=RunConfig().calc_date, help="calculation date")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="report format")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("pricewright").getOrCreate()
    run = run_pricing(load_inputs(spark, args.tables), RunConfig().with_calc_date(args.calc_date))
    written = publish_run(run, args.out, args.format)
    print(json.dumps(written, indent=1, sort_keys=True))
    return written


if __name__ == "__main__":
    main()

"""Catalogue intake: filters, date parsing, defaults and season segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import RunConfig
from pricewright.functions import days_between, parse_date_prefix
from pricewright.functions.compiled import per_config

SEGMENTS = ("new", "current", "last", "old")


def project_columns(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None,
                    constants: dict[str, object] | None = None) -> DataFrame:
    """Select ``columns`` (absent ones become NULL), rename, and add constant columns."""
    present = set(df.columns)
    cols = [F.col(f"`{c}`") if c in present else F.lit(None).alias(c) for c in columns]
    out = df.select(*cols)
    if renames:
        out = out.withColumnsRenamed(renames)
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    return out


def drop_null_keys(df: DataFrame, key: str = "sku") -> DataFrame:
    """Rows with a non-NULL ``key``."""
    return df.where(F.col(key).isNotNull())


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by their defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def filter_catalog(df: DataFrame, cfg: RunConfig, test_season: bool = True) -> DataFrame:
    """Drop the blocked season, the restricted group and blocked brands; NULLs pass.

    Comparisons are exact (case and spaces count). Carry-overs skip the season test.
    """
    return df.where(_catalog_filter(cfg, test_season))


@per_config
def _catalog_filter(cfg: RunConfig, test_season: bool) -> Column:
    keep = ~F.col("season_group").eqNullSafe(cfg.restricted_group)
    if test_season:
        keep = keep & ~F.col("season").eqNullSafe(cfg.blocked_season)
    for brand in cfg.blocked_brands:
        keep = keep & ~F.col("brand").eqNullSafe(brand)
    return keep


def filter_min_age(df: DataFrame, calc_date: str, days: int = 14,
                   date_column: str = "publishing_day") -> DataFrame:
    """Keep rows published more than ``days`` days before ``calc_date``; NULL dates drop."""
    return df.where(days_between(F.lit(calc_date).cast("date"), F.col(date_column)) > days)


def label_seasons(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """``segment`` of every row by exact season; NULL for the carry-over season."""
    return df.withColumn("segment", _segment_exprs(cfg)[0])


def segment_seasons(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Label rows new, current, last or old by exact season; the carry-over season drops.

    Every other season, NULL and odd spellings included, is ``old``.
    """
    return label_seasons(df, cfg).where(_segment_exprs(cfg)[1])


@per_config
def _segment_exprs(cfg: RunConfig) -> tuple[Column, Column]:
    season = F.col("season")
    segment = (F.when(season == cfg.new.season, "new")
               .when(season == cfg.current.season, "current")
               .when(season == cfg.last.season, "last")
               .when(season == cfg.carryover_season, F.lit(None))
               .otherwise("old"))
    return segment, ~F.col("season").eqNullSafe(cfg.carryover_season)


def catalogue_intake(products: DataFrame, cfg: RunConfig, strict_dates: bool = True) -> DataFrame:
    """Seasonal export as the run prices it: filtered, dated, old enough and segmented.

    Adds ``publishing_day``; all input columns are kept. With ``strict_dates`` a malformed
    publishing date fails the job.
    """
    df = filter_catalog(products, cfg, test_season=True)
    df = df.withColumn("publishing_day", parse_date_prefix("publishing_date", strict_dates))
    df = filter_min_age(df, cfg.calc_date, cfg.min_age_days)
    return segment_seasons(df, cfg)


def carryover_intake(carryovers: DataFrame, cfg: RunConfig, strict_dates: bool = True) -> DataFrame:
    """Carry-over export as the run prices it: filtered, dated, old enough, movements filled.

    Adds ``publishing_day`` and ``ops_day`` (the average receipt date); missing last-month
    movements become 0. The season is not tested.
    """
    df = filter_catalog(carryovers, cfg, test_season=False)
    df = df.withColumns({
        "publishing_day": parse_date_prefix("publishing_date", strict_dates),
        "ops_day": parse_date_prefix("avg_ops_date", strict_dates),
    })
    df = filter_min_age(df, cfg.calc_date, cfg.min_age_days)
    return fill_defaults(df, {"received_lm": 0, "returned_lm": 0, "sold_lm": 0})


def union_segments(*dfs: DataFrame) -> DataFrame:
    """Union by column name; columns missing from a part are NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

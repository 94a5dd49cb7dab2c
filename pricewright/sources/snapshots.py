"""Snapshots of the lists a run used, so that a past week can be priced with the lists of that week."""

from __future__ import annotations

from datetime import date

from pricewright import schemas
from pricewright.sources.publishing import Publication
from pricewright.sources.sinks import dated, write_dated
from pricewright.sources.tables import PricingInputs

LISTS = ("price_books", "promos", "promo_exclusions", "brand_exclusions", "variable_costs", "protected_subcategories")


def save_snapshots(inputs: PricingInputs, root: str, calc_date: str, names: tuple[str, ...] = LISTS) -> dict[str, int]:
    """Save the named input tables as those of ``calc_date`` and return their rows."""
    return {name: write_dated(inputs.table(name), f"{root}/{name}", calc_date) for name in names}


def inputs_as_of(inputs: PricingInputs, root: str, calc_date: str) -> PricingInputs:
    """``inputs`` with each table as its latest snapshot on or before ``calc_date`` has it.

    Tables without such a snapshot are taken as they are now. Only the chosen snapshot's files are read.
    """
    spark, limit, then = inputs.products.sparkSession, date.fromisoformat(calc_date), {}
    for name in PricingInputs.NAMES:
        table = Publication(spark, f"{root}/{name}")
        days = [d for part in table.versions() if (d := date.fromisoformat(part.removeprefix("calc_date="))) <= limit]
        if name != "price_archive" and days:
            then[name] = table.read("", [dated(max(days))], schemas.TABLES[name]).drop("calc_date")
    return inputs.replace(**then)

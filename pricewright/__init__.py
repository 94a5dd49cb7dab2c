"""pricewright: a weekly markdown and price-book run for a fashion catalogue, on Spark.

From catalogue exports, stock movements, promotions and price books it measures sell-through
and weeks of cover, revises each SKU's target margin under seasonal and carry-over policies,
turns margins into channel and reseller prices, applies promotion and brand exclusions, and
writes dated archives and reports. Every step is a lazy DataFrame transformation.
"""

from pricewright.config import RunConfig

__all__ = ["RunConfig"]

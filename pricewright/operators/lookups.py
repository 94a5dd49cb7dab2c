"""Small fixed lookups joined to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions import lookup_key


def tag_protected(df: DataFrame, protected: DataFrame) -> DataFrame:
    """Attach ``brand_subcat`` and ``protected`` of the matching protected-group rows.

    The row key is ``lower(brand) + lower(subcat_merch)`` with no separator (NULL if either is
    NULL); the lookup key is used as stored. A NULL key matches lookup rows with a NULL key.
    Each matching lookup row gives one output row; no match gives one row with NULLs.
    """
    dim = protected.select(F.col("brand_subcat"), F.col("protected"))
    key = lookup_key(F.lower(F.col("brand")), F.lower(F.col("subcat_merch")))
    tagged = df.withColumn("_protect_key", key)
    return (tagged.join(dim, F.col("_protect_key").eqNullSafe(F.col("brand_subcat")), "left")
            .drop("_protect_key"))

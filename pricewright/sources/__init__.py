"""Sources and sinks: exports read by header with declared types, JDBC lookups, price books in
long form, and dated snapshot, archive and report writers."""

from pricewright.sources.jdbc import read_jdbc
from pricewright.sources.publishing import Publication
from pricewright.sources.sinks import (
    format_decimals,
    read_dated,
    read_snapshot_csv,
    write_archive,
    write_dated,
    write_reports,
    write_snapshot_csv,
)
from pricewright.sources.tables import (
    PricingInputs,
    load_inputs,
    read_csv,
    read_price_books,
    read_table,
    table_path,
)

__all__ = [
    "PricingInputs",
    "Publication",
    "format_decimals",
    "load_inputs",
    "read_csv",
    "read_dated",
    "read_jdbc",
    "read_price_books",
    "read_snapshot_csv",
    "read_table",
    "table_path",
    "write_archive",
    "write_dated",
    "write_reports",
    "write_snapshot_csv",
]

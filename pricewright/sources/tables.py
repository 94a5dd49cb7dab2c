"""Reading the run's inputs.

Every table is read lazily and cast by column name to its declared schema, so Catalyst prunes
unused columns and pushes filters into the Parquet scan. Nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewright import schemas
from pricewright.config import PRICE_BOOKS
from pricewright.sources.publishing import CSV


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.<fmt>``."""
    return os.path.join(root, f"{name}.{fmt}")


def _parsed(value: Column, field: StructField) -> Column:
    """Text as the field's type; text that is none of that type fails the job, whatever the session's settings."""
    if isinstance(field.dataType, StringType):
        return value
    parsed, kind = value.try_cast(field.dataType), field.dataType.simpleString()
    message = F.concat(F.lit(f"{field.name} holds no {kind}: "), value)
    return F.when(value.isNotNull() & parsed.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(parsed)


def cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema``, found by name in any order and case; a column that is absent is NULL."""
    present = {f.name.lower(): f for f in df.schema}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            value = F.lit(None).cast(field.dataType)
        elif isinstance(source.dataType, StringType):
            value = _parsed(F.col(f"`{source.name}`"), field)
        else:
            value = F.col(f"`{source.name}`").cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table by column name with the declared ``schema``.

    Parquet binds columns by name, so the declared schema is passed to the reader and no file
    footer is opened while planning. CSV is read as text by header and cast by name.
    """
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return cast_by_name(spark.read.format(fmt).load(path), schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read a header CSV without losing or shifting a value.

    Columns are found by header name; with ``schema`` they are typed, and a number or date that is none fails
    the job. Quoted text may hold commas, doubled quotes and line breaks, spaces at its ends stay, and an
    empty field is NULL. Files whose headers differ fail instead of shifting columns. With ``multi_line=False``
    large files are split over tasks, which needs text without line breaks.
    """
    raw = spark.read.options(**CSV, inferSchema=False, enforceSchema=False, multiLine=multi_line).csv(path)
    return raw if schema is None else cast_by_name(raw, schema)


def read_price_books(spark: SparkSession, root: str, books: tuple[str, ...] = PRICE_BOOKS,
                     fmt: str = "parquet") -> DataFrame:
    """Read the named books from a long-form export under ``root``.

    ``root`` is either a single long-form table (columns ``book, sku, amount, ...``) or a folder
    partitioned as ``book=<name>/``; in both cases the ``book`` filter prunes the scan.
    """
    df = read_table(spark, root, schemas.PRICE_BOOKS, fmt)
    return df.where(F.col("book").isin(*books))


class PricingInputs:
    """The run's input tables as lazy DataFrames, each declared on first use.

    Built either from a folder (``PricingInputs.from_folder``) or from DataFrames given by name.
    """

    NAMES = tuple(schemas.TABLES)

    def __init__(self, loader=None, **frames: DataFrame):
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown input tables: {sorted(unknown)}")
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "PricingInputs":
        def loader(name: str) -> DataFrame:
            return read_table(spark, table_path(root, name, fmt), schemas.TABLES[name], fmt)

        return cls(loader)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"input table {name!r} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "PricingInputs":
        """A copy with some tables replaced."""
        out = PricingInputs(self._loader, **self._frames)
        out._frames.update(frames)
        return out

    products = property(lambda self: self.table("products"))
    carryovers = property(lambda self: self.table("carryovers"))
    promos = property(lambda self: self.table("promos"))
    promo_exclusions = property(lambda self: self.table("promo_exclusions"))
    brand_exclusions = property(lambda self: self.table("brand_exclusions"))
    variable_costs = property(lambda self: self.table("variable_costs"))
    protected_subcategories = property(lambda self: self.table("protected_subcategories"))
    price_books = property(lambda self: self.table("price_books"))
    price_archive = property(lambda self: self.table("price_archive"))


def load_inputs(spark: SparkSession, root: str, fmt: str = "parquet") -> PricingInputs:
    """Inputs stored as ``<root>/<name>.<fmt>``, each read lazily with its declared schema."""
    return PricingInputs.from_folder(spark, root, fmt)

"""Tables that readers see change all at once.

Each publication writes new files beside the old ones, ``<table>/<part>/version=<id>``, and ends with one
commit record, an empty file under ``_commits``. Readers take the version that the latest record of a part
names. A run that stops half way leaves no record, so what was published before stays readable, and
tables published together never mix two runs. Earlier versions stay until the storage's own retention
rule removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Standard quoting: a quote inside quoted text is doubled. Spaces at the ends of text are kept.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` to the new folder ``path`` and return its rows, counted while they are written."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format(fmt).options(**(CSV if fmt == "csv" else {})).save(path)
    return seen.get.get("rows", 0)


@dataclass(frozen=True)
class Publication:
    """Tables kept under one folder, in parts such as ``calc_date=2026-02-03``.

    The part ``""`` stands for a whole table that has no parts.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def _records(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> dict[str, str]:
        """The version that readers see of each part, by part."""
        path, files = self._records()
        if not files.exists(path):
            return {}
        names = [f.getPath().getName() for f in files.listStatus(path)]
        return {part: version for part, _, version in sorted((n.rsplit(".", 2) for n in names), key=lambda n: n[1:])}

    def publish(self, tables: dict[str, DataFrame], part: str = "") -> dict[str, int]:
        """Replace ``part`` of the named tables together and return the rows written of each table.

        The same tables belong in each publication. The name ``""`` stands for a single table at ``root`` itself.
        """
        version = f"v{uuid.uuid4().hex}"
        rows = {name: write_counted(df, self._path(name, part, version), self.fmt) for name, df in tables.items()}
        self.commit(part, version)
        return rows

    def commit(self, part: str, version: str) -> None:
        """Switch the readers of ``part`` over to ``version``."""
        path, files = self._records()
        files.mkdirs(path)
        turn = 1 + max([0, *(int(f.getPath().getName().rsplit(".", 2)[1]) for f in files.listStatus(path))])
        if not files.createNewFile(self.spark._jvm.org.apache.hadoop.fs.Path(path, f"{part}.{turn:010d}.{version}")):
            raise FileExistsError(f"{self.root}: {version} was committed before")

    def _path(self, name: str, part: str, version: str) -> str:
        return "/".join(x for x in (self.root, name, part, f"version={version}") if x)

    def read(self, name: str = "", parts: list[str] | None = None, schema: StructType | str | None = None) -> DataFrame:
        """What is published of a table, with a column for the parts; only the files of ``parts``, if given."""
        found = {p: v for p, v in self.versions().items() if parts is None or p in parts}
        if not found:
            raise FileNotFoundError(f"nothing is published under {self.root}" + (f" for {parts}" if parts else ""))
        reader = self.spark.read.format(self.fmt).options(**(CSV | {"multiLine": True} if self.fmt == "csv" else {}))
        reader = reader.option("basePath", f"{self.root}/{name}".rstrip("/"))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load([self._path(name, p, v) for p, v in found.items()]).drop("version")

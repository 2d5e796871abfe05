"""Versioned Parquet tables with publish-last semantics.

Each load writes every table it changes to ``<root>/<table>/version=<n>`` and
only then appends ``n`` to ``<root>/_published``. Readers take the highest
published version, so a load that fails half way is never seen, and running a
version again overwrites only its own unpublished folders. Nothing is ever
written to a path the same plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


#: Tables hold response texts, which this codec keeps in a fraction of the space of Spark's default.
CODEC = "zstd"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"

    def _published(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_published")
        except AnalysisException:
            return None

    def latest_version(self) -> int | None:
        p = self._published()
        if p is None:
            return None
        return p.agg(F.max("version")).first()[0]

    def is_published(self, version: int) -> bool:
        p = self._published()
        return p is not None and p.where(F.col("version") == version).limit(1).count() > 0

    def table_version(self, name: str, at: int | None = None) -> int | None:
        """The version holding ``name`` as of published version ``at`` (default: latest)."""
        p = self._published()
        if p is None:
            return None
        p = p.where(F.array_contains("tables", name))
        if at is not None:
            p = p.where(F.col("version") <= at)
        return p.agg(F.max("version")).first()[0]

    def read(self, name: str, at: int | None = None) -> DataFrame | None:
        v = self.table_version(name, at)
        if v is None:
            return None
        return self.spark.read.parquet(self._path(name, v))

    def superseded(self) -> list[str]:
        """Folders of table versions that newer published ones replace."""
        p = self._published()
        if p is None:
            return []
        held = p.select(F.explode("tables").alias("name"), "version").distinct()
        newest = F.max("version").over(Window.partitionBy("name"))
        old = held.withColumn("newest", newest).where("version < newest").orderBy("name", "version").collect()  # a row for each table and load
        return [self._path(r["name"], r["version"]) for r in old]

    def save(self, name: str, version: int, df: DataFrame) -> DataFrame:
        """Write one table of a version that is not published yet, and read it back."""
        df.write.mode("overwrite").parquet(self._path(name, version), compression=CODEC)
        return self.spark.read.parquet(self._path(name, version))

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write the tables of one version, then publish it."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self._path(name, version), compression=CODEC)
        self.write_marker(version, sorted(tables))

    def write_marker(self, version: int, tables: list[str]) -> None:
        """Publish a version: the last step of a load."""
        marker = self.spark.createDataFrame([(version, tables)], "version bigint, tables array<string>")
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_published")

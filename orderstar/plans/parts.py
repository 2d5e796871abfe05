"""Tables kept in parts, of which a load rewrites only those it changes.

A part is a month, or a range of ids. Each load writes the parts that change under
its own version, and a log of their row counts. The log names the version that holds
each part, so a table is its newest published parts. A merge compares the rows that a
load computed anew with those they replace: if no row differs, nothing is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderstar.plans.store import CODEC, TableStore

LOG = ("version bigint, table_name string, part bigint, rows_before bigint, added bigint, changed bigint, "
       "removed bigint, rows_after bigint")


class PartStore(TableStore):
    """A table store whose tables are written and read by part."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._unpublished: list[Row] = []
        self._published_log: list[Row] | None = None  # read once, until this store publishes

    def load_log(self) -> DataFrame:
        """Per published load, table and part written: rows before, added, changed, removed and after."""
        empty = self.spark.createDataFrame([], LOG)
        latest = self.latest_version()
        try:
            return empty if latest is None else self.spark.read.schema(LOG).parquet(f"{self.root}/_log").where(F.col("version") <= latest).drop("load")
        except AnalysisException:
            return empty

    def parts(self, name: str) -> dict[int, Row]:
        """The newest log row of each part of a table, this load's own included."""
        if self._published_log is None:  # a row for each part and load
            self._published_log = sorted(self.load_log().collect(), key=lambda r: r.version)
        return {r.part: r for r in [*self._published_log, *self._unpublished] if r.table_name == name}

    def read_parts(self, name: str, only: Sequence[int] | None = None, since: int | None = None) -> DataFrame | None:
        """The table with a column ``part``, or those parts of it that are named or not before ``since``."""
        held = self.parts(name)
        if not held:
            return None
        wanted = [r for p, r in held.items() if r.rows_after and (only is None or p in only) and (since is None or p >= since)]
        any_part = next((r for r in held.values() if r.rows_after), None)
        if any_part is None:
            return None
        path = lambda r: f"{self._path(name, r.version)}/part={r.part}"
        read = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*map(path, wanted or [any_part]))
        read = read.withColumn("part", F.col("part").cast("bigint")).drop("version")
        return read if wanted else read.limit(0)

    def rows_of(self, name: str, keys: DataFrame) -> DataFrame | None:
        """The table's rows with the given keys. Only the parts that hold one are read in full."""
        table = self.read_parts(name)
        if table is None:
            return None
        found = table.select("part", *keys.columns).join(keys, keys.columns, "left_semi").select("part").distinct()
        return self.read_parts(name, [r.part for r in found.collect()]).join(keys, keys.columns, "left_semi")

    def merge(self, name: str, version: int, stale: DataFrame | None, fresh: DataFrame, keys: Sequence[str], part: Column) -> DataFrame:
        """Put the rows ``fresh`` in the place of ``stale``, and return those that differ.

        ``stale`` are the table's rows that were computed anew, null for a new table;
        ``part`` gives the part of a fresh row. The result has the keys and structs
        ``before`` and ``after``, each with ``part`` and ``row``. Raises an error if the
        rows written are not those before, with the added ones and without the removed.
        """
        columns = fresh.columns
        if stale is None and not self.parts(name):
            return self._write_new(name, version, fresh.withColumn("part", part.cast("bigint")), keys)
        side = lambda df, place, label: df.select(*keys, F.struct(place.cast("bigint").alias("part"), F.struct(*columns).alias("row")).alias(label))
        after = side(fresh, part, "after")
        if stale is None:
            changes = after.withColumn("before", F.lit(None).cast(after.schema["after"].dataType))
        else:
            changes = side(stale, F.col("part"), "before").join(after, list(keys), "full").where(~F.col("before").eqNullSafe(F.col("after")))
        changes = self.save(f"_changes/{name}", version, changes.select(*keys, "before", "after"))

        stays = F.coalesce(F.col("before.part") == F.col("after.part"), F.lit(False))
        event = lambda where, kind: F.struct(F.col(where).alias("part"), F.lit(kind).alias("kind"))
        events = F.when(stays, F.array(event("after.part", "changed"))).otherwise(F.array(event("before.part", "removed"), event("after.part", "added")))
        kinds = [F.count_if(F.col("kind") == k).alias(k) for k in ("added", "changed", "removed")]
        counts = changes.select(F.inline(events)).where("part is not null").groupBy("part").agg(*kinds).collect()  # a row for each part
        if not counts:
            return changes

        rows = changes.where("after is not null").select("after.row.*", "after.part")
        old = self.read_parts(name, [c.part for c in counts])
        if old is not None:
            rows = rows.unionByName(old.join(changes.select(*keys), list(keys), "left_anti"))
        written = self._write_parts(name, version, rows)
        held = self.parts(name)
        for c in counts:
            before, now = held[c.part].rows_after if c.part in held else 0, written.get(c.part, 0)
            if now != before + c.added - c.removed:
                raise RuntimeError(f"{name}, part {c.part}: {now} rows written, but {before} + {c.added} - {c.removed} expected")
            self._unpublished.append(Row(version=version, table_name=name, part=c.part, rows_before=before, added=c.added,
                                         changed=c.changed, removed=c.removed, rows_after=now))
        return changes

    def _write_parts(self, name: str, version: int, rows: DataFrame) -> dict[int, int]:
        """Write rows with a column ``part``, and return the number written to each part."""
        # Rebalancing splits large parts and joins small ones, so files are neither huge nor many.
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(self._path(name, version), compression=CODEC)
        return {r.part: r["count"] for r in self.spark.read.schema(rows.schema).parquet(self._path(name, version)).groupBy("part").count().collect()}

    def _write_new(self, name: str, version: int, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``merge`` into a table that has no rows yet. All rows are added, so they are written at
        once to their parts, and the changes are read from there."""
        for part, n in self._write_parts(name, version, rows).items():
            if part is not None:
                self._unpublished.append(Row(version=version, table_name=name, part=part, rows_before=0, added=n, changed=0, removed=0, rows_after=n))
        columns = [c for c in rows.columns if c != "part"]
        after = F.struct("part", F.struct(*columns).alias("row")).alias("after")
        changes = self.spark.read.schema(rows.schema).parquet(self._path(name, version)).select(*keys, after)
        return changes.select(*keys, F.lit(None).cast(changes.schema["after"].dataType).alias("before"), "after")

    def publish(self, version: int) -> None:
        """Make the parts written by this load visible, with their log."""
        log = self.spark.createDataFrame([tuple(r) for r in self._unpublished], LOG)
        log.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_log/load={version}")
        self.write_marker(version, sorted({r.table_name for r in self._unpublished}))
        self._unpublished, self._published_log = [], None

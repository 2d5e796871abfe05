"""Continuous loads: order_docs read as a file stream, each micro-batch merged
with ``foreachBatch``.

Progress lives in the query's checkpoint location, so a restart resumes after
the last committed micro-batch. A micro-batch replayed after a failure carries
the same batch id; the table store publishes each id at most once, so its rows
are never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.documents import good_documents, quarantine_documents
from orderstar.operators.versions import pick_by, replace_keys
from orderstar.plans.store import TableStore
from orderstar.plans.sync import incremental_sync
from orderstar.rules import DEFAULT_RULES, Rules
from orderstar.sources.documents import parse_order_docs

LANDED_SCHEMA = "order_id bigint, restaurant_id bigint, fetched_at timestamp, body string"


def landed_stream(spark: SparkSession, folder: str, pattern: str = "order_docs*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """order_docs under ``folder`` read as a stream with a declared schema. What matches
    ``pattern`` may be files or, as Spark writes tables, folders of files."""
    r = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    # In braces the path is a pattern even without a wildcard: Spark reads a plain path as a folder only.
    return r.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def _run(query_builder, checkpoint: str, available_now: bool, processing_time: str | None):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_sync(
    stream: DataFrame,
    store_root: str,
    checkpoint: str,
    tracker: DataFrame,
    ledger: DataFrame,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Run the incremental load over each micro-batch of landed rows."""
    spark = stream.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        incremental_sync(TableStore(spark, store_root), batch, tracker, ledger, batch_id + 1, rules)

    return _run(stream.writeStream.foreachBatch(load), checkpoint, available_now, processing_time)


def stream_quarantine(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Write each micro-batch's bad landings to ``out/batch=<id>``. A replayed
    batch overwrites its own folder, so every landed row is written once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        quarantine_documents(parse_order_docs(batch)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


DAILY_STATE = ("id", "fetched_at", "body", "restaurant_id", "day", "total")


def merge_daily(store: TableStore, batch: DataFrame, version: int, rules: Rules = DEFAULT_RULES) -> bool:
    """Fold a batch into the per-order latest-version state and re-aggregate
    only the restaurant-days it touches: the days its orders had before and
    have now. An edited order moves from its old day to its new one."""
    if store.is_published(version):
        return False
    spark = store.spark
    good = good_documents(parse_order_docs(batch))
    rows = good.select(
        "id", "fetched_at", "body", F.col("data.Restaurant.ID").alias("restaurant_id"),
        F.to_date("creation_date").alias("day"), F.col("data.Total").alias("total"),
    )
    prev = store.latest_version()
    old_state = store.read("daily_state", prev) if prev is not None else None
    old_daily = store.read("restaurant_daily", prev) if prev is not None else None
    union = rows if old_state is None else rows.unionByName(old_state)
    state = pick_by(union, ["id"], ["fetched_at", "body"], list(DAILY_STATE), latest=True)
    state_path = store._path("daily_state", version)
    state.write.mode("overwrite").parquet(state_path)
    state = spark.read.parquet(state_path)
    batch_ids = rows.select("id").distinct()
    touched = state.join(batch_ids, "id", "left_semi").select("restaurant_id", "day")
    if old_state is not None:
        touched = touched.unionByName(old_state.join(batch_ids, "id", "left_semi").select("restaurant_id", "day"))
    touched = touched.distinct()
    fresh = state.join(touched, ["restaurant_id", "day"], "left_semi").groupBy("restaurant_id", "day").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total").cast("decimal(18,2)").alias("total_revenue")
    )
    daily = fresh if old_daily is None else replace_keys(
        old_daily.join(touched, ["restaurant_id", "day"], "left_anti"), fresh, ["restaurant_id", "day"])
    daily.write.mode("overwrite").parquet(store._path("restaurant_daily", version))
    marker = spark.createDataFrame([(version, ["daily_state", "restaurant_daily"])], "version bigint, tables array<string>")
    marker.coalesce(1).write.mode("append").parquet(f"{store.root}/_published")
    return True


def stream_restaurant_daily(stream: DataFrame, store_root: str, checkpoint: str, rules: Rules = DEFAULT_RULES,
                            available_now: bool = True, processing_time: str | None = None):
    """Keep daily order count and revenue per restaurant current as documents land."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_daily(TableStore(spark, store_root), batch, batch_id + 1, rules)

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now, processing_time)


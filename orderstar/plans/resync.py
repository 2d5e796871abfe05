"""Resync: apply operators' requests, then load the newest landings from the
rewound checkpoints.

A request moves a restaurant's checkpoint back, so orders that an earlier load
missed lie beyond it again. Duplicate checks keep out what is behind the
checkpoint and what the store already holds. Requests are kept with the version
that applied them, so each takes effect once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import ts
from orderstar.operators.checkpoints import advance_checkpoints, after, resync_restaurants
from orderstar.operators.documents import loadable_orders
from orderstar.operators.entities import orders_table
from orderstar.operators.ledger import mark_processed, reset_orders, unprocessed_orders
from orderstar.plans.load import load_documents
from orderstar.plans.store import TableStore
from orderstar.plans.warehouse import star_stage
from orderstar.rules import DEFAULT_RULES, Rules


def batch_outcomes(batch: DataFrame, start: DataFrame, stored: DataFrame, rules: Rules = DEFAULT_RULES,
                   skip_duplicate_checks: bool = False) -> DataFrame:
    """(id, restaurant_id, creation_date, outcome) of a batch's orders since the history
    floor: ``behind`` their restaurant's checkpoint, else already ``stored``, else ``loaded``."""
    rows = batch.select("id", "restaurant_id", "creation_date").where(F.col("creation_date") >= ts(rules.history_floor))
    if skip_duplicate_checks:
        return rows.withColumn("outcome", F.lit("loaded"))
    checkpoint = start.select("restaurant_id", "last_order_id", "last_order_date")
    held = stored.select("id", F.lit(True).alias("held"))
    joined = rows.join(checkpoint, "restaurant_id", "left").join(held, "id", "left")
    beyond = after(F.col("creation_date"), F.col("id"), F.coalesce("last_order_date", ts(rules.sentinel_order_date)),
                   F.coalesce("last_order_id", F.lit(rules.sentinel_order_id)))
    outcome = F.when(~beyond, "behind").when(F.col("held"), "stored").otherwise("loaded")
    return joined.select("id", "restaurant_id", "creation_date", outcome.alias("outcome"))


def resync_report(start: DataFrame, outcomes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per restaurant with a checkpoint or an order in the batch: where it started,
    how many orders were loaded or skipped and why, and where it ends."""
    loaded = F.col("outcome") == "loaded"
    counts = outcomes.groupBy("restaurant_id").agg(
        F.count_if(loaded).alias("loaded"), F.count_if(F.col("outcome") == "behind").alias("behind"),
        F.count_if(F.col("outcome") == "stored").alias("stored"),
        F.max(F.when(loaded, F.struct("creation_date", "id"))).alias("newest"),
    )
    from_id = F.coalesce("last_order_id", F.lit(rules.sentinel_order_id).cast("bigint")).alias("start_order_id")
    from_date = F.coalesce("last_order_date", ts(rules.sentinel_order_date)).alias("start_order_date")
    j = start.join(counts, "restaurant_id", "full").select("restaurant_id", from_id, from_date, "loaded", "behind", "stored", "newest")
    last = F.greatest(F.struct(F.col("start_order_date").alias("creation_date"), F.col("start_order_id").alias("id")), "newest")
    count = lambda c, name: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(name)
    return j.select("*", last.alias("last")).select(
        "restaurant_id", "start_order_id", "start_order_date",
        count("loaded", "loaded_orders"), count("behind", "skipped_behind"), count("stored", "skipped_stored"),
        F.col("last.id").alias("last_order_id"), F.col("last.creation_date").alias("last_order_date"),
    )


def resync_and_load(
    store: TableStore, docs: DataFrame, tracker: DataFrame, ledger: DataFrame, requests: DataFrame, version: int,
    rules: Rules = DEFAULT_RULES, skip_duplicate_checks: bool = False,
) -> bool:
    """Apply the requests that the store has not seen, and load a batch of landed rows
    as ``version``. The store must hold an earlier load. ``tracker`` and ``ledger`` serve
    until the store has its own. Metrics of orders missing from the ledger are rebuilt,
    and the checkpoints are published with the report, after all other tables. A
    version already published is skipped."""
    if store.is_published(version):
        return False
    held = {name: store.read(name) for name in ("orders", "sync_tracker", "processed_ledger", "applied_requests")}
    tracker = tracker if held["sync_tracker"] is None else held["sync_tracker"]
    ledger = ledger if held["processed_ledger"] is None else held["processed_ledger"]
    applied = requests.select("request_id")
    if held["applied_requests"] is not None:
        requests = requests.join(held["applied_requests"], "request_id", "left_anti")
        applied = applied.unionByName(held["applied_requests"]).distinct()

    start = store.save("resync_start", version, resync_restaurants(tracker, requests, held["orders"], rules))
    outcomes = store.save("batch_outcomes", version, batch_outcomes(
        orders_table(loadable_orders(docs), rules), start, held["orders"], rules, skip_duplicate_checks))
    loaded = outcomes.where(F.col("outcome") == "loaded")
    ledger = ledger.join(reset_orders(requests, held["orders"]), "order_id", "left_anti")

    def rebuild_star(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
        due = unprocessed_orders(t["orders"], ledger, rules).select(F.col("order_id").alias("id"))
        return star_stage(rules)({**t, "batch_ids": t["batch_ids"].unionByName(due).distinct()})

    def mark(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"processed_ledger": mark_processed(t["orders"], ledger, rules), "applied_requests": applied}

    def move_checkpoints(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
        names = t["order_latest"].select("id", F.col("data.Restaurant.Name").alias("restaurant_name"))
        return {"sync_tracker": advance_checkpoints(start, loaded, names, rules), "resync_report": resync_report(start, outcomes, rules)}

    return load_documents(store, docs, version, rules, stages=[rebuild_star, mark, move_checkpoints],
                          accept=lambda good: good.join(loaded.select("id"), "id", "left_semi"))

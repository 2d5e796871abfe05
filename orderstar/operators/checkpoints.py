"""Per-restaurant load checkpoints: (last_order_date, last_order_id) high-water
marks compared date first, with a counter of orders synced.

Tracker tables hold one row per restaurant, so they are small next to orders;
every lookup against orders is an equi-join on restaurant_id followed by a
partially aggregated max/min over a struct, never a per-row loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import ts
from orderstar.rules import DEFAULT_RULES, Rules

TRACKER_COLUMNS = ("restaurant_id", "restaurant_name", "last_order_id", "last_order_date",
                   "last_sync_date", "total_orders_synced")


def after(date: Column, oid: Column, last_date: Column, last_id: Column) -> Column:
    """(date, id) > (last_date, last_id), compared date first."""
    return (date > last_date) | ((date == last_date) & (oid > last_id))


def order_restaurants(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id"), "restaurant_id", "creation_date")


def init_checkpoints(tracker: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Starting checkpoint per restaurant in the tracker or among loaded orders;
    a restaurant without a tracker row starts at the sentinel as a first load."""
    seen = orders.select("restaurant_id").where(F.col("restaurant_id").isNotNull()).distinct()
    t = tracker.select("restaurant_id", "last_order_id", "last_order_date", F.lit(False).alias("known"))
    j = seen.join(t, "restaurant_id", "full")
    return j.select(
        "restaurant_id",
        F.coalesce("last_order_id", F.lit(rules.sentinel_order_id).cast("bigint")).alias("last_order_id"),
        F.coalesce("last_order_date", ts(rules.sentinel_order_date)).alias("last_order_date"),
        F.col("known").isNull().alias("first_load"),
    )


def newest_orders(orders: DataFrame) -> DataFrame:
    """Per restaurant: the order with the greatest (creation_date, id), and the
    number of distinct orders."""
    return orders.groupBy("restaurant_id").agg(
        F.max(F.struct("creation_date", "id")).alias("_n"),
        F.count_distinct("id").alias("orders"),
    ).select(
        "restaurant_id",
        F.col("_n.id").alias("newest_id"),
        F.col("_n.creation_date").alias("newest_date"),
        "orders",
    )


def bootstrap_checkpoints(
    orders: DataFrame, restaurant_names: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """A checkpoint per restaurant with orders: its newest order and order count.
    ``restaurant_names`` maps order ``id`` to the ``restaurant_name`` it carries."""
    n = newest_orders(orders)
    named = n.join(restaurant_names.withColumnRenamed("id", "newest_id"), "newest_id", "left")
    return named.select(
        "restaurant_id",
        "restaurant_name",
        F.col("newest_id").alias("last_order_id"),
        F.col("newest_date").alias("last_order_date"),
        ts(rules.as_of).alias("last_sync_date"),
        F.col("orders").cast("int").alias("total_orders_synced"),
    )


def advance_checkpoints(
    tracker: DataFrame,
    loaded: DataFrame,
    restaurant_names: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Move each checkpoint forward to the newest loaded order when it lies
    beyond it. Only a move updates the counter (plus the restaurant's distinct
    loaded orders), the sync time and the name. Restaurants without a tracker
    row start at the sentinel with counter 0."""
    n = newest_orders(loaded)
    t = tracker.select(*TRACKER_COLUMNS, F.lit(True).alias("known"))
    j = t.join(n, "restaurant_id", "full")
    j = j.join(restaurant_names.withColumnRenamed("id", "newest_id")
               .withColumnRenamed("restaurant_name", "newest_name"), "newest_id", "left")
    last_id = F.coalesce("last_order_id", F.lit(rules.sentinel_order_id).cast("bigint"))
    last_date = F.coalesce(F.when(F.col("known"), F.col("last_order_date")), ts(rules.sentinel_order_date))
    moves = F.col("newest_id").isNotNull() & after(F.col("newest_date"), F.col("newest_id"), last_date, last_id)
    counter = F.when(F.col("known"), F.col("total_orders_synced")).otherwise(F.lit(0))
    return j.select(
        "restaurant_id",
        F.when(moves, F.col("newest_name")).otherwise(F.col("restaurant_name")).alias("restaurant_name"),
        F.when(moves, F.col("newest_id")).otherwise(last_id).alias("last_order_id"),
        F.when(moves, F.col("newest_date")).otherwise(last_date).alias("last_order_date"),
        F.when(moves, ts(rules.as_of)).otherwise(
            F.coalesce(F.col("last_sync_date"), ts(rules.sentinel_order_date))
        ).alias("last_sync_date"),
        F.when(moves, F.coalesce(counter, F.lit(0)) + F.col("orders"))
        .otherwise(counter).cast("int").alias("total_orders_synced"),
    )


def resync_targets(requests: DataFrame) -> DataFrame:
    """The request that decides each restaurant's rewind: the last one by
    (requested_at, request_id). Every request sets the checkpoint outright, so
    applying them in order leaves the last one's effect. ``target`` is null for
    a reset."""
    last = requests.groupBy("restaurant_id").agg(
        F.max(F.struct("requested_at", "request_id", "days_back", "from_date", "full_resync")).alias("r")
    ).select("restaurant_id", "r.*")
    by_days = F.col("requested_at") - F.make_dt_interval(F.col("days_back"))
    by_date = F.col("from_date").cast("timestamp")
    target = (
        F.when(F.col("days_back").isNotNull() & (F.col("days_back") != 0), by_days)
        .when(F.col("from_date").isNotNull(), by_date)
    )
    return last.select("restaurant_id", "requested_at", "request_id", target.alias("target"))


def resync_restaurants(
    tracker: DataFrame, requests: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply rewind requests: to the newest order created strictly before the
    target, else the sentinel; a reset goes straight to the sentinel. Requests
    for restaurants without a tracker row do nothing."""
    targets = resync_targets(requests).join(tracker.select("restaurant_id"), "restaurant_id", "left_semi")
    before = (
        order_restaurants(orders)
        .join(targets.where(F.col("target").isNotNull()).select("restaurant_id", "target"), "restaurant_id")
        .where(F.col("creation_date") < F.col("target"))
        .groupBy("restaurant_id")
        .agg(F.max(F.struct("creation_date", "id")).alias("_b"))
    )
    found = targets.join(before, "restaurant_id", "left").select(
        "restaurant_id", "requested_at",
        F.coalesce(F.col("_b.id"), F.lit(rules.sentinel_order_id).cast("bigint")).alias("new_id"),
        F.coalesce(F.col("_b.creation_date"), ts(rules.sentinel_order_date)).alias("new_date"),
    )
    j = tracker.join(found, "restaurant_id", "left")
    hit = F.col("requested_at").isNotNull()
    return j.select(
        "restaurant_id", "restaurant_name",
        F.when(hit, F.col("new_id")).otherwise(F.col("last_order_id")).alias("last_order_id"),
        F.when(hit, F.col("new_date")).otherwise(F.col("last_order_date")).alias("last_order_date"),
        F.when(hit, F.col("requested_at")).otherwise(F.col("last_sync_date")).alias("last_sync_date"),
        "total_orders_synced",
    )


def seek_checkpoints(tracker: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Move each checkpoint to the restaurant's first order created on or after
    ``rules.seek_start``; the counter becomes the number of its orders with id at
    most that order's id. Rows without such an order stay, unmatched."""
    o = order_restaurants(orders)
    firsts = (
        o.where(F.col("creation_date") >= ts(rules.seek_start))
        .groupBy("restaurant_id")
        .agg(F.min(F.struct("creation_date", "id")).alias("_f"))
        .select("restaurant_id", F.col("_f.id").alias("first_id"), F.col("_f.creation_date").alias("first_date"))
        .join(tracker.select("restaurant_id"), "restaurant_id", "left_semi")
    )
    counts = o.join(firsts, "restaurant_id").groupBy("restaurant_id").agg(
        F.count_distinct(F.when(F.col("id") <= F.col("first_id"), F.col("id"))).alias("upto")
    )
    j = tracker.join(firsts, "restaurant_id", "left").join(counts, "restaurant_id", "left")
    m = F.col("first_id").isNotNull()
    return j.select(
        "restaurant_id", "restaurant_name",
        F.when(m, F.col("first_id")).otherwise(F.col("last_order_id")).alias("last_order_id"),
        F.when(m, F.col("first_date")).otherwise(F.col("last_order_date")).alias("last_order_date"),
        "last_sync_date",
        F.when(m, F.col("upto").cast("int")).otherwise(F.col("total_orders_synced")).alias("total_orders_synced"),
        m.alias("matched"),
    )


def checkpoint_report(seeked: DataFrame) -> DataFrame:
    """Checkpoints numbered by restaurant name in binary order, nulls last, ties
    by restaurant id. One row per restaurant, so the single ordered window reads
    a table sized by the restaurant count."""
    w = Window.orderBy(F.col("restaurant_name").asc_nulls_last(), F.col("restaurant_id"))
    return seeked.select(
        F.row_number().over(w).cast("int").alias("position"),
        "restaurant_id", "restaurant_name", "last_order_id", "last_order_date", "matched",
    )


def checkpoint_backlog(tracker: DataFrame, orders: DataFrame) -> DataFrame:
    """Per tracker row: loaded orders beyond the checkpoint and the oldest of them."""
    t = tracker.select("restaurant_id", "last_order_id", "last_order_date")
    o = order_restaurants(orders)
    beyond = o.join(t, "restaurant_id").where(
        after(F.col("creation_date"), F.col("id"), F.col("last_order_date"), F.col("last_order_id"))
    ).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("backlog_orders"), F.min("creation_date").alias("oldest_pending")
    )
    return t.select("restaurant_id").join(beyond, "restaurant_id", "left").select(
        "restaurant_id",
        F.coalesce("backlog_orders", F.lit(0)).cast("bigint").alias("backlog_orders"),
        "oldest_pending",
    )


def reset_checkpoints(tracker: DataFrame, restaurants: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Send the checkpoints of the given restaurants back to the sentinel so the
    next load takes everything again; the counter and name stay."""
    hit = restaurants.select("restaurant_id").distinct().withColumn("_reset", F.lit(True))
    j = tracker.join(hit, "restaurant_id", "left")
    r = F.coalesce(F.col("_reset"), F.lit(False))
    return j.select(
        "restaurant_id", "restaurant_name",
        F.when(r, F.lit(rules.sentinel_order_id).cast("bigint")).otherwise(F.col("last_order_id")).alias("last_order_id"),
        F.when(r, ts(rules.sentinel_order_date)).otherwise(F.col("last_order_date")).alias("last_order_date"),
        "last_sync_date", "total_orders_synced",
    )

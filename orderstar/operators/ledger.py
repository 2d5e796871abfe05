"""The processed ledger: which orders each fact has already folded in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import ts
from orderstar.rules import DEFAULT_RULES, Rules


def metric_pairs(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(order_id, fact_type) for each loaded order and each metric fact."""
    types = F.array(*[F.lit(t) for t in rules.metric_fact_types])
    return orders.select(F.col("id").alias("order_id"), F.explode(types).alias("fact_type")).distinct()


def unprocessed_orders(orders: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loaded orders with no ledger row for a metric fact type (exact match)."""
    return metric_pairs(orders, rules).join(
        ledger.select("order_id", "fact_type"), ["order_id", "fact_type"], "left_anti"
    )


def mark_processed(orders: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set union into the ledger: existing pairs keep their earliest processed_date,
    loaded orders lacking a pair get one per metric fact dated ``as_of``."""
    existing = ledger.groupBy("order_id", "fact_type").agg(F.min("processed_date").alias("processed_date"))
    new = unprocessed_orders(orders, existing, rules).select(
        "order_id", "fact_type", ts(rules.as_of).alias("processed_date")
    )
    return existing.unionByName(new)


def full_resync_restaurants(requests: DataFrame) -> DataFrame:
    """Restaurants with a full request: full_resync set, or no usable option."""
    full = F.col("full_resync") | (
        (F.coalesce(F.col("days_back"), F.lit(0)) == 0) & F.col("from_date").isNull()
    )
    return requests.where(F.coalesce(full, F.lit(False))).select("restaurant_id").distinct()


def reset_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """order_id of each loaded order whose restaurant asked for a full resync."""
    return orders.select(F.col("id").alias("order_id"), "restaurant_id").join(
        full_resync_restaurants(requests), "restaurant_id", "left_semi"
    ).select("order_id").distinct()


def reset_processed(
    ledger: DataFrame, requests: DataFrame, orders: DataFrame, fact_type: str | None = None
) -> DataFrame:
    """Ledger rows that remain after removing those of orders belonging to
    restaurants that asked for a full resync (one fact type, or all)."""
    reset = reset_orders(requests, orders)
    columns = ["id", "order_id", "fact_type", "processed_date"]
    if fact_type is None:
        return ledger.join(reset, "order_id", "left_anti").select(columns)
    hit = ledger.where(F.col("fact_type") == fact_type).join(reset, "order_id", "left_semi")
    return ledger.join(hit.select("id"), "id", "left_anti").select(columns)


def dirty_restaurant_days(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Restaurant-days with at least one order lacking a restaurant_metrics entry."""
    done = ledger.where(F.col("fact_type") == "restaurant_metrics").select(
        F.col("order_id").alias("id"), F.lit(True).alias("done")
    ).distinct()
    o = orders.select("id", "restaurant_id", F.to_date("creation_date").alias("day")).join(done, "id", "left")
    return o.groupBy("restaurant_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("done").isNull()).alias("unprocessed_orders"),
    ).where(F.col("unprocessed_orders") > 0)


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Pairs recorded more than once."""
    return ledger.groupBy("order_id", "fact_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("processed_date").alias("first_processed"),
        F.max("processed_date").alias("last_processed"),
    ).where(F.col("entries") >= 2)

"""Build the star schema: hourly calendar, five dimensions and four facts.

Dimensions come from the latest versions and the entity tables; insert-only
order and payment facts from each order's first version; metric facts from the
complete order history. Any key a fact uses that a dimension lacks is added to
that dimension as a bare member, so no fact row is orphaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.calendar import calendar_range, dim_datetime
from orderstar.operators.dimensions import (
    dim_customer, dim_payment_method, dim_promotion, dim_restaurant, missing_members, with_inferred_members,
)
from orderstar.operators.entities import payment_elements
from orderstar.operators.facts import fact_orders, fact_payments
from orderstar.operators.metrics import fact_customer_metrics, fact_restaurant_metrics
from orderstar.rules import DEFAULT_RULES, Rules

STAR_TABLES = (
    "dim_datetime", "dim_restaurant", "dim_customer", "dim_promotion", "dim_payment_method",
    "fact_orders", "fact_payments", "fact_customer_metrics", "fact_restaurant_metrics",
)


def touched_customers(orders: DataFrame, previous_orders: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Customers whose order history a batch changes: the customer of each
    batch order before and after the batch."""
    now = orders.join(batch_ids, "id", "left_semi").select("customer_id")
    before = previous_orders.join(batch_ids, "id", "left_semi").select("customer_id")
    return now.unionByName(before).where(F.col("customer_id").isNotNull()).distinct()


def customer_metrics_update(orders: DataFrame, previous_fact: DataFrame, previous_orders: DataFrame,
                            batch_ids: DataFrame) -> DataFrame:
    """fact_customer_metrics after a batch, recomputing only touched customers.
    A customer's rows depend on that customer's orders alone, so every other
    customer's rows carry over from the previous version unchanged."""
    touched = touched_customers(orders, previous_orders, batch_ids)
    fresh = fact_customer_metrics(orders.join(touched, "customer_id", "left_semi"))
    kept = previous_fact.join(touched.withColumnRenamed("customer_id", "customer_key"), "customer_key", "left_anti")
    return kept.select(*previous_fact.columns).unionByName(fresh)


def touched_restaurants(t: dict[str, DataFrame], latest: DataFrame) -> DataFrame:
    """Restaurants whose daily metrics a batch can change: those of the batch's
    orders before and after it, and those of the orders that the batch's
    payments (as carried before and after) name in their own OrderID."""
    ids = t["batch_ids"]
    orders, previous_orders = t["orders"], t["previous_orders"]
    previous_latest = t["previous_order_versions"].select("id", "latest.*")
    elements = payment_elements(latest.join(ids, "id", "left_semi")).unionByName(
        payment_elements(previous_latest.join(ids, "id", "left_semi")))
    pay_ids = elements.select("id").where(F.col("id").isNotNull()).distinct()
    paid_orders = (
        t["payments"].join(pay_ids, "id", "left_semi").select("order_id")
        .unionByName(t["previous_payments"].join(pay_ids, "id", "left_semi").select("order_id"))
        .unionByName(elements.select("order_id"))
        .withColumnRenamed("order_id", "id").distinct()
    )
    keys = ids.unionByName(paid_orders).distinct()
    rest = orders.join(keys, "id", "left_semi").select("restaurant_id").unionByName(
        previous_orders.join(keys, "id", "left_semi").select("restaurant_id"))
    return rest.where(F.col("restaurant_id").isNotNull()).distinct()


def restaurant_metrics_update(t: dict[str, DataFrame], latest: DataFrame, rules: Rules) -> DataFrame:
    """fact_restaurant_metrics after a batch, recomputing only touched
    restaurants (all their days, since cumulative ratings run forward)."""
    touched = touched_restaurants(t, latest)
    fresh = fact_restaurant_metrics(t["orders"].join(touched, "restaurant_id", "left_semi"), t["payments"], rules)
    previous = t["previous_fact_restaurant_metrics"]
    kept = previous.join(touched.withColumnRenamed("restaurant_id", "restaurant_key"), "restaurant_key", "left_anti")
    return kept.select(*previous.columns).unionByName(fresh)


INCREMENTAL_RESTAURANT_INPUTS = {"batch_ids", "previous_orders", "previous_payments", "previous_order_versions",
                                 "previous_fact_restaurant_metrics"}


def star_tables(
    latest: DataFrame, first: DataFrame, entities: dict[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """All nine star tables from version state and entity tables. With the
    previous version's tables and the batch's order ids in ``entities``, the
    two metric facts are updated for touched customers and restaurants only."""
    orders = entities["orders"]
    f_orders = fact_orders(first, rules)
    f_payments = fact_payments(first)
    if {"previous_fact_customer_metrics", "previous_orders", "batch_ids"} <= set(entities):
        f_customer = customer_metrics_update(orders, entities["previous_fact_customer_metrics"],
                                             entities["previous_orders"], entities["batch_ids"])
    else:
        f_customer = fact_customer_metrics(orders)
    if INCREMENTAL_RESTAURANT_INPUTS <= set(entities):
        f_restaurant = restaurant_metrics_update(entities, latest, rules)
    else:
        f_restaurant = fact_restaurant_metrics(orders, entities["payments"], rules)

    # The calendar covers every order date, first versions included.
    dated = orders.select("creation_date").unionByName(first.select("creation_date"))
    calendar = dim_datetime(calendar_range(dated, rules), rules)

    d_restaurant = dim_restaurant(entities["restaurants"])
    d_customer = dim_customer(entities["customers"], orders, rules)
    d_promotion = dim_promotion(latest)
    d_method = dim_payment_method(entities["payments"], orders, rules)

    restaurant_refs = (
        f_orders.select("restaurant_key").unionByName(f_payments.select("restaurant_key"))
        .unionByName(f_customer.select("restaurant_key")).unionByName(f_restaurant.select("restaurant_key"))
        .unionByName(d_customer.select(F.col("restaurant_key"))).unionByName(d_promotion.select("restaurant_key"))
    )
    miss_r = missing_members(restaurant_refs, "restaurant_key", d_restaurant, "restaurant_key").select(
        "restaurant_key", F.col("restaurant_key").alias("restaurant_id"), F.lit(True).alias("is_active")
    )
    customer_refs = f_orders.select("customer_key", "restaurant_key").unionByName(
        f_customer.select("customer_key", "restaurant_key")
    )
    miss_c = (
        customer_refs.join(d_customer.select("customer_key"), "customer_key", "left_anti")
        .groupBy("customer_key").agg(F.min("restaurant_key").alias("restaurant_key"))
        .select("customer_key", F.col("customer_key").alias("customer_id"), F.lit(True).alias("is_current"),
                "restaurant_key")
    )
    miss_p = missing_members(f_orders, "promotion_key", d_promotion, "promotion_key").select(
        "promotion_key", F.col("promotion_key").alias("promotion_id"),
    )
    miss_m = missing_members(f_payments, "payment_method_key", d_method, "payment_method_key").select(
        "payment_method_key",
        (F.col("payment_method_key") % 4294967296).alias("payment_method_id"),
        F.floor(F.col("payment_method_key") / 4294967296).cast("bigint").alias("restaurant_id"),
    )
    return {
        "dim_datetime": calendar,
        "dim_restaurant": with_inferred_members(d_restaurant, miss_r),
        "dim_customer": with_inferred_members(d_customer, miss_c),
        "dim_promotion": with_inferred_members(d_promotion, miss_p),
        "dim_payment_method": with_inferred_members(d_method, miss_m),
        "fact_orders": f_orders,
        "fact_payments": f_payments,
        "fact_customer_metrics": f_customer,
        "fact_restaurant_metrics": f_restaurant,
    }


def star_stage(rules: Rules = DEFAULT_RULES):
    """Load stage writing the star tables from the written state and entities."""
    def stage(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return star_tables(t["order_latest"], t["order_first"], t, rules)
    return stage


def current_facts_stage(rules: Rules = DEFAULT_RULES):
    """Load stage writing order and payment facts that follow edits: they come from
    each order's latest version, so a later load overwrites what changed."""
    def stage(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"fact_orders": fact_orders(t["order_latest"], rules), "fact_payments": fact_payments(t["order_latest"])}
    return stage


def orphan_keys(star: dict[str, DataFrame]) -> DataFrame:
    """(fact, column, key) for every fact key missing from its dimension; empty
    when the star is consistent."""
    checks = [
        ("fact_orders", "datetime_key", "dim_datetime", "datetime_key"),
        ("fact_orders", "customer_key", "dim_customer", "customer_key"),
        ("fact_orders", "restaurant_key", "dim_restaurant", "restaurant_key"),
        ("fact_orders", "promotion_key", "dim_promotion", "promotion_key"),
        ("fact_payments", "order_key", "fact_orders", "order_key"),
        ("fact_payments", "datetime_key", "dim_datetime", "datetime_key"),
        ("fact_payments", "payment_method_key", "dim_payment_method", "payment_method_key"),
        ("fact_payments", "restaurant_key", "dim_restaurant", "restaurant_key"),
        ("fact_customer_metrics", "customer_key", "dim_customer", "customer_key"),
        ("fact_customer_metrics", "datetime_key", "dim_datetime", "datetime_key"),
        ("fact_customer_metrics", "restaurant_key", "dim_restaurant", "restaurant_key"),
        ("fact_restaurant_metrics", "restaurant_key", "dim_restaurant", "restaurant_key"),
        ("fact_restaurant_metrics", "datetime_key", "dim_datetime", "datetime_key"),
    ]
    out = None
    for fact, col, dim, key in checks:
        m = missing_members(star[fact], col, star[dim], key).select(
            F.lit(fact).alias("fact"), F.lit(col).alias("column"), F.col(key).cast("bigint").alias("key")
        )
        out = m if out is None else out.unionByName(m)
    return out


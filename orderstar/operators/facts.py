"""Order and payment facts, built from one version of each order: the first where
facts are insert-only, the latest where they follow edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import hour_key
from orderstar.functions.money import zero_if_null
from orderstar.operators.dimensions import payment_method_key
from orderstar.operators.entities import payment_elements
from orderstar.operators.versions import pick_by
from orderstar.rules import DEFAULT_RULES, Rules


def fact_orders(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per order from the given version, by default its first good document."""
    d = F.col("data")
    promo = F.when(d["Promotion"]["ID"] != 0, d["Promotion"]["ID"])
    return versions.select(
        F.col("id").alias("order_key"),
        F.col("id").alias("order_id"),
        hour_key(F.col("creation_date")).alias("datetime_key"),
        d["Customer"]["ID"].alias("customer_key"),
        d["Restaurant"]["ID"].alias("restaurant_key"),
        promo.alias("promotion_key"),
        d["Status"].alias("order_status"),
        d["DeliveryType"].alias("delivery_type"),
        d["OrderMethod"].alias("order_method"),
        d["SubTotal"].alias("sub_total"),
        zero_if_null(d["DeliveryFee"]).alias("delivery_fee"),
        zero_if_null(d["ServiceCharge"]).alias("service_charge"),
        zero_if_null(d["Discount"]).alias("total_discount"),
        d["Total"].alias("total"),
        F.coalesce(d["UsedPoints"], F.lit(0)).alias("used_points"),
        promo.isNotNull().alias("is_promotion_applied"),
        d["ReviewRating"].alias("review_rating"),
        F.substring(d["ReviewMessage"], 1, rules.fact_review_chars).alias("review_message"),
    )


def fact_payments(first: DataFrame) -> DataFrame:
    """One row per payment ID of the orders' first documents; when two orders
    carry one payment ID, the order with the least (creation_date, id) wins."""
    rows = payment_elements(first).where(F.col("id").isNotNull())
    values = ["sub_total", "extra_charge", "discount", "tax", "tip", "amount", "status",
              "payment_method_id", "restaurant_id"]
    picked = pick_by(rows, ["id"], ["creation_date", "enclosing_id"], values, latest=False)
    return picked.select(
        F.col("id").alias("payment_key"),
        F.col("id").alias("payment_id"),
        F.col("enclosing_id").alias("order_key"),
        hour_key(F.col("creation_date")).alias("datetime_key"),
        payment_method_key(F.col("restaurant_id"), F.col("payment_method_id")).alias("payment_method_key"),
        "sub_total", "extra_charge",
        zero_if_null(F.col("discount")).alias("discount"),
        zero_if_null(F.col("tax")).alias("tax"),
        zero_if_null(F.col("tip")).alias("tip"),
        F.col("amount").alias("total_amount"),
        F.col("status").alias("payment_status"),
        F.col("restaurant_id").alias("restaurant_key"),
    )


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The new rows of ``fact_orders`` that the old table lacks (change ``new``) or has
    with other values (``edited``). Null equals null."""
    before = old.select("order_id", F.struct(*new.columns).alias("before"))
    joined = new.select("*", F.struct(*new.columns).alias("after")).join(before, "order_id", "left")
    change = F.when(F.col("before").isNull(), "new").when(~F.col("before").eqNullSafe(F.col("after")), "edited")
    return joined.select(change.alias("change"), *new.columns).where(F.col("change").isNotNull())

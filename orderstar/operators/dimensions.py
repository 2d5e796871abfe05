"""Star-schema dimensions. Surrogate keys are the business ids themselves
(no Type 2 history), so keys survive replays and need no global numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.business import age_group, customer_segment, payment_flags
from orderstar.functions.dates import elapsed_days_floor, ts
from orderstar.operators.entities import promotions_table
from orderstar.operators.metrics import customer_lifetime
from orderstar.operators.versions import pick_by
from orderstar.rules import DEFAULT_RULES, Rules

METHOD_KEY_BASE = 4294967296  # 2^32: restaurant id in the high half of the key


def payment_method_key(restaurant_id, payment_method_id):
    return restaurant_id.cast("bigint") * METHOD_KEY_BASE + payment_method_id.cast("bigint")


def dim_restaurant(restaurants: DataFrame) -> DataFrame:
    """One active member per restaurant with its current name."""
    return restaurants.select(
        F.col("id").alias("restaurant_key"),
        F.col("id").alias("restaurant_id"),
        F.col("name").alias("restaurant_name"),
        F.lit(None).cast("bigint").alias("company_id"),
        F.lit(None).cast("string").alias("company_name"),
        F.lit(True).alias("is_active"),
    )


def dim_customer(customers: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Type 1 customer dimension: profile, age band, lifetime metrics, segment
    and tenure; restaurant_key is the restaurant of the first order."""
    life = customer_lifetime(orders)
    as_of = ts(rules.as_of)
    j = customers.join(life, customers["id"] == life["customer_id"], "left")
    count = F.coalesce(F.col("lifetime_order_count"), F.lit(0))
    return j.select(
        F.col("id").alias("customer_key"),
        F.coalesce(F.col("first_restaurant_id"), F.col("restaurant_id")).alias("restaurant_key"),
        F.col("id").alias("customer_id"),
        "full_name", "email", "mobile", "birth_date",
        age_group(F.col("birth_date"), as_of, rules).alias("age_group"),
        as_of.alias("effective_date"),
        F.lit(True).alias("is_current"),
        "is_email_marketing_allowed", "is_sms_marketing_allowed",
        count.cast("int").alias("lifetime_order_count"),
        F.coalesce("lifetime_order_value", F.lit(0).cast("decimal(18,2)")).alias("lifetime_order_value"),
        F.coalesce("average_order_value", F.lit(0).cast("decimal(18,2)")).alias("average_order_value"),
        "first_order_date", "last_order_date",
        customer_segment(count, F.col("average_order_value"), rules).alias("customer_segment"),
        F.coalesce(elapsed_days_floor(F.col("first_order_date"), F.col("last_order_date")),
                   F.lit(0)).cast("int").alias("customer_tenure_days"),
    )


def dim_promotion(versions: DataFrame) -> DataFrame:
    """Insert-only promotion dimension: attributes of each promotion's first
    appearance, by least (creation_date, order id)."""
    first = promotions_table(versions, latest=False)
    return first.select(
        F.col("id").alias("promotion_key"),
        F.col("id").alias("promotion_id"),
        F.col("name").alias("promotion_name"),
        F.col("description").alias("promotion_description"),
        "promotion_type", "benefit_type", "discount_type", "discount_amount",
        F.col("min_sub_total").alias("min_subtotal"),
        "coupon_code",
        F.col("only_first_order").alias("is_first_order_only"),
        F.col("once_per_customer").alias("is_once_per_customer"),
        "company_id",
        F.col("restaurant_id").alias("restaurant_key"),
    )


def dim_payment_method(payments: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One member per (payment_method_id, restaurant_id), with attributes of the
    payment whose order came first (then the lowest payment id)."""
    o = orders.select(F.col("id").alias("order_id"), "creation_date")
    p = payments.where(F.col("payment_method_id").isNotNull() & F.col("restaurant_id").isNotNull())
    rows = p.join(o, "order_id").select(
        "payment_method_id", "restaurant_id", "creation_date", "order_id",
        F.col("id").alias("payment_id"), "payment_method_name", "payment_method_type", "extra_charge",
    )
    first = pick_by(rows, ["payment_method_id", "restaurant_id"],
                    ["creation_date", "order_id", "payment_id"],
                    ["payment_method_name", "payment_method_type", "extra_charge"], latest=False)
    flags = payment_flags(F.col("payment_method_type"), F.col("extra_charge"), rules)
    return first.select(
        payment_method_key(F.col("restaurant_id"), F.col("payment_method_id")).alias("payment_method_key"),
        "payment_method_id", "payment_method_name", "payment_method_type",
        flags["requires_extra_charge"].alias("requires_extra_charge"),
        flags["is_digital"].alias("is_digital"),
        flags["is_card"].alias("is_card"),
        flags["is_cash"].alias("is_cash"),
        "restaurant_id",
    )


def missing_members(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-null keys a fact refers to that the dimension lacks."""
    keys = fact.select(F.col(fact_key).alias(dim_key)).where(F.col(dim_key).isNotNull()).distinct()
    return keys.join(dim.select(dim_key), dim_key, "left_anti")


def with_inferred_members(dim: DataFrame, missing: DataFrame) -> DataFrame:
    """Add bare members for keys that facts use but the dimension lacks, so that
    no fact row is orphaned; attributes stay null until a document supplies them."""
    return dim.unionByName(missing, allowMissingColumns=True)

"""Customer and restaurant metrics over the orders entity.

Running customer metrics use a two-level prefix sum so that no single customer,
however many orders it holds (a walk-in guest account can hold a large share
of all orders), lands in one task:

1. aggregate orders to (customer, hour) and run the customer window over those
   hourly rows, whose number per customer is bounded by the hours of history;
2. run the exact "strictly earlier" frame only within (customer, hour);
3. add the two parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import day_key, elapsed_days_ceil, elapsed_days_floor, micros
from orderstar.functions.money import MONEY, mean_cents, ratio_2dp
from orderstar.functions.business import in_range
from orderstar.rules import DEFAULT_RULES, Rules


def customer_daily(orders: DataFrame) -> DataFrame:
    """Per (customer_id, day): orders, spend and points over the whole UTC day."""
    return (
        orders.select("customer_id", F.to_date("creation_date").alias("day"), "total", "used_points")
        .groupBy("customer_id", "day")
        .agg(
            F.count(F.lit(1)).cast("int").alias("daily_orders"),
            F.sum("total").cast(MONEY).alias("daily_spend"),
            F.sum(F.coalesce("used_points", F.lit(0))).cast("int").alias("points_used"),
        )
    )


def earlier_orders(orders: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Per order: count, spend, first and latest time of the same customer's orders
    created strictly earlier (equal timestamps do not see each other). ``opening`` holds
    these totals (customer_id, h_count, h_spend, h_first, h_last) for orders that are
    older than all in ``orders``, so that the customer's history need not be there."""
    base = orders.select(
        "id", "customer_id", "creation_date", "total",
        F.date_trunc("hour", "creation_date").alias("bucket"),
    )
    hourly = base.groupBy("customer_id", "bucket").agg(
        F.count(F.lit(1)).alias("h_count"),
        F.sum("total").alias("h_spend"),
        F.min("creation_date").alias("h_first"),
        F.max("creation_date").alias("h_last"),
    )
    if opening is not None:
        hourly = hourly.unionByName(opening.withColumn("bucket", F.timestamp_seconds(F.lit(-(2**40)))))
    before = Window.partitionBy("customer_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_hours = hourly.select(
        "customer_id", "bucket",
        F.sum("h_count").over(before).alias("p_count"),
        F.sum("h_spend").over(before).alias("p_spend"),
        F.min("h_first").over(before).alias("p_first"),
        F.max("h_last").over(before).alias("p_last"),
    )
    same_hour = (
        Window.partitionBy("customer_id", "bucket")
        .orderBy(micros(F.col("creation_date")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    within = base.select(
        "id", "customer_id", "bucket", "creation_date", "total",
        F.count(F.lit(1)).over(same_hour).alias("w_count"),
        F.sum("total").over(same_hour).alias("w_spend"),
        F.min("creation_date").over(same_hour).alias("w_first"),
        F.max("creation_date").over(same_hour).alias("w_last"),
    )
    joined = within.join(prior_hours, ["customer_id", "bucket"], "left")
    return joined.select(
        "id", "customer_id", "creation_date", "total",
        (F.coalesce("p_count", F.lit(0)) + F.col("w_count")).alias("earlier_count"),
        (F.coalesce("p_spend", F.lit(0)) + F.coalesce("w_spend", F.lit(0))).alias("earlier_spend"),
        F.coalesce("p_first", "w_first").alias("earlier_first"),
        F.coalesce("w_last", "p_last").alias("earlier_last"),
    )


def fact_customer_metrics(orders: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """One row per order: same-day totals and running metrics over the
    customer's complete history, which may begin with the totals in ``opening``."""
    keys = orders.select(
        "id", "customer_id", "restaurant_id", F.to_date("creation_date").alias("day")
    )
    running = earlier_orders(orders, opening)
    count = (F.col("earlier_count") + 1).cast("int")
    spend = (F.col("total") + F.col("earlier_spend")).cast(MONEY)
    since = F.when(F.col("earlier_count") > 0,
                   elapsed_days_ceil(F.col("earlier_last"), F.col("creation_date")))
    freq = F.when(
        F.col("earlier_count") > 0,
        ratio_2dp(elapsed_days_floor(F.col("earlier_first"), F.col("creation_date")),
                  F.col("earlier_count")),
    )
    metrics = running.select(
        "id",
        count.alias("running_order_count"),
        spend.alias("running_total_spend"),
        mean_cents(spend, count).alias("running_avg_order_value"),
        F.coalesce(since, F.lit(0)).cast("int").alias("days_since_last_order"),
        F.coalesce(freq, F.lit(0.0)).cast("double").alias("order_frequency_days"),
    )
    out = keys.join(customer_daily(orders), ["customer_id", "day"], "left").join(metrics, "id")
    return out.select(
        F.col("id").alias("metric_key"),
        F.col("id").alias("order_id"),
        F.col("customer_id").alias("customer_key"),
        day_key(F.col("day")).alias("datetime_key"),
        "daily_orders", "daily_spend", "points_used",
        "running_order_count", "running_total_spend", "running_avg_order_value",
        "days_since_last_order", "order_frequency_days",
        F.col("restaurant_id").alias("restaurant_key"),
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Per customer: order count, spend, exact average, first and last order,
    and the restaurant of the first order (least (creation_date, id))."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("lifetime_order_count"),
        F.sum("total").cast(MONEY).alias("lifetime_order_value"),
        F.min("creation_date").alias("first_order_date"),
        F.max("creation_date").alias("last_order_date"),
        F.min(F.struct("creation_date", "id", "restaurant_id")).alias("_first"),
    ).select(
        "customer_id", "lifetime_order_count", "lifetime_order_value",
        mean_cents(F.col("lifetime_order_value"), F.col("lifetime_order_count")).alias(
            "average_order_value"
        ),
        "first_order_date", "last_order_date",
        F.col("_first.restaurant_id").alias("first_restaurant_id"),
    )


def _hourly_orders(orders: DataFrame, rules: Rules) -> DataFrame:
    """Orders aggregated to (restaurant, day, hour): the day-level aggregate then
    reads at most 24 rows per restaurant-day."""
    o = orders.select(
        "restaurant_id",
        F.to_date("creation_date").alias("day"),
        F.hour("creation_date").alias("hour"),
        "total", "delivery_type", "promotion_id", "discount", "review_rating",
    )
    return o.groupBy("restaurant_id", "day", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total").alias("revenue"),
        F.count_if(F.col("delivery_type") == rules.delivery_type_delivery).alias("delivery"),
        F.count_if(F.col("delivery_type") == rules.delivery_type_pickup).alias("pickup"),
        F.count("promotion_id").alias("promo"),
        F.sum("discount").alias("discount"),
        F.count("review_rating").alias("reviews"),
        F.sum("review_rating").alias("rating_sum"),
    )


def restaurant_day_sales(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (restaurant_id, day): the daily sales measures and the busiest hour
    (ties to the earliest)."""
    h = _hourly_orders(orders, rules)
    hour = F.col("hour")

    def part(bounds):
        return F.sum(F.when(in_range(hour, bounds), F.col("n")).otherwise(0))

    return h.groupBy("restaurant_id", "day").agg(
        F.sum("n").alias("total_orders"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        part(rules.before_peak_hours).alias("before_peak_orders"),
        part(rules.peak_hours).alias("peak_orders"),
        part(rules.after_peak_hours).alias("after_peak_orders"),
        F.sum("delivery").alias("delivery_orders"),
        F.sum("pickup").alias("pickup_orders"),
        F.sum("promo").alias("orders_with_promotion"),
        F.sum("discount").cast(MONEY).alias("total_discount_amount"),
        F.sum("reviews").alias("daily_reviews_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max(F.struct(F.col("n").alias("n"), (-hour).alias("neg_hour"))).alias("_peak"),
    ).select(
        "*",
        (F.col("total_revenue").cast("double") / F.col("total_orders")).alias("avg_order_value"),
        (-F.col("_peak.neg_hour")).alias("peak_hour"),
        F.col("_peak.n").alias("peak_hour_orders"),
    ).drop("_peak")


def restaurant_daily_sales(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per restaurant and UTC day: orders, revenue, unrounded average order value
    and the busiest hour with its order count."""
    s = restaurant_day_sales(orders, rules)
    return s.select(
        "restaurant_id", "day",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "total_revenue",
        "avg_order_value",
        F.col("peak_hour").cast("int").alias("peak_hour"),
        F.col("peak_hour_orders").cast("bigint").alias("peak_hour_orders"),
    )


def payment_mix(orders: DataFrame, payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (restaurant_id, day) of the orders: payment rows by type. Kept apart
    from the sales aggregate so split payments never multiply revenue."""
    o = orders.select(F.col("id").alias("order_id"), "restaurant_id",
                      F.to_date("creation_date").alias("day"))
    p = payments.select("order_id", "payment_method_type")
    t = F.col("payment_method_type")
    return p.join(o, "order_id").groupBy("restaurant_id", "day").agg(
        F.count_if(t == rules.cash_payment_type).alias("cash_payments"),
        F.count_if(t == rules.card_payment_type).alias("card_payments"),
        F.count_if(t == rules.reward_points_payment_type).alias("reward_points"),
    )


def ratings_to_date(orders: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Per (restaurant_id, day) with orders: count (reviews_to_date) and sum
    (rating_sum) of the ratings of the restaurant's orders created at or before that
    day's 00:00:00; the sum is null if there are none.

    Each rating is bucketed to the first midnight at or after it; a running sum
    over the restaurant's daily rows then gives the cut-off totals. The window
    reads one row per restaurant-day, never per order. ``opening`` holds the count c and
    sum r of ratings (restaurant_id, c, r) from days before all in ``orders``."""
    ts = F.col("creation_date")
    day = F.to_date(ts)
    bucket = F.when(ts == F.date_trunc("day", ts), day).otherwise(F.date_add(day, 1))
    rated = orders.where(F.col("review_rating").isNotNull()).select(
        "restaurant_id", bucket.alias("day"),
        F.col("review_rating").cast("bigint").alias("r"), F.lit(1).alias("c"), F.lit(False).alias("has_order"),
    )
    days = orders.select("restaurant_id", day.alias("day"), F.lit(None).cast("bigint").alias("r"),
                         F.lit(0).alias("c"), F.lit(True).alias("has_order"))
    if opening is not None:
        earlier = opening.select("restaurant_id", F.date_from_unix_date(F.lit(-(2**20))).alias("day"), "r", "c", F.lit(False).alias("has_order"))
        rated = rated.unionByName(earlier)
    daily = rated.unionByName(days).groupBy("restaurant_id", "day").agg(
        F.sum("r").alias("r"), F.sum("c").alias("c"), F.max("has_order").alias("has_order")
    )
    upto = Window.partitionBy("restaurant_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run = daily.select(
        "restaurant_id", "day", "has_order",
        F.sum("c").over(upto).alias("reviews_to_date"), F.sum("r").over(upto).alias("rating_sum"),
    )
    return run.where("has_order").drop("has_order")


def mean_to_date() -> Column:
    """Mean rating from the totals of ratings_to_date, 0.0 without ratings."""
    return F.when(F.col("reviews_to_date") > 0, F.col("rating_sum") / F.col("reviews_to_date")).otherwise(F.lit(0.0))


def cumulative_rating(orders: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Per (restaurant_id, day) with orders: the mean of its ratings to date."""
    return ratings_to_date(orders, opening).select("restaurant_id", "day", mean_to_date().alias("cumulative_avg_rating"))


def restaurant_rating_history(orders: DataFrame) -> DataFrame:
    """Per (restaurant_id, day) with orders: its ratings to date, their mean, and the
    mean in whole stars, cut toward zero. A day's own reviews count from the next day."""
    mean = mean_to_date()
    return ratings_to_date(orders).select(
        "restaurant_id", "day", "reviews_to_date", mean.alias("avg_rating"), mean.cast("int").alias("whole_rating")
    )


def fact_restaurant_metrics(
    orders: DataFrame, payments: DataFrame, rules: Rules = DEFAULT_RULES, opening: DataFrame | None = None
) -> DataFrame:
    """Daily restaurant metrics, one row per (restaurant, UTC day) with orders.
    ``opening`` stands for the ratings of earlier days, as in ratings_to_date."""
    sales = restaurant_day_sales(orders, rules)
    mix = payment_mix(orders, payments, rules)
    cum = cumulative_rating(orders, opening)
    j = sales.join(mix, ["restaurant_id", "day"], "left").join(cum, ["restaurant_id", "day"], "left")

    def i(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("int")

    return j.select(
        F.col("restaurant_id").alias("restaurant_key"),
        day_key(F.col("day")).alias("datetime_key"),
        i("total_orders").alias("total_orders"),
        "total_revenue",
        "avg_order_value",
        i("before_peak_orders").alias("before_peak_orders"),
        i("peak_orders").alias("peak_orders"),
        i("after_peak_orders").alias("after_peak_orders"),
        i("delivery_orders").alias("delivery_orders"),
        i("pickup_orders").alias("pickup_orders"),
        i("cash_payments").alias("cash_payments"),
        i("card_payments").alias("card_payments"),
        i("reward_points").alias("reward_points"),
        i("orders_with_promotion").alias("orders_with_promotion"),
        F.coalesce("total_discount_amount", F.lit(0).cast(MONEY)).alias("total_discount_amount"),
        i("peak_hour_orders").alias("peak_hour_orders"),
        i("peak_hour").alias("peak_hour"),
        i("daily_reviews_count").alias("daily_reviews_count"),
        F.when(F.col("daily_reviews_count") > 0,
               F.col("rating_sum") / F.col("daily_reviews_count")).otherwise(F.lit(0.0)).alias(
            "daily_avg_rating"
        ),
        F.coalesce("cumulative_avg_rating", F.lit(0.0)).alias("cumulative_avg_rating"),
    )

"""Star reports and order analytics over the entity and fact tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.business import calendar_attributes
from orderstar.functions.dates import key_to_hour
from orderstar.functions.money import MONEY, mean_cents
from orderstar.operators.calendar import england_holidays
from orderstar.operators.versions import pick_by
from orderstar.rules import DEFAULT_RULES, Rules


def sales_by_day_part(fact_orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders and revenue by month, calendar day part and weekend flag. The
    calendar attributes are computed from each fact's hour key directly."""
    hour = key_to_hour(F.col("datetime_key"))
    cal = fact_orders.select("total", *calendar_attributes(hour, rules))
    return cal.groupBy("year_month", "day_part", "is_weekend").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY).alias("revenue")
    )


def holiday_sales(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per restaurant on England bank
    holidays versus other days. The holiday table is generated for the years
    present and broadcast: it is a dozen rows a year."""
    f = fact_orders.select("restaurant_key", "total", F.to_date(key_to_hour(F.col("datetime_key"))).alias("date"))
    years = f.select(F.year("date").alias("year")).distinct()
    hol = england_holidays(years).select("date", F.lit(True).alias("is_holiday"))
    j = f.join(F.broadcast(hol), "date", "left")
    g = j.groupBy("restaurant_key", F.coalesce("is_holiday", F.lit(False)).alias("is_holiday")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY).alias("revenue")
    )
    return g.select("restaurant_key", "is_holiday", "orders", "revenue",
                    mean_cents(F.col("revenue"), F.col("orders")).alias("avg_order_value"))


def payment_method_mix(fact_payments: DataFrame, dim_payment_method: DataFrame) -> DataFrame:
    """Payment count and amount per restaurant, payment method and month."""
    g = fact_payments.groupBy(
        "restaurant_key", "payment_method_key",
        (F.col("datetime_key") / 10_000).cast("int").alias("year_month"),
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("total_amount").cast(MONEY).alias("amount"))
    names = dim_payment_method.select("payment_method_key", "payment_method_name")
    return g.join(names, "payment_method_key", "left").select(
        "restaurant_key", "payment_method_key", "year_month", "payment_method_name", "payments", "amount"
    )


def customer_segment_mix(dim_customer: DataFrame) -> DataFrame:
    """Customers per restaurant (of their first order) and lifetime segment."""
    return dim_customer.groupBy("restaurant_key", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments (matched on the payment's order_id) do not sum to the total."""
    paid = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    j = orders.select(F.col("id").alias("order_id"), "total").join(paid, "order_id", "left")
    p = F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY)
    return j.select("order_id", "total", p.alias("paid"), (F.col("total") - p).cast(MONEY).alias("difference")).where(
        F.col("paid") != F.col("total")
    )


def approx_daily_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per restaurant and day, with relative
    standard deviation ``rsd`` at most. A sketch grows with its customers up to a fixed size,
    and merges map-side. So a quiet day takes some bytes, and a day of any size one small buffer."""
    log_registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    sketch = F.hll_sketch_agg("customer_id", log_registers)
    return orders.groupBy("restaurant_id", F.to_date("creation_date").alias("day")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order totals per restaurant and
    month, with rank error about 1/accuracy of the group size."""
    ym = (F.year("creation_date") * 100 + F.month("creation_date")).alias("year_month")
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9], accuracy)
    return orders.groupBy("restaurant_id", ym).agg(q.alias("q")).select(
        "restaurant_id", "year_month", F.col("q")[0].alias("median_total"), F.col("q")[1].alias("p90_total")
    )


def revenue_trends(orders: DataFrame) -> DataFrame:
    """Weekly and monthly revenue and orders per restaurant, with the change
    against the previous period of the same grain. A period without orders has no
    row and counts as 0 for the next; a restaurant's first period has no change.
    The window runs over one row per restaurant and period."""
    base = orders.select("restaurant_id", "creation_date", "total")
    week = base.groupBy("restaurant_id", F.lit("week").alias("grain"),
                        F.date_trunc("week", "creation_date").cast("date").alias("period_start"))
    month = base.groupBy("restaurant_id", F.lit("month").alias("grain"),
                         F.trunc(F.to_date("creation_date"), "month").alias("period_start"))
    aggs = [F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY).alias("revenue")]
    periods = week.agg(*aggs).unionByName(month.agg(*aggs))
    w = Window.partitionBy("restaurant_id", "grain").orderBy("period_start")
    before = F.when(F.col("grain") == "week", F.date_sub("period_start", 7)).otherwise(F.add_months("period_start", -1))
    last = F.lag("period_start").over(w)
    prev = F.when(last == before, F.lag("revenue").over(w)).when(last.isNotNull(), F.lit(0).cast(MONEY))
    return periods.select(
        "restaurant_id", "grain", "period_start", "orders", "revenue",
        mean_cents(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        (F.col("revenue") - prev).cast(MONEY).alias("revenue_change"),
        F.when(prev != 0, ((F.col("revenue") - prev) / prev).cast("double")).alias("revenue_growth"),
    )


def promotion_effectiveness(orders: DataFrame) -> DataFrame:
    """Per restaurant and promotion (null = orders without one): orders, revenue,
    average value, discount given, distinct customers, how many of those customers
    ordered again from the restaurant after their promoted order, orders per day
    from the group's first to its last, and how far its average value lies above
    that of the restaurant's orders without a promotion (null if it has none)."""
    o = orders.select("id", "restaurant_id", "customer_id", "creation_date", "total", "discount", "promotion_id")
    last = o.groupBy("restaurant_id", "customer_id").agg(F.max("creation_date").alias("last_order"))
    j = o.join(last, ["restaurant_id", "customer_id"])
    firsts = j.groupBy("restaurant_id", "promotion_id", "customer_id").agg(
        F.min("creation_date").alias("first_use"), F.first("last_order").alias("last_order")
    )
    repeat = firsts.groupBy("restaurant_id", "promotion_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("last_order") > F.col("first_use")).alias("returning_customers"),
    )
    g = o.groupBy("restaurant_id", "promotion_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast(MONEY).alias("revenue"),
        F.sum("discount").cast(MONEY).alias("discount_given"),
        (F.count(F.lit(1)) / (F.datediff(F.max("creation_date"), F.min("creation_date")) + 1)).alias("orders_per_day"),
    )
    # Orders without a promotion form their own group: match it null-safely.
    r = repeat.withColumnRenamed("restaurant_id", "r_id").withColumnRenamed("promotion_id", "p_id")
    out = g.join(r, (g["restaurant_id"] == r["r_id"]) & g["promotion_id"].eqNullSafe(r["p_id"]), "left")
    average = mean_cents(F.col("revenue"), F.col("orders"))
    usual = F.max(F.when(F.col("promotion_id").isNull(), average)).over(Window.partitionBy("restaurant_id"))
    return out.select(
        "restaurant_id", "promotion_id", F.col("promotion_id").isNotNull().alias("is_promoted"),
        "orders", "revenue", average.alias("avg_order_value"), (average - usual).alias("value_change"), "orders_per_day",
        "discount_given", "customers", "returning_customers",
        (F.col("returning_customers") / F.col("customers")).alias("repeat_rate"),
    )


def delivery_vs_pickup(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per restaurant, month and fulfilment (delivery, pickup or other): orders and
    their share of the restaurant's month, revenue, fees, tips and ratings."""
    kind = F.col("delivery_type")
    fulfilment = F.when(kind == rules.delivery_type_delivery, "delivery").when(kind == rules.delivery_type_pickup, "pickup").otherwise("other")
    month = (F.year("creation_date") * 100 + F.month("creation_date")).alias("year_month")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    g = orders.groupBy("restaurant_id", month, fulfilment.alias("fulfilment")).agg(
        F.count(F.lit(1)).alias("orders"),
        total("total").alias("revenue"),
        total("delivery_fee").alias("delivery_fees"),
        total("tip").alias("tips"),
        F.count("review_rating").alias("reviews"),
        F.coalesce(F.avg("review_rating"), F.lit(0.0)).alias("avg_rating"),
    )
    all_orders = F.sum("orders").over(Window.partitionBy("restaurant_id", "year_month"))
    return g.select(
        "restaurant_id", "year_month", "fulfilment", "orders", (F.col("orders") / all_orders).alias("order_share"),
        "revenue", mean_cents(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        "delivery_fees", "tips", "reviews", "avg_rating",
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them ordered, how
    often and for how much in each month since, months without orders included.

    Orders are added up per customer and month first, so however many orders a
    customer has, its window reads one row a month."""
    month = F.trunc(F.to_date("creation_date"), "month").alias("order_month")
    monthly = orders.groupBy("customer_id", month).agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # From here on there is a row for each pair of months, so one task may order them all.
    row = Window.partitionBy("cohort_month").orderBy("order_month")
    next_month = F.coalesce(F.lead("order_month").over(row), F.add_months(F.max("order_month").over(Window.partitionBy()), 1))
    size = F.first("active_customers").over(row)
    spans = active.select("*", size.alias("cohort_customers"), F.add_months(next_month, -1).alias("until"))
    filled = spans.select("*", F.explode(F.sequence("order_month", "until", F.expr("interval 1 month"))).alias("month"))
    own = F.col("month") == F.col("order_month")
    count = lambda c: F.when(own, F.col(c)).otherwise(0)
    return filled.select(
        "cohort_month", F.col("month").alias("order_month"),
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_customers", count("active_customers").alias("active_customers"), count("orders").alias("orders"),
        count("revenue").cast(MONEY).alias("revenue"),
        (count("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def customer_lifecycle(orders: DataFrame) -> DataFrame:
    """Per restaurant and month: customers who ordered for the first time (new), also the
    month before (retained), or again after a gap (reactivated), those who ordered the
    month before only (lapsed), and the revenue of new and of all other customers.

    Orders are added up per customer and month first, so a customer with very many
    orders is one row a month from there on. Nobody lapses after the last month with orders."""
    month = F.trunc(F.to_date("creation_date"), "month").alias("month")
    monthly = orders.groupBy("restaurant_id", "customer_id", month).agg(F.sum("total").alias("revenue"))
    history = Window.partitionBy("restaurant_id", "customer_id").orderBy("month")
    before, after = F.lag("month").over(history), F.lead("month").over(history)
    following = F.add_months("month", 1)
    state = F.when(before.isNull(), "new").when(F.add_months(before, 1) == F.col("month"), "retained").otherwise("reactivated")
    lapses = after.isNull() | (after > following)
    spans = monthly.select("restaurant_id", "month", "revenue", state.alias("state"), lapses.alias("lapses"))
    ordered = F.struct("month", "state", "revenue")
    lapsed = F.struct(F.add_months("month", 1).alias("month"), F.lit("lapsed").alias("state"), F.lit(None).cast("decimal(28,2)").alias("revenue"))
    steps = spans.select("restaurant_id", F.inline(F.when(F.col("lapses"), F.array(ordered, lapsed)).otherwise(F.array(ordered))))
    end = orders.agg(F.trunc(F.to_date(F.max("creation_date")), "month")).scalar()
    is_new = F.col("state") == "new"
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("revenue"))), F.lit(0)).cast(MONEY)
    return steps.groupBy("restaurant_id", "month").agg(
        *[F.count_if(F.col("state") == s).alias(f"{s}_customers") for s in ("new", "retained", "reactivated", "lapsed")],
        total(is_new).alias("new_revenue"),
        total(~is_new).alias("returning_revenue"),
    ).where(F.col("month") <= end)


def postcode_district(postcode: Column) -> Column:
    """First part of a UK postcode, however it is spaced; 'unknown' for null or fewer than five letters and digits."""
    code = F.upper(F.regexp_replace(postcode, "[^A-Za-z0-9]", ""))
    return F.when(F.length(code) >= 5, F.left(code, F.length(code) - 3)).otherwise("unknown")


def delivery_areas(orders: DataFrame, addresses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per restaurant and postcode district of its deliveries: orders, customers, revenue and fees.

    Orders are added up per address and customer before they meet the addresses, so
    an address with very many orders brings a few rows to the join."""
    delivered = orders.where(F.col("order_method") == rules.order_method_delivery)
    by_address = delivered.groupBy("restaurant_id", "customer_id", F.col("customer_address_id").alias("address_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"), F.sum("delivery_fee").alias("fees")
    )
    area = addresses.select(F.col("id").alias("address_id"), postcode_district(F.col("postal_code")).alias("area"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    placed = by_address.join(area, "address_id", "left").groupBy("restaurant_id", F.coalesce("area", F.lit("unknown")).alias("area"))
    g = placed.agg(
        F.sum("orders").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        total("revenue").alias("revenue"), total("fees").alias("delivery_fees"),
    )
    return g.select("*", mean_cents(F.col("revenue"), F.col("orders")).alias("avg_order_value"))


def restated_months(good: DataFrame) -> DataFrame:
    """Per restaurant and month: orders and revenue as known when the month closed and as
    known now, the difference, and how many of the orders known now landed only after the close.

    ``good`` are all good landings. A version of an order was valid from its landing to the
    next version's. It belongs to the closed figures of its own month if it was valid at that month's
    end, so one pass over an order's versions serves all months."""
    figures = [F.try_variant_get("doc", f"$.Data.{path}", kind).alias(name)
               for path, kind, name in (("Restaurant.ID", "bigint", "restaurant_id"), ("Total", MONEY, "total"))]
    landed = good.select("id", "fetched_at", "body", "creation_date", *figures)
    # Of texts landed at once the greatest counts. Later steps do without the text.
    versions = pick_by(landed, ["id", "fetched_at"], ["body"], ["restaurant_id", "creation_date", "total"]).drop("body")
    month = F.trunc(F.to_date("creation_date"), "month")
    order = Window.partitionBy("id")
    valid = versions.select(
        "restaurant_id", month.alias("month"), "total", "fetched_at", F.add_months(month, 1).cast("timestamp").alias("close"),
        F.lead("fetched_at").over(order.orderBy("fetched_at")).alias("until"),
        F.min("fetched_at").over(order).alias("first_landed"),
    )
    current = F.col("until").isNull()
    closed = (F.col("fetched_at") < F.col("close")) & (current | (F.col("until") >= F.col("close")))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("total"))), F.lit(0)).cast(MONEY)
    g = valid.where(closed | current).groupBy("restaurant_id", "month").agg(
        F.count_if(closed).alias("closed_orders"), total(closed).alias("closed_revenue"),
        F.count_if(current).alias("current_orders"), total(current).alias("current_revenue"),
        F.count_if(current & (F.col("first_landed") >= F.col("close"))).alias("late_orders"),
    )
    return g.select(
        "restaurant_id", "month", "closed_orders", "closed_revenue", "current_orders", "current_revenue",
        (F.col("current_revenue") - F.col("closed_revenue")).cast(MONEY).alias("restated"), "late_orders",
    )

"""Customer and restaurant metrics on hand-worked histories."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.operators.metrics import cumulative_rating, fact_customer_metrics, fact_restaurant_metrics
from orderstar.operators.dimensions import dim_customer

from tests.helpers import orders


def customer_history(spark):
    rows = [
        (1, 7, 1, "2024-01-01 10:00:00", Decimal("10")),
        (2, 7, 1, "2024-01-01 10:00:00", Decimal("20")),
        (3, 7, 1, "2024-01-02 11:00:00", Decimal("30")),
        (4, 7, 1, "2024-01-02 12:00:00", Decimal("40")),
        (5, 7, 1, "2024-01-10 09:00:00", Decimal("50")),
    ]
    return orders(spark, rows).withColumn("used_points", F.lit(0))


def test_running_customer_metrics(spark):
    got = {r.order_id: r for r in fact_customer_metrics(customer_history(spark)).collect()}
    expect = {
        1: (1, "10", "10", 0, 0.0, 2, "30"),
        2: (1, "20", "20", 0, 0.0, 2, "30"),
        3: (3, "60", "20", 2, 0.5, 2, "70"),
        4: (4, "100", "25", 1, 0.33, 2, "70"),
        5: (5, "150", "30", 8, 2.0, 1, "50"),
    }
    for oid, (n, spend, avg, since, freq, daily_n, daily_spend) in expect.items():
        r = got[oid]
        assert r.running_order_count == n
        assert r.running_total_spend == Decimal(spend)
        assert r.running_avg_order_value == Decimal(avg)
        assert r.days_since_last_order == since
        assert abs(r.order_frequency_days - freq) < 1e-9
        assert r.daily_orders == daily_n and r.daily_spend == Decimal(daily_spend)
        assert r.datetime_key == int(f"{r.datetime_key}"[:8] + "00")


def test_running_metrics_match_brute_force(spark):
    """Many orders of one customer across hours, with ties: the two-level frame
    equals a direct strictly-earlier count."""
    rows = [(i, 1, 1, f"2024-01-{1 + i % 5:02d} {i % 3:02d}:{(i * 7) % 60:02d}:00", Decimal(i)) for i in range(1, 60)]
    o = orders(spark, rows).withColumn("used_points", F.lit(0))
    got = {r.order_id: r for r in fact_customer_metrics(o).collect()}
    data = [(r[0], r[3], r[4]) for r in rows]
    for oid, created, total in data:
        earlier = [t for _, c, t in data if c < created]
        assert got[oid].running_order_count == 1 + len(earlier)
        assert got[oid].running_total_spend == total + sum(earlier, Decimal(0))


def test_lifetime_and_tenure(spark):
    o = customer_history(spark)
    customers = spark.createDataFrame([(7, None)], "id bigint, birth_date timestamp").select(
        "id", F.lit("n").alias("full_name"), F.lit("e").alias("email"), F.lit("m").alias("mobile"), "birth_date",
        F.lit(True).alias("is_email_marketing_allowed"), F.lit(False).alias("is_sms_marketing_allowed"),
        F.lit(1).cast("bigint").alias("restaurant_id"))
    r = dim_customer(customers, o).first()
    assert (r.lifetime_order_count, r.lifetime_order_value, r.average_order_value) == (5, Decimal("150.00"), Decimal("30.00"))
    assert r.customer_tenure_days == 8 and r.customer_segment == "Occasional" and r.age_group == "Unknown"


def restaurant_days(spark):
    rows = [
        (1, 1, 9, "2024-01-01 12:00:00", Decimal("10"), 5),
        (2, 2, 9, "2024-01-02 00:00:00", Decimal("10"), 4),
        (3, 3, 9, "2024-01-02 19:00:00", Decimal("10"), 1),
        (4, 4, 9, "2024-01-03 03:00:00", Decimal("10"), None),
    ]
    cols = "id bigint, customer_id bigint, restaurant_id bigint, creation_date string, total decimal(18,2), review_rating int"
    o = orders(spark, rows, cols)
    return o.select("*", F.lit(1).alias("delivery_type"), F.lit(None).cast("bigint").alias("promotion_id"),
                    F.lit(Decimal("0")).cast("decimal(18,2)").alias("discount"))


def test_restaurant_days(spark):
    o = restaurant_days(spark)
    pay = spark.createDataFrame([(2, 4), (2, 2), (3, 1)], "order_id bigint, payment_method_type int")
    got = {r.datetime_key: r for r in fact_restaurant_metrics(o, pay).collect()}
    d1, d2, d3 = got[2024010100], got[2024010200], got[2024010300]
    assert (d1.total_orders, d1.before_peak_orders, d1.peak_orders, d1.after_peak_orders) == (1, 1, 0, 0)
    assert (d2.total_orders, d2.before_peak_orders, d2.peak_orders) == (2, 0, 1)
    assert (d3.total_orders, d3.before_peak_orders) == (1, 0)
    assert (d1.peak_hour, d2.peak_hour, d3.peak_hour) == (12, 0, 3)
    assert (d1.daily_reviews_count, d1.daily_avg_rating) == (1, 5.0)
    assert (d2.daily_reviews_count, d2.daily_avg_rating) == (2, 2.5)
    assert (d3.daily_reviews_count, d3.daily_avg_rating) == (0, 0.0)
    assert d1.cumulative_avg_rating == 0.0 and d2.cumulative_avg_rating == 4.5
    assert abs(d3.cumulative_avg_rating - 10 / 3) < 1e-12
    assert (d2.card_payments, d2.cash_payments, d2.reward_points, d3.reward_points) == (1, 1, 1, 0)


def test_cumulative_rating_days_without_orders(spark):
    # A rating on a day whose next day has no order still counts for later days.
    cols = "id bigint, customer_id bigint, restaurant_id bigint, creation_date string, total decimal(18,2), review_rating int"
    o = orders(spark, [(1, 1, 9, "2024-01-01 12:00:00", Decimal("1"), 2), (2, 1, 9, "2024-01-05 12:00:00", Decimal("1"), None)], cols)
    got = {str(r.day): r.cumulative_avg_rating for r in cumulative_rating(o).collect()}
    assert got == {"2024-01-01": 0.0, "2024-01-05": 2.0}


def test_customers_of_quiet_days_are_counted_exactly(spark):
    from orderstar.operators.reports import approx_daily_customers

    rows = spark.range(150_000).selectExpr("id AS customer_id", "id DIV 5 AS restaurant_id", "timestamp '2024-01-01 10:00:00' AS creation_date")
    found = approx_daily_customers(rows).groupBy("customers_estimate").count().collect()
    assert [tuple(r) for r in found] == [(5.0, 30_000)]

"""Revenue trends and promotion effect against plain Python over small orders."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.operators.reports import promotion_effectiveness, revenue_trends

from tests.helpers import orders

ROWS = [
    (1, 10, 1, "2024-01-01 10:00:00", Decimal("10.00")),
    (2, 11, 1, "2024-01-03 10:00:00", Decimal("20.00")),
    (3, 10, 1, "2024-01-08 10:00:00", Decimal("5.50")),
    (4, 12, 1, "2024-02-01 10:00:00", Decimal("7.25")),
    (5, 10, 2, "2024-01-31 23:59:59", Decimal("3.00")),
]


def test_revenue_trends_brute_force(spark):
    got = {(r.restaurant_id, r.grain, r.period_start): (r.orders, r.revenue, r.revenue_change)
           for r in revenue_trends(orders(spark, ROWS)).collect()}
    sums = defaultdict(lambda: [0, Decimal(0)])
    for _, _, rid, created, total in ROWS:
        day = dt.date.fromisoformat(created[:10])
        for grain, start in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            sums[(rid, grain, start)][0] += 1
            sums[(rid, grain, start)][1] += total
    expect = {}
    for (rid, grain, start), (n, rev) in sums.items():
        before = start - dt.timedelta(days=7) if grain == "week" else (start - dt.timedelta(days=1)).replace(day=1)
        is_first = not any(r == rid and g == grain and s < start for (r, g, s) in sums)
        change = None if is_first else rev - (sums[(rid, grain, before)][1] if (rid, grain, before) in sums else 0)
        expect[(rid, grain, start)] = (n, rev, change)
    assert got == expect


def test_promotion_effect_counts_returning_customers(spark):
    rows = [r + (p,) for r, p in zip(ROWS, (7, None, 7, 7, None))]
    o = orders(spark, rows, "id bigint, customer_id bigint, restaurant_id bigint, creation_date string, "
                            "total decimal(18,2), promotion_id bigint")
    o = o.withColumn("discount", F.lit(Decimal("1.00")).cast("decimal(18,2)"))
    got = {(r.restaurant_id, r.promotion_id): r for r in promotion_effectiveness(o).collect()}
    promo = got[(1, 7)]
    # Customer 10 used promotion 7 first on Jan 1 and ordered again later; 12 did not.
    assert (promo.orders, promo.customers, promo.returning_customers) == (3, 2, 1)
    assert promo.revenue == Decimal("22.75") and promo.discount_given == Decimal("3.00")
    assert promo.value_change == promo.avg_order_value - got[(1, None)].avg_order_value
    assert promo.orders_per_day == 3 / 32
    assert got[(1, None)].orders == 1 and got[(2, None)].returning_customers == 0

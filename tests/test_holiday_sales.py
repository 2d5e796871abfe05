"""Holiday sales against a plain Python computation over the order fact."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from orderstar import jobs
from orderstar.operators.facts import fact_orders

from tests.conftest import data_dir


def easter(y):
    a, b, c = y % 19, y // 100, y % 100
    d, e = divmod(b, 4)
    g = (8 * b + 13) // 25
    h = (19 * a + b - d - g + 15) % 30
    i, k = divmod(c, 4)
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = (a + 11 * h + 22 * l_) // 451
    month, day = divmod(h + l_ - 7 * m + 114, 31)
    return dt.date(y, month, day + 1)


def england(y):
    """England bank holidays of one year, computed independently."""
    def monday_on_or_after(d):
        return d + dt.timedelta(days=(7 - d.weekday()) % 7)

    def last_monday(month):
        d = dt.date(y, month + 1, 1) - dt.timedelta(days=1)
        return d - dt.timedelta(days=d.weekday())

    # Fixed-date holidays count on their own date and, when that is a weekend,
    # on the observed weekday as well.
    new_year, xmas, boxing = dt.date(y, 1, 1), dt.date(y, 12, 25), dt.date(y, 12, 26)
    days = {new_year, xmas, boxing, easter(y) - dt.timedelta(days=2), easter(y) + dt.timedelta(days=1),
            monday_on_or_after(dt.date(y, 5, 1)), last_monday(5), last_monday(8)}
    if new_year.weekday() >= 5:
        days.add(monday_on_or_after(new_year))
    if xmas.weekday() == 5:      # Saturday: observed Monday 27 and Tuesday 28
        days |= {dt.date(y, 12, 27), dt.date(y, 12, 28)}
    elif xmas.weekday() == 6:    # Sunday: Boxing Day on Monday 26, Christmas observed Tuesday 27
        days.add(dt.date(y, 12, 27))
    elif xmas.weekday() == 4:    # Friday: Boxing Day observed Monday 28
        days.add(dt.date(y, 12, 28))
    if y == 2020:
        days = (days - {dt.date(2020, 5, 4)}) | {dt.date(2020, 5, 8)}
    if y == 2022:
        days = (days - {dt.date(2022, 5, 30)}) | {dt.date(2022, 6, 2), dt.date(2022, 6, 3), dt.date(2022, 9, 19)}
    if y == 2023:
        days |= {dt.date(2023, 5, 8)}
    return days


def test_england_rule_against_known_years():
    assert dt.date(2021, 12, 28) in england(2021) and dt.date(2022, 12, 27) in england(2022)


def test_holiday_sales_brute_force(spark):
    folder = f"{data_dir()}/sf0.01"
    facts = fact_orders(jobs.Landed(spark, folder).first).select("restaurant_key", "datetime_key", "total").collect()
    acc = defaultdict(lambda: [0, Decimal(0)])
    for r in facts:
        k = r.datetime_key
        day = dt.date(k // 1_000_000, k // 10_000 % 100, k // 100 % 100)
        key = (r.restaurant_key, day in england(day.year))
        acc[key][0] += 1
        acc[key][1] += r.total
    expect = {k: (n, v, (v / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, (n, v) in acc.items()}
    got = {(r.restaurant_key, r.is_holiday): (r.orders, r.revenue, r.avg_order_value)
           for r in jobs.holiday_sales(spark, folder).collect()}
    assert got == expect

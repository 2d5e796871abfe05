"""Calendar, holidays, checkpoints and the run window."""

import datetime as dt

from pyspark.sql import functions as F

from orderstar.operators.calendar import bank_holidays, calendar_range, dim_datetime, england_holidays, years_between
from orderstar.operators.checkpoints import after, resync_targets
from orderstar.operators.quality import in_weekly_window
from orderstar.rules import Rules
from orderstar.functions.dates import ts


def test_calendar_attributes(spark):
    r = spark.createDataFrame([(dt.date(2021, 1, 1), dt.date(2021, 1, 1))], "start_date date, end_date date")
    cal = {row.hour: row for row in dim_datetime(r).collect()}
    assert len(cal) == 24
    h = cal[0]
    assert (h.year, h.week, h.day_of_week, h.is_weekend, h.is_holiday) == (2021, 53, 5, True, True)
    assert (h.year_month, h.month_name, h.day_name, h.year_month_label, h.datetime_key) == (202101, "Jan", "Fri", "2021-01", 2021010100)
    assert cal[23].is_business_hour is False and cal[22].is_business_hour is True


def test_orders_in_far_years_add_their_own_day_only(spark):
    # The first and last instant that a timestamp holds, and a mistyped year.
    seconds = [9223372036854, -9223372036854, 190000000000, 190000000001, 1735689600]
    orders = spark.createDataFrame([(s,) for s in seconds], "s bigint").select(F.timestamp_seconds("s").alias("creation_date"))
    cal = dim_datetime(calendar_range(orders))
    hours = {r.year: r.n for r in cal.groupBy("year").agg(F.count_distinct("datetime_key").alias("n")).collect()}
    assert hours == {-290308: 4, 2020: 8784, 2021: 8760, 2022: 8760, 2023: 8760, 2024: 8784, 2025: 8760, 2026: 72, 7990: 24, 294247: 5}


def test_simple_holiday_rules(spark):
    days = {r.date for r in bank_holidays(years_between(spark, 2021, 2024)).collect()}
    for d in ("2024-03-29", "2024-04-01", "2021-12-27", "2022-01-03"):
        assert dt.date.fromisoformat(d) in days
    for d in ("2021-12-28", "2022-12-27"):
        assert dt.date.fromisoformat(d) not in days


def test_england_holidays(spark):
    days = {r.date for r in england_holidays(years_between(spark, 2020, 2023)).collect()}
    for d in ("2021-12-28", "2022-12-27", "2020-05-08", "2022-06-02", "2022-06-03", "2022-09-19", "2023-05-08"):
        assert dt.date.fromisoformat(d) in days
    for d in ("2020-05-04", "2022-05-30"):
        assert dt.date.fromisoformat(d) not in days


def test_checkpoint_order(spark):
    t, i = ts("2024-01-01 10:00:00"), F.lit(10)
    cases = [(ts("2024-01-01 10:00:00"), 10, False), (ts("2024-01-01 09:59:59"), 99, False),
             (ts("2024-01-01 10:00:00"), 11, True), (ts("2024-01-01 10:00:01"), 1, True)]
    for d, oid, expect in cases:
        assert spark.range(1).select(after(d, F.lit(oid), t, i).alias("x")).first().x is expect


def test_weekly_window_defaults(spark):
    df = spark.createDataFrame([("2024-01-05 22:00:00",), ("2024-01-05 22:00:00.000001",), ("2024-01-05 00:30:00",),
                                ("2024-01-05 01:00:00",)], "s string")
    got = [r.x for r in df.select(in_weekly_window(F.col("s").cast("timestamp")).alias("x")).collect()]
    assert got == [True, False, False, True]


def test_weekly_window_wraps_midnight(spark):
    rules = Rules(window_days=(5,), window_start="22:00", window_end="02:00")
    # 2024-01-05 is a Friday.
    df = spark.createDataFrame([("2024-01-05 01:00:00",), ("2024-01-05 23:00:00",), ("2024-01-06 01:00:00",)], "s string")
    got = [r.x for r in df.select(in_weekly_window(F.col("s").cast("timestamp"), rules).alias("x")).collect()]
    assert got == [True, True, False]


def test_resync_targets(spark):
    req = spark.createDataFrame(
        [(1, 5, "2024-12-30 00:00:00", 30, None, False), (2, 5, "2024-12-31 00:00:00", None, "2024-07-23", False),
         (3, 6, "2024-12-01 00:00:00", None, None, True)],
        "request_id bigint, restaurant_id bigint, requested_at string, days_back int, from_date string, full_resync boolean",
    ).select("request_id", "restaurant_id", F.col("requested_at").cast("timestamp").alias("requested_at"), "days_back",
             F.col("from_date").cast("date").alias("from_date"), "full_resync")
    got = {r.restaurant_id: r for r in resync_targets(req).collect()}
    assert got[5].request_id == 2 and got[5].target == dt.datetime(2024, 7, 23)
    assert got[6].target is None

"""Hourly business calendar and England bank holidays.

The calendar holds one row per hour of a date range. Its size depends on the
range, not on order volume, so joins against it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.business import calendar_attributes
from orderstar.functions.dates import hour_key, ts
from orderstar.rules import DEFAULT_RULES, Rules

# England bank holidays that the fixed rules miss or get wrong, 2020 onwards:
# one-off holidays added, and rule dates that were moved away that year.
HOLIDAY_ADDITIONS = ("2020-05-08", "2022-06-02", "2022-06-03", "2022-09-19", "2023-05-08")
HOLIDAY_REMOVALS = ("2020-05-04", "2022-05-30")


def easter_sunday(year):
    """Gregorian Easter Sunday of an integer year column (anonymous computus)."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    ll = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ll) / 451)
    month = F.floor((h + ll - 7 * m + 114) / 31)
    day = (h + ll - 7 * m + 114) % 31 + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def _monday_on_or_after(d):
    return F.next_day(F.date_sub(d, 1), "Mon")


def bank_holidays(years: DataFrame) -> DataFrame:
    """The fixed England rules for each ``year`` row: New Year, Christmas, Boxing
    Day, Good Friday, Easter Monday, first and last Monday of May and last Monday
    of August; a holiday on a weekend also adds the following Monday."""
    y = F.col("year").cast("int")
    easter = easter_sunday(F.col("year"))
    base = F.array(
        F.make_date(y, F.lit(1), F.lit(1)),
        F.make_date(y, F.lit(12), F.lit(25)),
        F.make_date(y, F.lit(12), F.lit(26)),
        F.date_sub(easter, 2),
        F.date_add(easter, 1),
        _monday_on_or_after(F.make_date(y, F.lit(5), F.lit(1))),
        F.next_day(F.make_date(y, F.lit(5), F.lit(24)), "Mon"),
        F.next_day(F.make_date(y, F.lit(8), F.lit(24)), "Mon"),
    )
    days = years.select(F.explode(base).alias("date"))
    dow = F.dayofweek("date")  # 1 = Sunday, 7 = Saturday
    substitutes = days.where(dow.isin(1, 7)).select(
        F.when(dow == 7, F.date_add("date", 2)).otherwise(F.date_add("date", 1)).alias("date")
    )
    return days.unionByName(substitutes).distinct()


def england_holidays(years: DataFrame) -> DataFrame:
    """England bank holidays: the fixed rules, a Tuesday substitute when Christmas
    falls on a weekend, and the published one-off changes."""
    spark = years.sparkSession
    y = F.col("year").cast("int")
    xmas = F.make_date(y, F.lit(12), F.lit(25))
    xmas_dow = F.dayofweek(xmas)
    tuesday = years.where(xmas_dow.isin(1, 7)).select(
        F.when(xmas_dow == 7, F.date_add(xmas, 3)).otherwise(F.date_add(xmas, 2)).alias("date")
    )
    year_set = years.select(y.alias("year"))
    added = spark.createDataFrame([(d,) for d in HOLIDAY_ADDITIONS], "d string").select(
        F.to_date("d").alias("date")
    ).join(year_set, F.year("date") == F.col("year"), "left_semi")
    removed = spark.createDataFrame([(d,) for d in HOLIDAY_REMOVALS], "d string").select(
        F.to_date("d").alias("date")
    )
    rules = bank_holidays(years).unionByName(tuesday).join(removed, "date", "left_anti")
    return rules.unionByName(added).distinct()


def years_between(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    return spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))


def years_of(days: DataFrame) -> DataFrame:
    """The distinct years of a ``date`` column."""
    return days.select(F.year("date").alias("year")).distinct()


# Tasks that share the calendar's days.
CALENDAR_TASKS = 16
# Seconds from 1970 that a timestamp can hold, in microseconds of 64 bits.
MAX_SECONDS = (2**63 - 1) // 1_000_000


def dim_datetime(range_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hourly calendar for the inclusive date ranges in ``range_df``
    (columns ``start_date`` and ``end_date``): 24 rows per day."""
    days = range_df.select(F.explode(F.sequence("start_date", "end_date")).alias("date")).distinct()
    days = days.repartition(CALENDAR_TASKS, "date")  # one far-future order can make millions of hours
    hours = days.select(F.col("date").alias("d"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    seconds = F.unix_date("d").cast("bigint") * 86400 + F.col("h") * 3600
    # The first and last day that a timestamp can hold lack some hours.
    hour_ts = F.when(F.abs(seconds) <= MAX_SECONDS, F.timestamp_seconds(seconds))
    cal = hours.select(hour_ts.alias("datetime")).where("datetime is not null")
    holidays = england_holidays(years_of(days)).select("date", F.lit(True).alias("is_holiday"))
    cal = cal.select(hour_key(F.col("datetime")).alias("datetime_key"), "datetime",
                     *calendar_attributes(F.col("datetime"), rules))
    cal = cal.join(F.broadcast(holidays), "date", "left")
    return cal.select(
        "datetime_key", "datetime", "date", "year", "quarter", "month", "week", "day", "hour",
        "minute", "day_of_week", "is_weekend",
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        "day_part", "is_peak_hour", "is_business_hour", "year_month", "month_name", "day_name",
        "year_month_label",
    )


def calendar_range(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The inclusive date ranges that the calendar must cover. The first runs from the
    earlier of the history floor and the month start of the earliest order, to
    the later of as_of + 365 days and the latest order + 30 days. Orders dated outside
    ``rules.calendar_span`` have mistyped dates: each adds its own day only, as a
    calendar of all years up to it could have billions of hours."""
    day = F.to_date("creation_date")
    usual = day.between(*(F.lit(d).cast("date") for d in rules.calendar_span))
    agg = orders.where(usual).agg(F.min("creation_date").alias("lo"), F.max("creation_date").alias("hi"))
    floor_day = F.to_date(ts(rules.history_floor))
    ahead = F.to_date(ts(rules.as_of) + F.expr("INTERVAL 365 DAYS"))
    start = F.least(floor_day, F.coalesce(F.trunc(F.to_date("lo"), "month"), floor_day))
    end = F.greatest(ahead, F.coalesce(F.date_add(F.to_date("hi"), 30), ahead))
    single = orders.where(~usual).select(day.alias("start_date"), day.alias("end_date")).distinct()
    return agg.select(start.alias("start_date"), end.alias("end_date")).unionByName(single)


def extend_calendar(
    orders: DataFrame, existing: DataFrame | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Calendar hours needed for all loaded orders and a year ahead; with an
    ``existing`` calendar, only the hours it lacks."""
    cal = dim_datetime(calendar_range(orders, rules), rules)
    if existing is not None:
        cal = cal.join(existing.select("datetime_key"), "datetime_key", "left_anti")
    return cal

"""Date parsing and formatting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# Largest millisecond count whose microsecond value still fits a timestamp.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775

# The API's date wrapper: '/Date(' then an optional minus and digits, then ')/'.
EPOCH_WRAPPER = r"^/Date\((-?[0-9]+)\)/\z"
# ISO 8601 date and time of day, with an optional fraction and offset.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"


def ts(text: str) -> Column:
    """A timestamp literal read in the session time zone (UTC in every job)."""
    return F.lit(text).cast("timestamp")


def _millis_to_ts(ms: Column) -> Column:
    return F.when(ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def epoch_date(text: Column) -> Column:
    """'/Date(ms)/' to a UTC timestamp. An offset suffix, '', 'null' or any other
    shape gives null, as does a count too large for a timestamp."""
    digits = F.regexp_extract(text, EPOCH_WRAPPER, 1)
    ms = F.when(digits != "", digits).try_cast("bigint")
    return _millis_to_ts(ms)


def mixed_date(text: Column) -> Column:
    """Parse by shape: the epoch wrapper, else ISO 8601 date-time if the text
    contains 'T', else a 'yyyy-MM-dd' date at midnight. '' and 'null' give null."""
    rest = F.replace(F.replace(text, F.lit("/Date("), F.lit("")), F.lit(")/"), F.lit(""))
    epoch = F.when(rest.rlike(r"^[+-]?[0-9]+\z"), _millis_to_ts(rest.try_cast("bigint")))
    iso = F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))
    plain = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
    )
    return (
        F.when(text.isNull() | (text == "") | (text == "null"), F.lit(None).cast("timestamp"))
        .when(text.contains("/Date("), epoch)
        .when(text.contains("T"), iso)
        .otherwise(plain)
    )


def format_timestamp(col: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Null-safe rendering in the session zone; fractions of a second are dropped."""
    return F.date_format(col, pattern)


def micros(col: Column) -> Column:
    return F.unix_micros(col)


def elapsed_days_floor(start: Column, end: Column) -> Column:
    """Whole elapsed days from start to end, rounded down."""
    return F.floor((micros(end) - micros(start)) / F.lit(float(MICROS_PER_DAY))).cast("int")


def elapsed_days_ceil(start: Column, end: Column) -> Column:
    """Elapsed days from start to end, rounded up."""
    return F.ceil((micros(end) - micros(start)) / F.lit(float(MICROS_PER_DAY))).cast("int")


def hour_key(col: Column) -> Column:
    """The hour as the number yyyyMMddHH, flooring minutes away."""
    return (
        F.year(col).cast("bigint") * 1_000_000
        + F.month(col) * 10_000
        + F.dayofmonth(col) * 100
        + F.hour(col)
    )


def day_key(col: Column) -> Column:
    """The day of a timestamp or date as the number yyyyMMdd00."""
    return F.year(col).cast("bigint") * 1_000_000 + F.month(col) * 10_000 + F.dayofmonth(col) * 100


def key_to_hour(key: Column) -> Column:
    """Inverse of hour_key: the timestamp at the start of that hour."""
    return F.make_timestamp(
        (key / 1_000_000).cast("int"),
        ((key / 10_000) % 100).cast("int"),
        ((key / 100) % 100).cast("int"),
        (key % 100).cast("int"),
        F.lit(0),
        F.lit(0),
    )

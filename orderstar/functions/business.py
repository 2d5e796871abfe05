"""Business bands and flags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.dates import elapsed_days_floor
from orderstar.rules import DEFAULT_RULES, Rules


def age_group(birth: Column, as_of: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Age band from whole elapsed days div 365; a null birth date is 'Unknown'."""
    years = F.floor(elapsed_days_floor(birth, as_of) / 365)
    expr = F.when(birth.isNull(), F.lit(rules.unknown_age_band))
    for label, upper in rules.age_bands:
        expr = expr.when(years < upper, F.lit(label))
    return expr.otherwise(F.lit(rules.oldest_age_band))


def customer_segment(orders: Column, average: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """First matching segment by lifetime order count and average order value."""
    expr = None
    for label, min_orders, min_avg in rules.segments:
        cond = orders >= min_orders
        if min_avg > 0:
            cond = cond & (average >= F.lit(min_avg))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.default_segment))


def external_id(value) -> Column:
    """Promotion ExternalID (a VARIANT) to an integer: a string of ASCII digits
    gives its value, a JSON number its integer part truncated toward zero, and
    anything else 0."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    is_number = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    coerced = (
        F.when(kind == "STRING", F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))
        .when(is_number, F.try_variant_get(value, "$", "bigint"))
    )
    return F.coalesce(coerced, F.lit(0).cast("bigint"))


def payment_flags(ptype: Column, extra_charge: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Dimension flags of a payment type; a null type or charge gives false."""
    return {
        "requires_extra_charge": F.coalesce(extra_charge > 0, F.lit(False)),
        "is_digital": F.coalesce(ptype.isin(*rules.digital_payment_types), F.lit(False)),
        "is_card": F.coalesce(ptype.isin(*rules.card_flag_types), F.lit(False)),
        "is_cash": F.coalesce(ptype.isin(*rules.cash_flag_types), F.lit(False)),
    }


def in_range(hour: Column, bounds: tuple[int, int]) -> Column:
    return (hour >= bounds[0]) & (hour < bounds[1])


def day_part(hour: Column, rules: Rules = DEFAULT_RULES) -> Column:
    expr = None
    for label, lo, hi in rules.day_parts:
        cond = in_range(hour, (lo, hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.off_hours_label))


def calendar_peak(hour: Column, rules: Rules = DEFAULT_RULES) -> Column:
    cond = F.lit(False)
    for lo, hi in rules.calendar_peak_hours:
        cond = cond | in_range(hour, (lo, hi))
    return cond


def iso_weekday(col: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(col) + 1


def calendar_attributes(hour_ts: Column, rules: Rules = DEFAULT_RULES) -> list[Column]:
    """The hourly calendar's attribute columns for a timestamp at the top of an hour."""
    hour = F.hour(hour_ts)
    dow = iso_weekday(hour_ts)
    return [
        F.to_date(hour_ts).alias("date"),
        F.year(hour_ts).alias("year"),
        F.quarter(hour_ts).alias("quarter"),
        F.month(hour_ts).alias("month"),
        F.weekofyear(hour_ts).alias("week"),
        F.dayofmonth(hour_ts).alias("day"),
        hour.alias("hour"),
        F.minute(hour_ts).alias("minute"),
        dow.alias("day_of_week"),
        dow.isin(*rules.weekend_days).alias("is_weekend"),
        day_part(hour, rules).alias("day_part"),
        calendar_peak(hour, rules).alias("is_peak_hour"),
        in_range(hour, rules.business_hours).alias("is_business_hour"),
        (F.year(hour_ts) * 100 + F.month(hour_ts)).alias("year_month"),
        F.date_format(hour_ts, "MMM").alias("month_name"),
        F.date_format(hour_ts, "EEE").alias("day_name"),
        F.date_format(hour_ts, "yyyy-MM").alias("year_month_label"),
    ]

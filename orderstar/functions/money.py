"""Exact money arithmetic on decimal(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: Column) -> Column:
    return col.cast(MONEY)


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0).cast(MONEY))


def mean_cents(total: Column, count: Column) -> Column:
    """total / count rounded half-up (away from zero) to cents, exact on decimals.
    Null when count is 0 or null."""
    n = count.cast("int")
    return F.when(n > 0, F.round(total.cast("decimal(28,2)") / n, 2).cast(MONEY))


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """Ratio as a double, its exact binary value rounded to 2 places, exact halves to
    even (so 671/40, stored just below 16.775, gives 16.77, and 1/8 gives 0.12). Null
    when the denominator is 0. Number formatting rounds this way; F.round and F.bround
    round the shortest decimal that stands for the double instead."""
    d = denominator.cast("int")
    q = numerator.cast("double") / F.nullif(d, F.lit(0))
    return F.when(d > 0, F.call_function("format_number", q, F.lit("0.00")).cast("double"))

"""Data-quality checks as violation tables: one row per failing value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.business import iso_weekday
from orderstar.functions.dates import MICROS_PER_HOUR, micros
from orderstar.sources.documents import is_object, parse_json
from orderstar.rules import DEFAULT_RULES, Rules
from orderstar.session import keep_last_of_repeated_keys

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL|BOOLEAN)"
ORDER_NUMERIC_FIELDS = ("SubTotal", "Total", "Tip", "Discount")


def documents_with_data(docs: DataFrame) -> DataFrame:
    """Landed rows whose body is a valid JSON object with a Data object, as VARIANT."""
    keep_last_of_repeated_keys(docs.sparkSession)
    parsed = docs.select("order_id", "fetched_at", "body", parse_json(F.col("body")).alias("doc"))
    return parsed.where(is_object(F.col("doc"), "$.Data"))


def _absent_or_null(v):
    return v.isNull() | F.is_variant_null(v)


def validate_required(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows missing a required Data field (absent or JSON null; '' passes),
    naming the first missing one in the order of ``rules.required_fields``."""
    d = documents_with_data(docs)
    first = None
    for name in rules.required_fields:
        v = F.try_variant_get(F.col("doc"), f"$.Data.{name}", "variant")
        cond = _absent_or_null(v)
        first = F.when(cond, F.lit(name)) if first is None else first.when(cond, F.lit(name))
    return d.select("order_id", "fetched_at", first.alias("missing_field")).where(
        F.col("missing_field").isNotNull()
    )


def _numeric_failure(v, rules: Rules):
    kind = F.schema_of_variant(v)
    value = F.try_variant_get(v, "$", "double")
    ok = (
        v.isNotNull()
        & kind.rlike(NUMERIC_TYPES)
        & value.between(rules.numeric_min, rules.numeric_max)
    )
    return ~F.coalesce(ok, F.lit(False))


def validate_numeric(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order money fields and payment amounts that are absent, null, not JSON
    numbers (booleans count as 1 and 0) or outside the inclusive bounds.
    ``value`` is the JSON text, null when absent: numbers as they were written,
    objects and arrays in compact form."""
    data = lambda name: F.try_variant_get(F.col("doc"), f"$.Data.{name}", "variant")
    check = lambda name, position, v: F.struct(F.lit(name).alias("field"), position.cast("int").alias("position"), v.alias("v"))
    fields = F.array(*(check(name, F.lit(None), data(name)) for name in ORDER_NUMERIC_FIELDS))
    payments = F.transform(
        F.coalesce(F.try_variant_get(F.col("doc"), "$.Data.Payments", "array<variant>"), F.array().cast("array<variant>")),
        lambda p, i: check("Amount", i, F.try_variant_get(p, "$.Amount", "variant")),
    )
    checks = documents_with_data(docs).select("order_id", "fetched_at", "body", F.explode(F.concat(fields, payments)).alias("c"))
    failed = checks.select("order_id", "fetched_at", "body", "c.*").where(_numeric_failure(F.col("v"), rules))
    # A VARIANT forgets how a number was written, so its text is taken from the body:
    # of the numbers under that key, the first of the same value.
    written = F.regexp_extract_all("body", F.concat(F.lit('"'), "field", F.lit(r'"\s*:\s*(-?[0-9][0-9.eE+-]*)')), F.lit(1))
    number = F.try_variant_get("v", "$", "double")
    same = F.get(F.filter(written, lambda t: t.try_cast("double") == number), F.lit(0))
    value = F.when(F.schema_of_variant("v").isin("STRING", "BOOLEAN"), F.to_json("v")).otherwise(F.coalesce(same, F.to_json("v")))
    return failed.select("order_id", "fetched_at", "field", "position", F.when(F.col("v").isNotNull(), value).alias("value"))


def length_violations(tables: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Texts longer than their declared limit, in characters."""
    parts = [
        tables[table].where(F.length(F.col(column)) > limit).select(
            F.lit(table).alias("table_name"), F.lit(reported).alias("column_name"),
            F.lit("length").alias("rule"), F.col("id").alias("row_id"),
            F.col(column).alias("value"),
        )
        for table, column, limit, reported in rules.text_limits
    ]
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("orders", "restaurant_id", "restaurants"),
    ("orders", "promotion_id", "promotions"),
    ("orders", "customer_address_id", "customer_addresses"),
    ("payments", "order_id", "orders"),
)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references with no row in the referenced table."""
    parts = []
    for table, column, target in FOREIGN_KEYS:
        refs = tables[table].where(F.col(column).isNotNull()).select("id", column)
        orphans = refs.join(tables[target].select(F.col("id").alias(column)), column, "left_anti")
        parts.append(orphans.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("rule"), F.col("id").alias("row_id"),
            F.col(column).cast("string").alias("value"),
        ))
    return reduce(DataFrame.unionByName, parts)


def constraint_violations(tables: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Declared length and foreign-key constraints broken by the entity tables."""
    return length_violations(tables, rules).unionByName(foreign_key_violations(tables)).distinct()


def _clock_micros(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * MICROS_PER_HOUR + int(m) * 60_000_000


def in_weekly_window(col, rules: Rules = DEFAULT_RULES):
    """True when the instant's ISO weekday is active and its time of day lies in
    [start, end], both inclusive; when start is after end the window wraps
    midnight and is still judged on the instant's own weekday."""
    t = micros(col) - micros(F.date_trunc("day", col))
    start, end = _clock_micros(rules.window_start), _clock_micros(rules.window_end)
    in_time = (t >= start) & (t <= end) if start <= end else (t >= start) | (t <= end)
    return iso_weekday(col).isin(*rules.window_days) & in_time


def landing_window(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every landed row with whether it arrived inside the loader's run window."""
    return docs.select("order_id", "fetched_at", in_weekly_window(F.col("fetched_at"), rules).alias("in_window"))

"""Not-null, unique and foreign-key rules, all checked under one grouping.

Each checked row becomes a row of (rule, key); rows that a foreign key may point to
join them under the same key. One shuffle then settles every rule: a unique key must
have one row, and a reference a target. Counts are combined before the shuffle, so a
key that most rows share is no burden.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE = ("table_name", "column_name", "rule")
#: (table, column) of the rules. A unique key of two columns has a comma.
NOT_NULL = (("orders", "status"), ("orders", "delivery_type"), ("payments", "id"), ("payments", "payment_method_id"),
            ("payments", "sub_total"), ("payments", "amount"), ("payments", "status"))
UNIQUE = (("payments", "id"), ("fact_customer_metrics", "order_id"), ("fact_restaurant_metrics", "restaurant_key,datetime_key"),
          ("processed_ledger", "order_id,fact_type"))
#: (table, column, table and column that hold the values allowed).
REFERENCES = (("processed_ledger", "order_id", "orders", "id"), ("resync_requests", "restaurant_id", "orders", "restaurant_id"))


def key_of(columns: Sequence[str]) -> Column:
    """The columns' values as one text; null if any of them is."""
    return F.concat(*(c for name in columns for c in (F.lit(","), F.col(name).cast("string"))))


def keyed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule columns, key, is_target, row) for every rule and row; ``row`` is the checked row as JSON."""
    def rows(table: str, column: str, rule: str, key: Column, source: str | None = None) -> DataFrame:
        df = tables[source or table]
        row = F.lit(None).cast("string") if source else F.to_json(F.struct(*df.columns))
        return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                         key.alias("key"), F.lit(source is not None).alias("is_target"), row.alias("row"))

    parts = [rows(t, c, "not_null", F.when(F.col(c).isNotNull(), "")) for t, c in NOT_NULL]
    parts += [rows(t, c, "unique", key_of(c.split(","))) for t, c in UNIQUE]
    for table, column, target, target_column in REFERENCES:
        parts += [rows(table, column, "foreign_key", key_of([column])), rows(table, column, "foreign_key", key_of([target_column]), target)]
    return reduce(DataFrame.unionAll, parts)


def judged_keys(keyed: DataFrame) -> DataFrame:
    """Per rule and key: its number of checked rows, and whether they break the rule.
    A null key breaks not-null rules only; others do not count it."""
    counted = keyed.groupBy(*RULE, "key").agg(F.count_if(~F.col("is_target")).alias("rows"), F.bool_or("is_target").alias("has_target"))
    counted = counted.where((F.col("rows") > 0) & ((F.col("rule") == "not_null") | F.col("key").isNotNull()))
    broken = F.when(F.col("rule") == "not_null", F.col("key").isNull()).when(F.col("rule") == "unique", F.col("rows") > 1).otherwise(~F.col("has_target"))
    return counted.select(*RULE, "key", "rows", broken.alias("broken"))


def key_check_report(judged: DataFrame) -> DataFrame:
    """Rows checked and violations for each rule, also for those without rows."""
    names = [(*r, "not_null") for r in NOT_NULL] + [(*r, "unique") for r in UNIQUE] + [(*r[:2], "foreign_key") for r in REFERENCES]
    rules = judged.sparkSession.createDataFrame(names, "table_name string, column_name string, rule string")
    none = rules.select("*", F.lit(0).cast("bigint").alias("rows"), F.lit(False).alias("broken"))
    return judged.select(*RULE, "rows", "broken").unionByName(none).groupBy(*RULE).agg(
        F.sum("rows").alias("checked"), F.sum(F.when(F.col("broken"), F.col("rows")).otherwise(0)).alias("violations"))


def violating_rows(keyed: DataFrame, judged: DataFrame) -> DataFrame:
    """Every row that breaks a rule, as JSON, with the rule."""
    broken = judged.where("broken").select(*(F.col(c).alias(f"broken_{c}") for c in (*RULE, "key")))
    same = reduce(Column.__and__, (F.col(c) == F.col(f"broken_{c}") for c in RULE)) & F.col("key").eqNullSafe(F.col("broken_key"))
    return keyed.where(~F.col("is_target")).join(broken, same, "left_semi").select(*RULE, "row")

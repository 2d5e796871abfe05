"""Facts kept by month: a load costs what its batch changes.

State and facts are tables in monthly parts. A load chooses versions for the orders of
its batch alone, and goes on with those whose version changed. Order and payment facts
are computed anew for these orders only. Running customer metrics and restaurant metrics
are computed anew from the month of a customer's or restaurant's earliest change on;
what lies before comes from stored monthly totals. Months in which no row differs are
neither written nor, where parts allow it, read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.money import MONEY
from orderstar.operators.documents import CHOICE_COLUMNS, good_documents, split_stored_pair, version_pair
from orderstar.operators.entities import orders_table, payment_elements, payments_table
from orderstar.operators.facts import fact_orders, fact_payments
from orderstar.operators.metrics import fact_customer_metrics, fact_restaurant_metrics
from orderstar.plans.parts import PartStore
from orderstar.rules import DEFAULT_RULES, Rules
from orderstar.sources.documents import parse_order_docs

MONTHLY_FACTS = ("fact_orders", "fact_payments", "fact_customer_metrics", "fact_restaurant_metrics")
#: Payment ids that share a part of the payments table.
PAYMENTS_PER_PART = 10_000_000


def month_of(time: Column) -> Column:
    """yyyyMM of a timestamp."""
    return (F.year(time) * 100 + F.month(time)).cast("bigint")


def load_fact_months(store: PartStore, docs: DataFrame, version: int, rules: Rules = DEFAULT_RULES) -> bool:
    """Fold one batch of landed rows into the monthly facts as ``version``; ``store.load_log()``
    then has the row counts of each month written. Returns False, writing nothing, if
    the version is already published."""
    if store.is_published(version):
        return False
    fact_month = F.floor(F.col("datetime_key") / 10_000)
    good = good_documents(parse_order_docs(docs)).select(*CHOICE_COLUMNS)
    held = store.rows_of("order_versions", good.select("id").distinct())
    candidates = [good] if held is None else [good, *(v.select(*CHOICE_COLUMNS) for v in split_stored_pair(held))]
    pairs = version_pair(reduce(DataFrame.unionByName, candidates))
    changes = store.merge("order_versions", version, held, pairs, ["id"], month_of(F.col("latest.creation_date")))
    if changes.limit(1).count() == 0:
        store.publish(version)
        return True
    was, now = (split_stored_pair(changes.where(f"{side} is not null").select("id", f"{side}.row.latest", f"{side}.row.first")) for side in ("before", "after"))
    latest, first = split_stored_pair(store.read_parts("order_versions").select("id", "latest", "first"))

    ids = lambda versions: payment_elements(versions[0]).unionByName(payment_elements(versions[1])).select("id")
    paid = store.save("_changes/payment_ids", version, ids(was).unionByName(ids(now)).where("id is not null").distinct())
    moved = orders_table(was[0], rules).unionByName(orders_table(now[0], rules))
    moved = moved.select("customer_id", "restaurant_id", month_of(F.col("creation_date")).alias("month"))
    orders = lambda since=None: orders_table(store.read_parts("order_versions", since=since).select("id", "latest.*"), rules)

    def refresh_orders() -> None:
        keys = changes.select(F.col("id").alias("order_id"))
        store.merge("fact_orders", version, store.rows_of("fact_orders", keys), fact_orders(now[1], rules), ["order_id"], fact_month)

    def refresh_payments() -> None:
        keys = paid.select(F.col("id").alias("payment_id"))
        fresh = fact_payments(first).join(keys, "payment_id", "left_semi")
        store.merge("fact_payments", version, store.rows_of("fact_payments", keys), fresh, ["payment_id"], fact_month)

    def refresh_customers() -> None:
        refresh_running(store, version, "customer", moved, orders, fact_month)

    def refresh_restaurants() -> None:
        fresh = payments_table(latest).join(paid, "id", "left_semi")
        payments = store.merge("payments", version, store.rows_of("payments", paid), fresh, ["id"], F.floor(F.col("id") / PAYMENTS_PER_PART))
        # A restaurant's metrics also change with orders that a changed payment names.
        named = payments.select(F.explode(F.array("before.row.order_id", "after.row.order_id")).alias("id")).where("id is not null").distinct()
        repaid = orders().select("id", "restaurant_id", month_of(F.col("creation_date")).alias("month")).join(named, "id", "left_semi")
        changed = moved.select("restaurant_id", "month").unionByName(repaid.select("restaurant_id", "month"))
        refresh_running(store, version, "restaurant", changed, orders, fact_month, rules)

    with ThreadPoolExecutor() as pool:  # the four do not depend on each other
        for task in [pool.submit(f) for f in (refresh_restaurants, refresh_customers, refresh_payments, refresh_orders)]:
            task.result()
    store.publish(version)
    return True


def customer_totals(orders: DataFrame) -> DataFrame:
    """A customer's orders, spend, first and last order of each month."""
    return orders.groupBy("customer_id", month_of(F.col("creation_date")).alias("month")).agg(
        F.count("*").alias("h_count"), F.sum("total").cast(MONEY).alias("h_spend"),
        F.min("creation_date").alias("h_first"), F.max("creation_date").alias("h_last"))


def restaurant_totals(orders: DataFrame) -> DataFrame:
    """A restaurant's number and sum of ratings of each month."""
    return orders.groupBy("restaurant_id", month_of(F.col("creation_date")).alias("month")).agg(
        F.count("review_rating").alias("c"), F.sum("review_rating").cast("bigint").alias("r"))


def refresh_running(store: PartStore, version: int, of: str, moved: DataFrame, orders, fact_month: Column, rules: Rules = DEFAULT_RULES) -> None:
    """Compute the metrics of customers or restaurants anew from their earliest changed month on.

    ``moved`` names them, with the months of their changes. Totals of the months before are stored."""
    key, fact = f"{of}_id", f"fact_{of}_metrics"
    start = store.save(f"_changes/{of}s", version, moved.groupBy(key).agg(F.min("month").alias("since")))
    earliest = start.agg(F.min("since")).first()[0]
    month = month_of(F.col("creation_date"))
    scope = orders(earliest).join(start, key).where(month >= F.col("since")).drop("since")

    held = store.read_parts(f"{of}_months")
    in_scope = lambda df, name: None if df is None else df.join(start.withColumnRenamed(key, name), name).where(F.col("part") >= F.col("since")).drop("since")
    opening = None
    if held is not None:
        earlier = held.join(start, key).where(F.col("month") < F.col("since")).groupBy(key)
        if of == "customer":
            opening = earlier.agg(F.sum("h_count").alias("h_count"), F.sum("h_spend").alias("h_spend"), F.min("h_first").alias("h_first"), F.max("h_last").alias("h_last"))
        else:
            opening = earlier.agg(F.sum("c").alias("c"), F.sum("r").alias("r"))
    if of == "customer":
        totals, fresh, keys = customer_totals(scope), fact_customer_metrics(scope, opening), ["order_id"]
    else:
        totals, fresh, keys = restaurant_totals(scope), fact_restaurant_metrics(scope, store.read_parts("payments"), rules, opening), ["restaurant_key", "datetime_key"]
    stale = in_scope(store.read_parts(fact, since=earliest), f"{of}_key")
    store.merge(fact, version, stale, fresh, keys, fact_month)
    store.merge(f"{of}_months", version, in_scope(store.read_parts(f"{of}_months", since=earliest), key), totals, [key, "month"], F.col("month"))

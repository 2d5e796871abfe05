"""Monthly facts: loads in parts equal a full build, and write only what they change."""

import os

import pytest
from pyspark.sql import functions as F

from orderstar.operators.documents import good_documents, latest_and_first
from orderstar.operators.entities import orders_table, payments_table
from orderstar.operators.facts import fact_orders, fact_payments
from orderstar.operators.metrics import fact_customer_metrics, fact_restaurant_metrics
from orderstar.plans.fact_months import MONTHLY_FACTS, load_fact_months
from orderstar.plans.parts import PartStore
from orderstar.sources.documents import parse_order_docs
from orderstar.sources.tables import read_table

from tests.conftest import data_dir
from tests.helpers import landed, order_doc

KEYS = {"fact_orders": ["order_id"], "fact_payments": ["payment_id"], "fact_customer_metrics": ["order_id"],
        "fact_restaurant_metrics": ["restaurant_key", "datetime_key"]}


def full_build(docs):
    latest, first = latest_and_first(good_documents(parse_order_docs(docs)))
    orders, payments = orders_table(latest), payments_table(latest)
    return {"fact_orders": fact_orders(first), "fact_payments": fact_payments(first),
            "fact_customer_metrics": fact_customer_metrics(orders), "fact_restaurant_metrics": fact_restaurant_metrics(orders, payments)}


def rows(df):
    return sorted(map(repr, df.collect()))


def by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def plain_log(old, new):
    """Per table and month: rows before, added, changed, removed and after."""
    out = {}
    for name, keys in KEYS.items():
        a, b = by_key(old[name], keys), by_key(new[name], keys)
        month = lambda r: r.datetime_key // 10_000
        for m in {month(r) for r in (*a.values(), *b.values())}:
            x, y = ({k: r for k, r in side.items() if month(r) == m} for side in (a, b))
            changed = sum(x[k] != y[k] for k in x.keys() & y.keys())
            if changed or x.keys() != y.keys():
                out[name, m] = (len(x), len(y.keys() - x.keys()), changed, len(x.keys() - y.keys()), len(y))
    return out


def log_of(store, version):
    log = store.load_log().where((F.col("version") == version) & F.col("table_name").isin(*MONTHLY_FACTS)).collect()
    return {(r.table_name, r.part): tuple(r)[3:] for r in log}


def test_late_batch_equals_full_build_and_its_log_counts_the_difference(spark, scratch):
    docs, cut = read_table(spark, f"{data_dir()}/odd", "order_docs"), "2024-06-01"
    early = docs.where(F.col("fetched_at") < cut)
    store = PartStore(spark, f"{scratch}/store")
    assert load_fact_months(store, early, 1) and load_fact_months(store, docs.where(F.col("fetched_at") >= cut), 2)
    old, new = full_build(early), full_build(docs)
    for name, want in new.items():
        assert rows(store.read_parts(name).select(want.columns)) == rows(want), name
    assert log_of(store, 2) == plain_log(old, new)
    assert not load_fact_months(store, docs, 2)  # a replayed load
    assert load_fact_months(store, docs, 3) and log_of(store, 3) == {}  # the same rows again


def test_one_late_order_of_a_busy_customer_leaves_earlier_months_alone(spark, scratch):
    # Made-up orders of one walk-in guest: one a month, then a late one in October.
    at = lambda m, d=3: f"2024-{m:02}-{d:02}T10:00:00"
    early = landed(spark, [(m, 1, "2025-01-01 00:00:00", order_doc(m, at(m), rating=m % 5 + 1)) for m in range(1, 13)])
    late = landed(spark, [(99, 1, "2025-02-01 00:00:00", order_doc(99, at(10, 2), rating=1))])
    store = PartStore(spark, f"{scratch}/store")
    load_fact_months(store, early, 1)
    load_fact_months(store, late, 2)
    log = log_of(store, 2)
    assert log["fact_customer_metrics", 202410] == (1, 1, 1, 0, 2) and log["fact_orders", 202410] == (1, 1, 0, 0, 2)
    assert {m for _, m in log} == {202410, 202411, 202412}
    for name, want in full_build(early.unionAll(late)).items():
        assert rows(store.read_parts(name).select(want.columns)) == rows(want), name
    old_parts = {r.part: r.version for r in store.parts("fact_customer_metrics").values()}
    assert {p for p, v in old_parts.items() if v == 1} == set(range(202401, 202410))


def test_a_load_that_does_not_add_up_is_not_published(spark, scratch):
    store = PartStore(spark, f"{scratch}/store")
    table = lambda *ids: spark.createDataFrame([(i, 1) for i in ids], "id bigint, part_of bigint")
    store.merge("t", 1, None, table(1, 2), ["id"], F.col("part_of"))
    store.publish(1)
    with pytest.raises(RuntimeError, match="rows written"):  # row 2 is there already, but not named as replaced
        store.merge("t", 2, table().withColumn("part", F.lit(1)), table(2, 3), ["id"], F.col("part_of"))
    assert PartStore(spark, f"{scratch}/store").read_parts("t").count() == 2


def test_a_new_table_is_written_once(spark, scratch):
    store = PartStore(spark, f"{scratch}/store")
    rows_in = spark.createDataFrame([(1, 7), (2, 8)], "id bigint, part_of bigint")
    changes = store.merge("t", 1, None, rows_in, ["id"], F.col("part_of"))
    assert sorted((r.id, r.before, r.after.part, r.after.row.part_of) for r in changes.collect()) == [(1, None, 7, 7), (2, None, 8, 8)]
    assert store.merge("empty", 1, None, rows_in.limit(0), ["id"], F.col("part_of")).count() == 0
    assert not os.path.exists(f"{store.root}/_changes")

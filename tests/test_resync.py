"""Resync loads and refreshed facts on small made-up landings."""

import datetime as dt

from pyspark.sql import functions as F

from orderstar.operators.facts import fact_changes
from orderstar.plans.load import load_documents
from orderstar.plans.resync import resync_and_load
from orderstar.plans.store import TableStore
from orderstar.plans.warehouse import STAR_TABLES, current_facts_stage, orphan_keys

from tests.helpers import landed, order_doc

TRACKER = "restaurant_id long, restaurant_name string, last_order_id long, last_order_date timestamp, last_sync_date timestamp, total_orders_synced int"
REQUESTS = "request_id long, restaurant_id long, requested_at timestamp, days_back int, from_date date, full_resync boolean"
LEDGER = "id long, order_id long, fact_type string, processed_date timestamp"


def row(oid, created, fetched, **values):
    return (oid, 1, fetched, order_doc(oid, created, **values))


def test_requests_apply_once_and_recover_missed_orders(spark, scratch):
    day = lambda d: dt.datetime(2024, 5, d)
    store = TableStore(spark, scratch)
    load_documents(store, landed(spark, [row(1, "2024-05-01", "2024-05-02"), row(4, "2024-05-04", "2024-05-05")]), 1)
    tracker = spark.createDataFrame([(1, "R1", 4, day(4), day(5), 2)], TRACKER)
    ledger = spark.createDataFrame([(1, 1, "customer_metrics", day(5)), (2, 99, "customer_metrics", day(5))], LEDGER)
    requests = spark.createDataFrame([(1, 1, day(6), None, None, True)], REQUESTS)
    missed = landed(spark, [row(2, "2024-05-02", "2024-05-07"), row(4, "2024-05-04", "2024-05-07"), row(5, "2024-05-05", "2024-05-07")])

    assert resync_and_load(store, missed, tracker, ledger, requests, 2)
    report = store.read("resync_report").first()
    assert (report.start_order_id, report.loaded_orders, report.skipped_behind, report.skipped_stored, report.last_order_id) == (0, 2, 0, 1, 5)
    assert {r.id for r in store.read("orders").collect()} == {1, 2, 4, 5}
    marked = store.read("processed_ledger").where("fact_type = 'customer_metrics'")
    assert {r.order_id: r.processed_date == day(5) for r in marked.collect()} == {1: False, 2: False, 4: False, 5: False, 99: True}
    assert orphan_keys({t: store.read(t) for t in STAR_TABLES}).count() == 0
    assert not resync_and_load(store, missed, tracker, ledger, requests, 2)

    # The request has had its effect: order 3 now lies behind the checkpoint.
    later = landed(spark, [row(3, "2024-05-03", "2024-05-08"), row(6, "2024-05-06", "2024-05-08")])
    assert resync_and_load(store, later, tracker, ledger, requests, 3)
    report = store.read("resync_report").first()
    assert (report.start_order_id, report.loaded_orders, report.skipped_behind, report.last_order_id) == (5, 1, 1, 6)
    running = store.read("fact_customer_metrics").select("order_id", "running_order_count").collect()
    assert {tuple(r) for r in running} == {(1, 1), (2, 2), (4, 3), (5, 4), (6, 5)}


def test_facts_follow_edits(spark, scratch):
    store = TableStore(spark, scratch)
    long = "x" * 1000
    first = [row(1, "2024-05-01", "2024-05-02"), row(2, "2024-05-01", "2024-05-02", ReviewMessage=long), row(3, "2024-05-01", "2024-05-02")]
    second = [row(1, "2024-05-01", "2024-05-03", rating=4), row(2, "2024-05-01", "2024-05-03", ReviewMessage=long + "y"),
              row(3, "2024-05-01", "2024-05-03"), row(4, "2024-05-01", "2024-05-03")]
    for version, rows in enumerate((first, second), 1):
        load_documents(store, landed(spark, rows), version, stages=[current_facts_stage()], entities=False)
    changes = fact_changes(store.read("fact_orders", 1), store.read("fact_orders", 2))
    assert {(r.order_id, r.change, r.review_rating) for r in changes.collect()} == {(1, "edited", 4), (4, "new", None)}
    assert store.read("fact_payments").agg(F.count("*")).first()[0] == 4

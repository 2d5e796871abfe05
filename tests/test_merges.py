"""Keyed merges and checkpoint resets."""

import datetime as dt

from orderstar.operators.checkpoints import reset_checkpoints
from orderstar.operators.versions import insert_if_absent, replace_keys


def test_insert_if_absent_keeps_existing(spark):
    existing = spark.createDataFrame([(1, "a", 5)], "k bigint, v string, t int")
    batch = spark.createDataFrame([(1, "changed", 1), (2, "late", 9), (2, "early", 3), (2, "early", 3)], "k bigint, v string, t int")
    got = sorted(tuple(r) for r in insert_if_absent(existing, batch, ["k"], ["t"]).collect())
    assert got == [(1, "a", 5), (2, "early", 3)]
    # Replaying the batch changes nothing.
    again = insert_if_absent(insert_if_absent(existing, batch, ["k"], ["t"]), batch, ["k"], ["t"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_replace_keys(spark):
    existing = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, m int")
    fresh = spark.createDataFrame([(2, 21), (3, 30)], "k bigint, m int")
    assert sorted(tuple(r) for r in replace_keys(existing, fresh, ["k"]).collect()) == [(1, 10), (2, 21), (3, 30)]


def test_reset_checkpoints_keeps_counter(spark):
    tracker = spark.createDataFrame(
        [(1, "A", 50, dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2), 7), (2, "B", 60, dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2), None)],
        "restaurant_id bigint, restaurant_name string, last_order_id bigint, last_order_date timestamp, last_sync_date timestamp, total_orders_synced int")
    got = {r.restaurant_id: r for r in reset_checkpoints(tracker, spark.createDataFrame([(1,)], "restaurant_id bigint")).collect()}
    assert (got[1].last_order_id, got[1].last_order_date, got[1].total_orders_synced) == (0, dt.datetime(1900, 1, 1), 7)
    assert (got[2].last_order_id, got[2].restaurant_name) == (60, "B")

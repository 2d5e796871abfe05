"""Loads and streams: replays, splits and restarts give the same tables."""

import os

from pyspark.sql import functions as F

from orderstar.operators.documents import loadable_orders
from orderstar.operators.entities import orders_table
from orderstar.operators.metrics import restaurant_daily_sales
from orderstar.plans.load import load_documents, ENTITY_TABLES
from orderstar.plans.store import TableStore
from orderstar.plans.sync import incremental_sync
from orderstar.plans.warehouse import STAR_TABLES, orphan_keys, star_stage
from orderstar.sources.tables import read_table
from orderstar.streaming import loads as streams

from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _docs(spark):
    return read_table(spark, f"{data_dir()}/odd", "order_docs")


def test_replay_changes_nothing(spark, scratch):
    docs = _docs(spark)
    store = TableStore(spark, f"{scratch}/store")
    assert load_documents(store, docs, 1)
    before = {t: store.read(t) for t in ENTITY_TABLES + ("quarantine",)}
    assert not load_documents(store, docs, 1)  # same version: skipped
    assert load_documents(store, docs, 2)  # same rows as a new load
    for t, df in before.items():
        if t == "quarantine":  # landed twice, so each bad row is there twice
            df = df.unionAll(df).drop("load")
            assert _same(df, store.read(t).drop("load"))
        else:
            assert _same(df, store.read(t)), t


def test_split_loads_equal_one_load(spark, scratch):
    docs = _docs(spark)
    whole = TableStore(spark, f"{scratch}/whole")
    load_documents(whole, docs, 1, stages=[star_stage()])
    parts = TableStore(spark, f"{scratch}/parts")
    # Out of landing order: the later half first.
    cut = F.col("fetched_at") >= F.lit("2024-06-01").cast("timestamp")
    load_documents(parts, docs.where(cut), 1, stages=[star_stage()])
    load_documents(parts, docs.where(~cut), 2, stages=[star_stage()])
    for t in ENTITY_TABLES + STAR_TABLES + ("quarantine",):
        assert _same(whole.read(t).drop("load"), parts.read(t).drop("load")), t


def test_same_bad_landing_in_two_loads_gives_two_rows(spark, scratch):
    from tests.helpers import landed

    bad = landed(spark, [(1, 1, "2024-01-05 00:00:00", "{cut short")])
    store = TableStore(spark, f"{scratch}/store")
    for version in (1, 2, 2):  # the last is a replay
        load_documents(store, bad, version)
    assert store.read("quarantine").count() == 2


def test_loads_that_skip_loaded_orders_follow_a_rewound_checkpoint(spark, scratch):
    from orderstar.operators.checkpoints import reset_checkpoints
    from tests.helpers import landed, order_doc

    at = {1: "2024-01-01T10:00:00", 2: "2024-01-02T10:00:00", 3: "2024-01-03T10:00:00"}
    batch = lambda day, *orders: landed(spark, [(i, 1, f"2024-02-0{day} 00:00:00", order_doc(i, at[i], rating=r)) for i, r in orders])
    tracker = read_table(spark, f"{data_dir()}/odd", "sync_tracker").limit(0)
    ledger = read_table(spark, f"{data_dir()}/odd", "processed_ledger").limit(0)
    store = TableStore(spark, f"{scratch}/store")
    ratings = lambda: {r.id: r.review_rating for r in store.read("orders").collect()}
    checkpoint = lambda: store.read("sync_tracker").first().last_order_id

    incremental_sync(store, batch(1, (1, 1), (2, 1)), tracker, ledger, 1, skip_loaded=True)
    incremental_sync(store, batch(2, (1, 5), (3, 1)), tracker, ledger, 2, skip_loaded=True)
    assert ratings() == {1: 1, 2: 1, 3: 1} and checkpoint() == 3  # the edit of order 1 lies behind the checkpoint
    held = store.read("sync_tracker")
    rewound = reset_checkpoints(held, held)
    incremental_sync(store, batch(3, (1, 5)), rewound, ledger, 3, skip_loaded=True, restart=True)
    assert ratings() == {1: 5, 2: 1, 3: 1} and checkpoint() == 1
    incremental_sync(store, batch(4, (2, 4)), tracker, ledger, 4)
    assert ratings() == {1: 5, 2: 4, 3: 1} and checkpoint() == 3


def test_orphans_are_listed(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    load_documents(store, _docs(spark), 1, stages=[star_stage()])
    star = {t: store.read(t) for t in STAR_TABLES}
    lost = star["dim_restaurant"].orderBy("restaurant_key").first().restaurant_key
    star["dim_restaurant"] = star["dim_restaurant"].where(F.col("restaurant_key") != lost)
    found = orphan_keys(star).collect()
    assert found and all(str(lost) in map(str, r) for r in found)


def test_star_has_no_orphans(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    load_documents(store, _docs(spark), 1, stages=[star_stage()])
    assert orphan_keys({t: store.read(t) for t in STAR_TABLES}).count() == 0


def test_daily_revenue_sums_to_order_revenue(spark):
    o = orders_table(loadable_orders(_docs(spark)))
    d = restaurant_daily_sales(o)
    assert o.agg(F.sum("total")).first()[0] == d.agg(F.sum("total_revenue")).first()[0]


def _split_folder(spark, scratch, parts=3):
    """The odd landed rows as several files, to stream in several micro-batches."""
    import pyarrow.parquet as pq

    src = f"{scratch}/landed"
    os.makedirs(src)
    table = pq.read_table(f"{data_dir()}/odd/order_docs.parquet")
    n = table.num_rows
    for i in range(parts):
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       f"{src}/order_docs_part{i}.parquet")
    return src


def test_stream_sync_equals_batch(spark, scratch):
    folder = f"{data_dir()}/odd"
    tracker = read_table(spark, folder, "sync_tracker")
    ledger = read_table(spark, folder, "processed_ledger")
    src = _split_folder(spark, scratch)
    stream = streams.landed_stream(spark, src, "order_docs_part*", files_per_batch=1)
    streams.stream_sync(stream, f"{scratch}/store", f"{scratch}/progress", tracker, ledger).awaitTermination()
    s = TableStore(spark, f"{scratch}/store")
    assert s.latest_version() == 3
    batch = TableStore(spark, f"{scratch}/batch")
    incremental_sync(batch, _docs(spark), tracker, ledger, 1)
    keys = ["restaurant_id", "restaurant_name", "last_order_id", "last_order_date"]
    assert _same(s.read("sync_tracker").select(keys), batch.read("sync_tracker").select(keys))
    for t in ENTITY_TABLES + STAR_TABLES + ("processed_ledger",):
        assert _same(s.read(t), batch.read(t)), t
    # A restart with nothing new adds no version.
    stream = streams.landed_stream(spark, src, "order_docs_part*", files_per_batch=1)
    streams.stream_sync(stream, f"{scratch}/store", f"{scratch}/progress", tracker, ledger).awaitTermination()
    assert TableStore(spark, f"{scratch}/store").latest_version() == 3


def test_stream_quarantine_once(spark, scratch):
    from orderstar.operators.documents import quarantine_documents
    from orderstar.sources.documents import parse_order_docs

    src = _split_folder(spark, scratch)
    out = f"{scratch}/quarantine"
    stream = streams.landed_stream(spark, src, "order_docs_part*", files_per_batch=1)
    streams.stream_quarantine(stream, out, f"{scratch}/progress").awaitTermination()
    stream = streams.landed_stream(spark, src, "order_docs_part*", files_per_batch=1)
    streams.stream_quarantine(stream, out, f"{scratch}/progress").awaitTermination()
    cols = ["order_id", "restaurant_id", "fetched_at", "reason", "body"]
    got = spark.read.parquet(out).select(cols)
    assert sorted(os.listdir(out))[:3] == ["batch=0", "batch=1", "batch=2"]
    assert _same(got, quarantine_documents(parse_order_docs(_docs(spark))))


def test_stream_restaurant_daily_equals_batch(spark, scratch):
    src = _split_folder(spark, scratch)
    stream = streams.landed_stream(spark, src, "order_docs_part*", files_per_batch=1)
    streams.stream_restaurant_daily(stream, f"{scratch}/store", f"{scratch}/progress").awaitTermination()
    got = TableStore(spark, f"{scratch}/store").read("restaurant_daily")
    want = restaurant_daily_sales(orders_table(loadable_orders(_docs(spark)))).select(
        "restaurant_id", "day", "total_orders", "total_revenue")
    assert _same(got, want)


def test_streams_read_a_table_that_is_a_folder_of_files(spark, scratch):
    from orderstar import jobs
    from tests.helpers import landed, order_doc

    rows = [(i, 1, "2024-01-05 00:00:00", order_doc(i, f"2024-01-0{i}T10:00:00")) for i in (1, 2, 3)]
    landed(spark, [*rows, (4, 1, "2024-01-05 00:00:00", "no document")]).repartition(3).write.parquet(f"{scratch}/order_docs.parquet")
    for name in ("sync_tracker", "processed_ledger"):
        read_table(spark, f"{data_dir()}/odd", name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(r.day.day for r in jobs.stream_restaurant_daily(spark, scratch).collect()) == [1, 2, 3]
    assert [r.last_order_id for r in jobs.stream_sync(spark, scratch).collect()] == [3]
    assert [r.order_id for r in jobs.stream_quarantine(spark, scratch).collect()] == [4]


def test_state_holds_the_text_of_an_unedited_order_once(spark, scratch):
    from orderstar.operators.documents import first_versions, good_documents, latest_versions
    from orderstar.plans.load import split_stored_pair
    from orderstar.sources.documents import parse_order_docs
    from tests.helpers import landed, order_doc

    text = lambda total: order_doc(1, "2024-01-01T10:00:00", total=total)
    early = [(1, 1, "2024-01-05 00:00:00", text(10.0)), (1, 1, "2024-01-09 00:00:00", text(10.0))]
    late = [(1, 1, "2024-01-07 00:00:00", text(20.0)), (1, 1, "2024-01-11 00:00:00", text(30.0))]
    store = TableStore(spark, f"{scratch}/store")
    load_documents(store, landed(spark, early), 1)
    assert [r.first.body for r in store.read("order_versions").select("first").collect()] == [None]
    for version, rows in ((1, early), (2, early + late)):
        if version == 2:
            load_documents(store, landed(spark, late), 2)  # one of them landed between the two landings before
        good = good_documents(parse_order_docs(landed(spark, rows)))
        latest, first = split_stored_pair(store.read("order_versions"))
        assert _same(latest, latest_versions(good)) and _same(first, first_versions(good))


def test_history_floor_keeps_both_versions_without_a_join(spark, scratch):
    from orderstar.plans.load import loaded_view
    from tests.helpers import landed, order_doc

    created = {1: ("2019-12-31T23:00:00", "2020-01-01T00:00:00"), 2: ("2020-01-02T00:00:00", "2019-01-01T00:00:00"),
               3: ("2021-01-01T00:00:00",) * 2, 4: ("2018-01-01T00:00:00",) * 2}
    rows = [(i, 1, f"2024-01-0{n}", order_doc(i, at)) for i, dates in created.items() for n, at in enumerate(dates, 1)]
    store = TableStore(spark, f"{scratch}/store")
    load_documents(store, landed(spark, rows), 1)
    view = loaded_view(store.read("order_versions"), "2020-01-01 00:00:00")
    assert {name: sorted((r.id, r.creation_date.year) for r in df.collect()) for name, df in view.items()} == {
        "order_latest": [(1, 2020), (3, 2021)], "order_first": [(1, 2019), (3, 2021)]}
    assert all("Join" not in df._jdf.queryExecution().optimizedPlan().toString() for df in view.values())


def test_customer_metrics_update_moves_edited_orders(spark, scratch):
    from orderstar.operators.metrics import fact_customer_metrics
    from tests.helpers import landed, order_doc

    first = [
        (1, 1, "2024-01-05 00:00:00", order_doc(1, "2024-01-01T10:00:00", total=10.0, customer=100)),
        (2, 1, "2024-01-05 00:00:00", order_doc(2, "2024-01-02T10:00:00", total=20.0, customer=100)),
        (3, 1, "2024-01-05 00:00:00", order_doc(3, "2024-01-03T10:00:00", total=30.0, customer=200)),
        (5, 1, "2024-01-05 00:00:00", order_doc(5, "2024-01-04T10:00:00", total=50.0, customer=400)),
    ]
    # A later fetch of order 2 names another customer; order 4 is new.
    late = [
        (2, 2, "2024-02-01 00:00:00", order_doc(2, "2024-01-02T10:00:00", total=20.0, customer=200, restaurant=2, rating=4)),
        (4, 1, "2024-02-01 00:00:00", order_doc(4, "2024-01-04T09:00:00", total=40.0, customer=300)),
    ]
    store = TableStore(spark, f"{scratch}/store")
    load_documents(store, landed(spark, first), 1, stages=[star_stage()])
    load_documents(store, landed(spark, late), 2, stages=[star_stage()])
    full = fact_customer_metrics(orders_table(loadable_orders(landed(spark, first + late))))
    got = store.read("fact_customer_metrics")
    assert _same(got, full.select(*got.columns))
    rows = {r.order_id: r for r in got.collect()}
    assert rows[1].running_order_count == 1 and rows[2].customer_key == 200 and rows[3].running_order_count == 2
    from orderstar.operators.metrics import fact_restaurant_metrics
    from orderstar.operators.entities import payments_table

    versions = loadable_orders(landed(spark, first + late))
    want = fact_restaurant_metrics(orders_table(versions), payments_table(versions))
    have = store.read("fact_restaurant_metrics")
    assert _same(have, want.select(*have.columns))
    assert {r.restaurant_key for r in have.collect()} == {1, 2}

"""Each rule finds its broken rows, and a whole folder's counts match plain Python."""

from collections import Counter

from orderstar import jobs
from orderstar.operators.key_checks import judged_keys, key_check_report, keyed_rows, violating_rows
from orderstar.sources.tables import read_table

from tests.conftest import data_dir


def test_every_rule_finds_its_broken_rows(spark):
    make = spark.createDataFrame
    tables = {  # made-up rows, most of which break a rule
        "orders": make([(1, 7, None, 2), (2, None, 1, None)], "id bigint, restaurant_id bigint, status int, delivery_type int"),
        "payments": make([(5, 1, 1, 1, 1), (5, None, 1, None, 1), (None, 1, None, 1, None), (None, 1, 1, 1, 1)],
                         "id bigint, payment_method_id bigint, sub_total int, amount int, status int"),
        "fact_customer_metrics": make([(1,), (1,), (1,), (2,)], "order_id bigint"),
        "fact_restaurant_metrics": make([(1, 12), (11, 2), (1, 12)], "restaurant_key bigint, datetime_key bigint"),
        "processed_ledger": make([(1, "a"), (1, "A"), (3, "a"), (3, "a")], "order_id bigint, fact_type string"),
        "resync_requests": make([(7,), (8,), (None,)], "restaurant_id bigint"),
    }
    keyed = keyed_rows(tables)
    judged = judged_keys(keyed)
    got = {(r.table_name, r.column_name, r.rule): (r.checked, r.violations) for r in key_check_report(judged).collect()}
    assert got == {
        ("orders", "status", "not_null"): (2, 1), ("orders", "delivery_type", "not_null"): (2, 1),
        ("payments", "id", "not_null"): (4, 2), ("payments", "payment_method_id", "not_null"): (4, 1),
        ("payments", "sub_total", "not_null"): (4, 1), ("payments", "amount", "not_null"): (4, 1), ("payments", "status", "not_null"): (4, 1),
        ("payments", "id", "unique"): (2, 2), ("fact_customer_metrics", "order_id", "unique"): (4, 3),
        ("fact_restaurant_metrics", "restaurant_key,datetime_key", "unique"): (3, 2),
        ("processed_ledger", "order_id,fact_type", "unique"): (4, 2), ("processed_ledger", "order_id", "foreign_key"): (4, 2),
        ("resync_requests", "restaurant_id", "foreign_key"): (2, 1),
    }
    written = Counter((r.table_name, r.column_name, r.rule) for r in violating_rows(keyed, judged).collect())
    assert written == {rule: bad for rule, (_, bad) in got.items() if bad}
    empty = key_check_report(judged_keys(keyed_rows({name: df.limit(0) for name, df in tables.items()}))).collect()
    assert len(empty) == len(got) and {(r.checked, r.violations) for r in empty} == {(0, 0)}


def test_counts_of_a_whole_folder(spark):
    folder = f"{data_dir()}/odd"
    got = {(r.table_name, r.column_name, r.rule): (r.checked, r.violations) for r in jobs.key_checks(spark, folder).collect()}
    orders = {r.id: r.restaurant_id for r in jobs.load_order_entities(spark, folder).collect()}
    ledger = read_table(spark, folder, "processed_ledger").collect()
    pairs = Counter((r.order_id, r.fact_type) for r in ledger)
    requests = [r.restaurant_id for r in read_table(spark, folder, "resync_requests").collect()]
    assert got["processed_ledger", "order_id,fact_type", "unique"] == (len(ledger), sum(n for n in pairs.values() if n > 1))
    assert got["processed_ledger", "order_id", "foreign_key"] == (len(ledger), sum(r.order_id not in orders for r in ledger))
    assert got["resync_requests", "restaurant_id", "foreign_key"] == (len(requests), sum(r not in orders.values() for r in requests))
    assert got["fact_customer_metrics", "order_id", "unique"] == (len(orders), 0)

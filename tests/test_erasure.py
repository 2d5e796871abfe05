"""Personal data of inactive customers goes from every table and stays away. All people are made up."""

import json

from pyspark.sql import functions as F

from orderstar.plans.erasure import erase_inactive_customers
from orderstar.plans.load import load_documents
from orderstar.plans.store import TableStore
from orderstar.plans.warehouse import STAR_TABLES, star_stage
from tests.helpers import landed, order_doc

CUT = "2024-01-01 00:00:00"
PERSONAL = {"customers": {"full_name", "email", "mobile", "birth_date"}, "orders": {"phone", "review_message"},
            "customer_addresses": {"street1", "street2", "postal_code", "phone", "latitude", "longitude"},
            "dim_customer": {"full_name", "email", "mobile", "birth_date", "age_group"}, "fact_orders": {"review_message"}}


def address(aid, customer):
    return {"ID": aid, "CustomerID": customer, "AddressType": 1, "Street1": "Secret Lane 1", "PostalCode": "ZX1 2AQ", "Latitude": 1.5}


def doc(oid, created, customer, home=None, **extra):
    return order_doc(oid, created, customer=customer, method=1, address=address(oid, home or customer),
                     Phone=f"secret {customer}", ReviewMessage="secret", promotion={"ID": 5, "ExternalID": "0042", "Name": "P"}, **extra)


def landings(spark):
    return landed(spark, [
        (1, 1, "2023-03-01 00:00:00", doc(1, "2023-02-01T10:00:00", 7)),
        (2, 1, "2023-03-01 00:00:00", doc(2, "2023-02-03T10:00:00", 7)),
        (3, 1, "2024-03-01 00:00:00", doc(3, "2024-02-01T10:00:00", 8)),
        (4, 1, "2024-03-01 00:00:00", doc(4, "2024-02-01T10:00:00", 8, home=7)),  # delivered to an inactive customer's home
        (1, 1, "2023-03-02 00:00:00", '{"ErrorCode": 0, "Data": {"ID": 1, "Phone": "secret 7"'),  # cut short
        (9, 1, "2023-03-02 00:00:00", json.dumps({"ErrorCode": 0, "Data": {"ID": 9, "Customer": {"ID": 7, "FullName": "secret"}}})),
        (3, 1, "2023-03-02 00:00:00", "kept"),
    ])


def table(store, name):
    return sorted(json.dumps(r.asDict(True), default=str, sort_keys=True) for r in store.read(name).collect())


def test_erased_data_is_gone_from_all_tables_and_stays_away(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    load_documents(store, landings(spark), 1, stages=[star_stage()])
    names = sorted({*PERSONAL, "payments", "promotions", "restaurants", *STAR_TABLES} - {"dim_datetime"})
    before = {n: table(store, n) for n in names}
    assert erase_inactive_customers(store, 2, CUT) and not erase_inactive_customers(store, 2, CUT)
    report = store.read("erasure_report").collect()
    assert [(r.customer_id, r.orders, r.phones_erased, r.reviews_erased, r.addresses_erased) for r in report] == [(7, 2, 2, 2, 3)]

    def check(names):
        assert store.read("customers").where("id = 7").select(*sorted(PERSONAL["customers"])).first() == (None,) * 4
        assert {r.id: r.street1 for r in store.read("customer_addresses").collect()} == {1: None, 2: None, 3: "Secret Lane 1", 4: None}
        assert {r.id: r.phone for r in store.read("orders").collect()} == {1: None, 2: None, 3: "secret 8", 4: "secret 8"}
        assert {r.order_id: r.review_message for r in store.read("fact_orders").collect()} == {1: None, 2: None, 3: "secret", 4: "secret"}
        assert {(r.order_id, r.body) for r in store.read("quarantine").collect()} == {(1, None), (9, None), (3, "kept")}
        state = store.read("order_versions").where("id < 3").select(F.to_json(F.struct("*"))).collect()
        assert state and not any("ecret" in r[0] or "ZX1" in r[0] or "C7" in r[0] for r in state)
        for name in names:  # all but the personal data is as before
            plain = lambda rows: sorted(json.dumps({k: v for k, v in json.loads(r).items() if k not in PERSONAL.get(name, ())}) for r in rows)
            assert plain(table(store, name)) == plain(before[name]), name

    check(names)
    load_documents(store, landings(spark), 3)  # a replay of the old landings
    check(["customers", "customer_addresses", "orders", "payments"])
    assert f"{store.root}/customers/version=1" in store.superseded() and f"{store.root}/customers/version=3" not in store.superseded()

    back = landed(spark, [(5, 1, "2025-01-01 00:00:00", doc(5, "2024-12-01T10:00:00", 7))])
    load_documents(store, back, 4)  # the customer orders again
    assert store.read("customers").where("id = 7").first().full_name == "C7"
    assert {r.id: r.phone for r in store.read("orders").where("customer_id = 7").collect()} == {1: None, 2: None, 5: "secret 7"}

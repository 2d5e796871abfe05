"""Verdicts, versions and entities on made-up landed documents."""

import json
from decimal import Decimal

from orderstar.operators.documents import latest_versions, first_versions, good_documents, quarantine_documents
from orderstar.operators.entities import entity_tables
from orderstar.sources.documents import parse_order_docs

from tests.helpers import landed, order_doc


def test_quarantine_reasons(spark):
    good = order_doc(1, "2024-01-01T10:00:00")
    no_data = json.dumps({"ErrorCode": 0})
    missing = json.loads(good)
    del missing["Data"]["Total"]
    bad_date = json.loads(good)
    bad_date["Data"]["CreationDate"] = "/Date(1704067200000+0100)/"
    rows = [
        (1, 1, "2024-01-02 00:00:00", good),
        (2, 1, "2024-01-02 00:00:00", None),
        (3, 1, "2024-01-02 00:00:00", good[:40]),
        (4, 1, "2024-01-02 00:00:00", order_doc(4, "2024-01-01T10:00:00", error=500)),
        (5, 1, "2024-01-02 00:00:00", no_data),
        (6, 1, "2024-01-02 00:00:00", json.dumps(missing)),
        (7, 1, "2024-01-02 00:00:00", json.dumps(bad_date)),
        (8, 1, "2024-01-02 00:00:00", order_doc(8, "2024-01-01T10:00:00", method=1)),
        (8, 1, "2024-01-02 00:00:00", order_doc(8, "2024-01-01T10:00:00", method=1)),
        (9, 1, "2024-01-02 00:00:00", json.dumps({"ErrorCode": 0, "Data": [1, 2]})),
        (10, 1, "2024-01-02 00:00:00", "[1, 2]"),
    ]
    q = {(r.order_id, r.reason) for r in quarantine_documents(parse_order_docs(landed(spark, rows))).collect()}
    assert q == {(2, "no_body"), (3, "bad_json"), (4, "error_code"), (5, "no_data"), (6, "missing_field"),
                 (7, "bad_creation_date"), (8, "no_address"), (9, "no_data"), (10, "bad_json")}
    assert quarantine_documents(parse_order_docs(landed(spark, rows))).count() == 10  # repeats kept


def test_versions_and_upserts(spark):
    rows = [
        (1, 1, "2024-01-02 00:00:00", order_doc(1, "2024-01-01T10:00:00", total=10.0, rating=None)),
        (1, 1, "2024-01-05 00:00:00", order_doc(1, "2024-01-01T10:00:00", total=10.0, rating=4)),
        (1, 1, "2024-01-05 00:00:00", order_doc(1, "2024-01-01T10:00:00", total=10.0, rating=3)),
        (2, 1, "2024-01-03 00:00:00", order_doc(2, "2024-01-02T10:00:00", total=20.5, customer=100)),
    ]
    good = good_documents(parse_order_docs(landed(spark, rows)))
    latest = {r.id: r for r in latest_versions(good).collect()}
    first = {r.id: r for r in first_versions(good).collect()}
    # Tie on fetched_at goes to the greater body text: "...Rating": 4 sorts after 3.
    assert latest[1].data.ReviewRating == 4 and first[1].data.ReviewRating is None
    t = entity_tables(latest_versions(good))
    o = {r.id: r for r in t["orders"].collect()}
    assert o[2].total == Decimal("20.50") and o[1].review_rating == 4 and o[1].tip == Decimal("0.00")
    assert t["customers"].count() == 1 and t["restaurants"].count() == 1 and t["payments"].count() == 2


def test_payment_order_id_is_the_elements_own(spark):
    pays = [{"ID": 5, "OrderID": 99, "PaymentMethodID": 1, "PaymentMethodType": 1, "ExtraCharge": 0, "SubTotal": 1,
             "Amount": 1, "Status": 1, "PaymentMethodName": "x"}]
    rows = [(1, 1, "2024-01-02 00:00:00", order_doc(1, "2024-01-01T10:00:00", payments=pays))]
    p = entity_tables(latest_versions(good_documents(parse_order_docs(landed(spark, rows)))))["payments"].first()
    assert (p.id, p.order_id, p.discount, p.tax, p.tip) == (5, 99, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))


def test_only_whole_json_objects_load(spark):
    # Made-up bodies, each broken or odd in one way.
    good = order_doc(1, "2024-01-01T10:00:00")
    bodies = {
        "bad_json": [good + " trailing", good + good, good + "] x", good + "}", good + ", 1"],
        "error_code": [good.replace('"ErrorCode": 0', f'"ErrorCode": {e}') for e in ('"0"', "false", "null", "1")],
        "bad_creation_date": [good.replace(')/", "PaymentStatus"', ')/\\n", "PaymentStatus"')],
        None: [good, f" {good} \n", good.replace('"ErrorCode": 0', '"ErrorCode": 5, "ErrorCode": 0.0')],
    }
    rows = [(i, reason, b) for i, (reason, b) in enumerate((r, b) for r, group in bodies.items() for b in group)]
    parsed = parse_order_docs(landed(spark, [(i, 1, "2024-01-02 00:00:00", b) for i, _, b in rows]))
    assert {r.order_id: r.reason for r in parsed.select("order_id", "reason").collect()} == {i: reason for i, reason, _ in rows}


def test_failing_amounts_keep_their_text(spark):
    from orderstar.operators.quality import validate_numeric

    body = '{"Data": {"SubTotal": -5.00, "Total": 1e6, "Tip": [1, 2], "Payments": [{"Amount": "12"}, {"Amount": true}, {}, {"Amount": null}]}}'
    got = [(r.field, r.position, r.value) for r in validate_numeric(landed(spark, [(1, 1, "2024-01-02 00:00:00", body)])).collect()]
    assert sorted(got, key=str) == sorted(
        [("SubTotal", None, "-5.00"), ("Total", None, "1e6"), ("Tip", None, "[1,2]"), ("Discount", None, None),
         ("Amount", 0, '"12"'), ("Amount", 2, None), ("Amount", 3, "null")], key=str)

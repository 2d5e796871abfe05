"""Type 2 customer history against a direct scan of each customer's orders."""

import json

from orderstar.operators.documents import good_documents, latest_versions
from orderstar.operators.history import customer_history
from orderstar.sources.documents import parse_order_docs

from tests.helpers import landed, order_doc


def _doc(oid, created, customer, email):
    # Made-up customer profiles that change back and forth.
    body = json.loads(order_doc(oid, created, customer=customer))
    body["Data"]["Customer"]["Email"] = email
    return (oid, 1, "2024-03-01 00:00:00", json.dumps(body))


def test_versions_follow_profile_changes(spark):
    rows = [
        _doc(1, "2024-01-01T08:00:00", 7, "a@x.test"),
        _doc(2, "2024-01-01T09:00:00", 7, "b@x.test"),
        _doc(3, "2024-01-01T10:00:00", 7, "a@x.test"),
        _doc(4, "2024-01-02T10:00:00", 7, "a@x.test"),
        _doc(5, "2024-01-03T10:00:00", 7, "c@x.test"),
        _doc(6, "2024-01-01T10:00:00", 8, "z@x.test"),
        _doc(7, "2024-01-05T10:00:00", 8, "z@x.test"),
    ]
    h = customer_history(latest_versions(good_documents(parse_order_docs(landed(spark, rows)))))
    got = [(r.customer_id, r.version, r.email, str(r.effective_date), str(r.expiration_date), r.is_current)
           for r in h.orderBy("customer_id", "version").collect()]
    # Brute force: walk each customer's orders in time order, cutting a version at each change.
    expect, by_customer = [], {}
    for oid, _, _, body in rows:
        d = json.loads(body)["Data"]
        by_customer.setdefault(d["Customer"]["ID"], []).append((oid, d["Customer"]["Email"]))
    created = {1: "2024-01-01 08:00:00", 2: "2024-01-01 09:00:00", 3: "2024-01-01 10:00:00",
               4: "2024-01-02 10:00:00", 5: "2024-01-03 10:00:00", 6: "2024-01-01 10:00:00", 7: "2024-01-05 10:00:00"}
    for cid, orders in sorted(by_customer.items()):
        cuts = [(oid, e) for i, (oid, e) in enumerate(orders) if i == 0 or orders[i - 1][1] != e]
        for v, (oid, email) in enumerate(cuts, start=1):
            nxt = created[cuts[v][0]] if v < len(cuts) else "None"
            expect.append((cid, v, email, created[oid], nxt, v == len(cuts)))
    assert got == expect

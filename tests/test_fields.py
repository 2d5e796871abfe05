"""Field inventory against a plain walk of each response. All responses are made up."""

import datetime as dt
import json

from orderstar import jobs
from orderstar.operators.fields import field_inventory, fields
from orderstar.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import landed


def test_paths_and_types():
    body = '{"a": {"B c": [1, "x", {"d": null}]}, "a.b": true, "e": [], "f": 1, "f": {}, " a": 2.5}'
    assert fields(body) == {
        ("a", "object"), ("a.B c", "array"), ("a.B c[]", "number"), ("a.B c[]", "string"), ("a.B c[]", "object"),
        ("a.B c[].d", "null"), ("a.b", "boolean"), ("e", "array"), ("f", "object"), (" a", "number")}
    assert fields("[[1]]") == {("[]", "array"), ("[][]", "number")}
    assert fields('{"n": ' + "9" * 5000 + "}") == {("n", "number")}


def test_invalid_responses_hold_no_fields():
    assert not any(fields(b) for b in ("", "{", '{"a": 1} x', '{"a": NaN}', "{'a': 1}", "7", "[" * 200_000))


def test_counts_landings_and_their_times(spark):
    twice = '{"P": [{"x": 1}, {"x": 2}]}'
    docs = landed(spark, [(1, 1, "2024-01-02T00:00:00", twice), (1, 1, "2024-01-01T00:00:00", twice),
                          (2, 1, "2024-01-03T00:00:00", '{"P": null, "\\ud800": 1}'), (3, 1, "2024-01-04T00:00:00", None)])
    day = lambda n: dt.datetime(2024, 1, n)
    assert {tuple(r) for r in field_inventory(docs).collect()} == {
        ("P", "array", 2, day(1), day(2)), ("P[]", "object", 2, day(1), day(2)), ("P[].x", "number", 2, day(1), day(2)),
        ("P", "null", 1, day(3), day(3)), ("?", "number", 1, day(3), day(3))}
    assert field_inventory(docs.limit(0)).count() == 0


def walk(value, path=""):
    kinds = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
    inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for key, v in inner:
        at = path + key if key == "[]" and isinstance(value, list) else f"{path}.{key}".lstrip(".")
        yield at, kinds[type(v)]
        yield from walk(v, at)


def test_whole_table(spark):
    folder = f"{data_dir()}/odd"
    expected = {}
    for row in read_table(spark, folder, "order_docs").collect():
        try:
            found = set(walk(json.loads(row.body or "")))
        except ValueError:
            continue
        for field in found:
            expected.setdefault(field, []).append(row.fetched_at)
    got = {(r.path, r.json_type): (r.responses, r.first_seen, r.last_seen) for r in jobs.field_inventory(spark, folder).collect()}
    assert got == {f: (len(t), min(t), max(t)) for f, t in expected.items()}

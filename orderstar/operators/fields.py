"""Fields that landed responses hold, whether the loader knows them or not.

The depth and keys of a response are not known beforehand, so responses are walked
in Python. Each batch sends on one row per field and type, however many responses it has.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def fields(body: str) -> set[tuple[str, str]]:
    """(path, type) of every value within a JSON text; none if the text is not valid JSON or is nested too deep to read.

    Keys are joined by dots, and elements of an array add ``[]`` to its path. Of a
    repeated key the last value counts."""
    try:
        # Numbers become floats, as an integer of thousands of digits would be refused.
        top = json.loads(body, parse_int=float, parse_constant=refuse)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("", top)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        waiting += inner
    return found


def count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each field and type in a batch: responses that hold it, and when the first and last landed."""
    for batch in batches:
        seen: dict[tuple[str, str], list] = {}
        for landed, body in zip(batch["landed"].to_pylist(), batch["body"].to_pylist(), strict=True):
            for field in fields(body):
                count = seen.setdefault(field, [0, landed, landed])
                count[0] += 1
                count[1], count[2] = min(count[1], landed), max(count[2], landed)
        # JSON may hold halves of surrogate pairs, which are not characters.
        rows = [(path.encode("utf-8", "replace").decode(), kind, *count) for (path, kind), count in seen.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                              ["path", "json_type", "responses", "first_seen", "last_seen"])


def field_inventory(docs: DataFrame) -> DataFrame:
    """Every field in landed responses that are valid JSON, by type: how many responses hold it, and since and until when."""
    landed = docs.where(F.col("body").isNotNull()).select(F.unix_micros("fetched_at").alias("landed"), "body")
    counted = landed.mapInArrow(count_fields, "path string, json_type string, responses bigint, first_seen bigint, last_seen bigint")
    return counted.groupBy("path", "json_type").agg(
        F.sum("responses").alias("responses"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    )

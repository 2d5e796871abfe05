"""Load landed documents into versioned tables.

State is one keyed table holding, per order, its latest good version (entity
tables come from it) and its first good version (insert-only facts come from
it), plus the quarantine of bad landings. A batch merges by a keyed pick over state plus
batch, so a replay, or any split of the same landings into batches, yields the
same tables. Later stages derive from what earlier stages wrote: each stage
reads Parquet, not the lineage of the inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.documents import (
    CHOICE_COLUMNS, good_documents, quarantine_documents, split_stored_pair, version_pair,
)
from orderstar.operators.entities import entity_tables
from orderstar.operators.erasure import clear_quarantine, clear_versions, erased_list
from orderstar.plans.store import TableStore
from orderstar.functions.dates import ts
from orderstar.rules import DEFAULT_RULES, Rules
from orderstar.sources.documents import parse_order_docs

ENTITY_TABLES = ("restaurants", "customers", "customer_addresses", "promotions", "orders", "payments")

Stage = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]

# Tables of one stage written at the same time; each write is its own Spark job.
WRITERS = 8
# Previous-version tables that stages may update for touched keys only.
INCREMENTAL_INPUTS = ("orders", "payments", "order_versions", "fact_customer_metrics", "fact_restaurant_metrics")


def merge_versions(old_pair: DataFrame | None, batch_good: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Version pairs after adding a batch of good documents.

    Orders the batch does not touch keep their pair as it is. The ids of those it
    touches are found first and written by ``save``. They are few unless most orders
    are edited at once, so Spark broadcasts them and filters the old state in place
    rather than shuffle its texts. For touched orders the greatest of batch, old latest
    and old first is the new latest and the least the new first, so one aggregate over
    their union gives both."""
    rows = batch_good.select(*CHOICE_COLUMNS)
    if old_pair is None:
        return version_pair(rows)
    ids = save(old_pair.select("id").join(rows.select("id"), "id", "left_semi"))
    kept = old_pair.join(ids, "id", "left_anti")
    versions = split_stored_pair(old_pair)
    touched = [v.select(*CHOICE_COLUMNS).join(ids, "id", "left_semi") for v in versions]
    return kept.unionByName(version_pair(reduce(DataFrame.unionByName, touched, rows)))


def loaded_view(pair: DataFrame, history_floor: str | None) -> dict[str, DataFrame]:
    """The latest and first versions of the orders a load keeps: all of them, or those
    whose latest version is created on or after ``history_floor``. Both versions of an
    order stand in one row of the stored state, so choosing orders moves no document."""
    if history_floor is not None:
        pair = pair.where(F.col("latest.creation_date") >= ts(history_floor))
    latest, first = split_stored_pair(pair)
    return {"order_latest": latest, "order_first": first}


def load_documents(
    store: TableStore,
    docs: DataFrame,
    version: int,
    rules: Rules = DEFAULT_RULES,
    stages: Sequence[Stage] = (),
    history_floor: str | None = None,
    initial: dict[str, DataFrame] | None = None,
    restart: bool = False,
    accept: Callable[[DataFrame], DataFrame] | None = None,
    entities: bool = True,
    erase: DataFrame | None = None,
) -> bool:
    """Merge one batch of landed rows into ``store`` as ``version``: version
    state and quarantine, the six entity tables, then each extra stage in turn;
    publish last. ``initial`` tables are written only with the store's first
    version (the state a load series starts from), or again with ``restart``.
    ``accept`` may leave out some of the batch's good documents. Without ``entities``
    the entity tables are not written, for stages that do without them. Personal data of the
    customers in ``erase`` goes, now and in all later loads. Returns False, writing
    nothing, if the version is already published (a replayed batch)."""
    if store.is_published(version):
        return False
    spark = store.spark
    parsed = parse_order_docs(docs)
    prev = store.latest_version()
    old = {n: store.read(n, prev) for n in ("order_versions", "quarantine")} if prev is not None else {}
    good = good_documents(parsed)
    if accept is not None:
        good = accept(good)
    pair = merge_versions(old.get("order_versions"), good, lambda ids: store.save("touched_ids", version, ids))
    # Every landing keeps its row, however often the same text lands. A replayed
    # load never gets here, and one that failed halfway left nothing published.
    bad = quarantine_documents(parsed).withColumn("load", F.lit(version).cast("bigint"))
    if old.get("quarantine") is not None:
        bad = bad.unionByName(old["quarantine"])
    written: dict[str, DataFrame] = {}
    names: list[str] = []

    def write(tables: dict[str, DataFrame]) -> None:
        """Write one stage's tables concurrently (they do not depend on each
        other), then re-read them so later stages start from Parquet."""
        def one(item):
            name, df = item
            return name, store.save(name, version, df)

        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), WRITERS))) as pool:
            for name, saved in pool.map(one, tables.items()):
                written[name] = saved
                names.append(name)

    held_list = store.read("erased_customers", prev) if prev is not None else None
    if erase is not None:
        write({"erased_customers": erased_list(held_list, erase)})
    erased = written.get("erased_customers", held_list)
    if erased is None:
        write({"order_versions": pair, "quarantine": bad})
    else:
        write({"order_versions": clear_versions(pair, erased)})
        write({"quarantine": clear_quarantine(bad, written["order_versions"], erased)})
    if initial and (prev is None or restart):
        write(initial)
    for name in (initial or {}):
        if name not in written:
            written[name] = store.read(name, prev)
    view = loaded_view(written["order_versions"], history_floor)
    # What later stages may update incrementally: the batch's order ids and the
    # previous version's tables.
    context = {"batch_ids": good.select("id").distinct()}
    if prev is not None:
        for name in INCREMENTAL_INPUTS:
            previous = store.read(name, prev)
            if previous is not None:
                context[f"previous_{name}"] = previous
    if entities:
        write(entity_tables(view["order_latest"], rules))
    for stage in stages:
        write(stage({**written, **view, **context}))
    marker = spark.createDataFrame([(version, sorted(names))], "version bigint, tables array<string>")
    marker.coalesce(1).write.mode("append").parquet(f"{store.root}/_published")
    return True

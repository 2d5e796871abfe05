"""Erase inactive customers from a store's tables, as a load without landings."""

from __future__ import annotations

from orderstar.functions.dates import ts
from orderstar.operators.erasure import inactive_customers
from orderstar.plans.load import load_documents
from orderstar.plans.store import TableStore
from orderstar.plans.warehouse import star_stage
from orderstar.rules import DEFAULT_RULES, Rules


def erase_inactive_customers(store: TableStore, version: int, cut: str, rules: Rules = DEFAULT_RULES) -> bool:
    """Publish a version of all tables without the personal data of customers whose last order
    is before ``cut``, and ``erasure_report`` with what was erased. Age bands go too, as they come from
    birth dates. Earlier versions stay on disk: delete the folders in ``store.superseded()``
    once nobody reads them."""
    if store.is_published(version):
        return False
    report = inactive_customers(store.read("orders"), store.read("customer_addresses"), ts(cut))
    # With a limit of 0 Spark knows before it runs that the batch is empty, and leaves out the joins with it.
    nothing = store.spark.createDataFrame([], "order_id bigint, restaurant_id bigint, fetched_at timestamp, body string").limit(0)
    return load_documents(
        store, nothing, version, rules, stages=[star_stage(rules), lambda tables: {"erasure_report": report}],
        erase=report.select("customer_id", ts(cut).alias("before")),
    )

"""One incremental load: documents, entities, star, ledger, then checkpoints.

By default every good document loads, late or not, except orders created before
the history floor, so late and edited orders are never dropped. The
checkpoints are recomputed from the tracker the load series started from and
every order loaded so far, so any split of the same landings into loads ends at
the same checkpoints, and each load publishes them only after all its other
tables are written.

With ``skip_loaded``, orders up to their restaurant's checkpoint are taken as
loaded and left out. To take some again, rewind or reset the tracker and ledger
and hand them to the next load with ``restart``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.checkpoints import advance_checkpoints, after
from orderstar.operators.ledger import mark_processed
from orderstar.plans.load import load_documents
from orderstar.plans.store import TableStore
from orderstar.plans.warehouse import star_stage
from orderstar.rules import DEFAULT_RULES, Rules


def ledger_stage(rules: Rules):
    def stage(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"processed_ledger": mark_processed(t["orders"], t["ledger_start"], rules)}
    return stage


def checkpoint_stage(rules: Rules, current: DataFrame | None = None):
    """Checkpoints from the series' start and all orders, or else from the current
    ones and the orders of this load alone, so that a rewound one moves on step by step."""
    def stage(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
        names = t["order_latest"].select("id", F.col("data.Restaurant.Name").alias("restaurant_name"))
        loaded = t["orders"].select("id", "restaurant_id", "creation_date")
        if current is not None:
            loaded = loaded.join(t["batch_ids"], "id", "left_semi")
        start = t["tracker_start"] if current is None else current
        return {"sync_tracker": advance_checkpoints(start, loaded, names, rules)}
    return stage


def beyond_checkpoint(good: DataFrame, tracker: DataFrame) -> DataFrame:
    """Good documents of orders that lie beyond their restaurant's checkpoint, or have none."""
    t = tracker.select(F.col("restaurant_id").alias("_restaurant"), F.col("last_order_id").alias("_id"), F.col("last_order_date").alias("_date"))
    joined = good.join(t, F.col("data.Restaurant.ID") == F.col("_restaurant"), "left")
    new = F.col("_id").isNull() | after(F.col("creation_date"), F.col("id"), F.col("_date"), F.col("_id"))
    return joined.where(new).select(good.columns)


def incremental_sync(
    store: TableStore,
    docs: DataFrame,
    tracker: DataFrame,
    ledger: DataFrame,
    version: int,
    rules: Rules = DEFAULT_RULES,
    skip_loaded: bool = False,
    restart: bool = False,
) -> bool:
    """Load one batch of landed rows as ``version``. ``tracker`` and ``ledger``
    are the loader state before the first load of the store; later loads build
    on what the store holds, unless ``restart`` says to go on from those given.
    ``skip_loaded`` leaves out orders up to their checkpoint. A version already
    published is skipped."""
    current = None
    if skip_loaded:
        held = None if restart else store.read("sync_tracker")
        current = tracker if held is None else held
    return load_documents(
        store,
        docs,
        version,
        rules,
        stages=[star_stage(rules), ledger_stage(rules), checkpoint_stage(rules, current)],
        history_floor=rules.history_floor,
        initial={"tracker_start": tracker, "ledger_start": ledger},
        restart=restart,
        accept=None if current is None else lambda good: beyond_checkpoint(good, current),
    )

"""Choose one version of each key.

All choices are a hash aggregate of ``max`` or ``min`` over a struct whose leading
fields are the ordering. Spark aggregates partially on the map side before the
shuffle, so repeated landings of one key collapse before they move, and no key's
rows are ever sorted or collected as a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the row with the greatest (latest=True) or least ordering
    tuple ``order``, carrying ``order`` and ``values`` columns."""
    agg = F.max if latest else F.min
    carried = list(order) + [v for v in values if v not in order and v not in keys]
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(carried)])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    return picked.select(
        *keys, *[F.col(f"_pick._{i}").alias(c) for i, c in enumerate(carried)]
    )


def insert_if_absent(existing: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Insert-only merge: keys already present keep their row untouched; each new
    key enters once, as its earliest batch row by ``order``."""
    values = [c for c in batch.columns if c not in keys]
    first = pick_by(batch, keys, order, values, latest=False).select(*batch.columns)
    fresh = first.join(existing.select(*keys), list(keys), "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def replace_keys(existing: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite the rows of the keys in ``fresh`` and insert new keys; other
    rows stay. Used for metrics recomputed for touched keys only."""
    kept = existing.join(fresh.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(fresh.select(*existing.columns))

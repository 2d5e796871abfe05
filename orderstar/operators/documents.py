"""Good documents, their versions, and the quarantine of bad landings.

Versions are chosen by landing time and body text, so choosing moves the text and
nothing else. The chosen text is parsed afterwards: only one document per order, and
only the fields that a job uses. As the choice is the same whatever those fields are,
Spark runs it once for all steps of a job that need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.versions import pick_by
from orderstar.sources.documents import order_fields, parse_order_docs

# What a choice between versions moves, and what a chosen version offers.
CHOICE_COLUMNS = ("id", "fetched_at", "body", "creation_date")
VERSION_COLUMNS = ("id", "fetched_at", "body", "data", "external_id", "creation_date")


def good_documents(parsed: DataFrame) -> DataFrame:
    """Landed rows that load: valid, successful, complete documents."""
    return parsed.where(F.col("reason").isNull())


def quarantine_documents(parsed: DataFrame) -> DataFrame:
    """Every landed row that cannot load, repeats kept, with its first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "order_id", "restaurant_id", "fetched_at", "reason", "body"
    )


def _chosen(good: DataFrame, latest: bool) -> DataFrame:
    picked = pick_by(good, ["id"], ["fetched_at", "body"], CHOICE_COLUMNS, latest)
    # A generator, so that filters on a field do not parse the text a second time.
    parsed = picked.select(*CHOICE_COLUMNS, F.explode(F.array(F.try_parse_json("body"))).alias("doc"))
    return parsed.select(*CHOICE_COLUMNS, *order_fields("doc")).select(*VERSION_COLUMNS)


def latest_versions(good: DataFrame) -> DataFrame:
    """One row per order ID: its good document with the greatest fetched_at,
    ties to the greater body text."""
    return _chosen(good, latest=True)


def first_versions(good: DataFrame) -> DataFrame:
    """One row per order ID: its good document with the least fetched_at,
    ties to the smaller body text. Insert-only facts come from these."""
    return _chosen(good, latest=False)


def version_pair(good: DataFrame) -> DataFrame:
    """Per order ID, its latest and first good versions as two structs
    (``latest``, ``first``) from one aggregate. ``good`` needs CHOICE_COLUMNS only.

    Most orders have one text. It is read and kept once: ``first`` then has its own
    landing time and nothing else. ``split_pair`` gives both versions in full."""
    packed = F.struct("fetched_at", "body", "creation_date")
    picked = good.groupBy("id").agg(F.max(packed).alias("l"), F.min(packed).alias("f"))
    edited = F.col("f.body") != F.col("l.body")
    docs = F.inline(F.array(F.struct(
        F.try_parse_json("l.body").alias("l_doc"), F.when(edited, F.try_parse_json("f.body")).alias("f_doc"))))
    l_data, l_external = order_fields("l_doc")
    f_data, f_external = order_fields("f_doc")
    own = lambda name: F.when(edited, F.col(f"f.{name}")).alias(name)
    return picked.select("id", "l", "f", docs).select(
        "id",
        F.struct("l.fetched_at", "l.body", l_data, l_external, "l.creation_date").alias("latest"),
        F.struct("f.fetched_at", own("body"), f_data, f_external, own("creation_date")).alias("first"),
    )


def split_pair(pair: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest, first) version frames of a ``version_pair`` table."""
    unedited, landed = F.col("first.body").isNull(), F.col("first.fetched_at").alias("fetched_at")
    others = [F.when(unedited, F.col(f"latest.{c}")).otherwise(F.col(f"first.{c}")).alias(c) for c in VERSION_COLUMNS[2:]]
    return pair.select("id", "latest.*"), pair.select("id", landed, *others)


def split_stored_pair(pair: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_pair`` of a stored table. It is scanned for each kind of first version, so that
    jobs read only the fields they use."""
    unedited = F.col("first.body").isNull()
    same = pair.where(unedited).select("id", "first.fetched_at", *[f"latest.{c}" for c in VERSION_COLUMNS[2:]])
    return pair.select("id", "latest.*"), same.unionByName(pair.where(~unedited).select("id", "first.*"))


def latest_and_first(good: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest, first) versions from one shuffle."""
    return split_pair(version_pair(good))


def arrivals(good: DataFrame) -> DataFrame:
    """Per order ID, when its first good document landed."""
    return good.groupBy("id").agg(F.min("fetched_at").alias("arrived_at"))


def loadable_orders(docs: DataFrame) -> DataFrame:
    """Latest good version of every order in landed order_docs."""
    return latest_versions(good_documents(parse_order_docs(docs)))

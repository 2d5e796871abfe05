"""Audits of landings and list pages: repeats, edits, lateness, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import MICROS_PER_HOUR, micros, mixed_date, ts
from orderstar.operators.checkpoints import after
from orderstar.operators.documents import arrivals
from orderstar.operators.versions import pick_by
from orderstar.rules import DEFAULT_RULES, Rules
from orderstar.sources.documents import page_listing


def duplicate_landings(parsed: DataFrame) -> DataFrame:
    """Landed order ids with two or more rows: rows, distinct bodies, good rows."""
    return parsed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.count_if(F.col("reason").isNull()).alias("good_documents"),
    ).where(F.col("landed_rows") >= 2)


def order_edits(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders whose first and latest versions differ in status, payment status or review."""
    def side(v, tag):
        d = F.col("data")
        return v.select(
            "id",
            F.col("fetched_at").alias(f"{tag}_fetched_at"),
            d["Status"].alias(f"{tag}_status"),
            d["PaymentStatus"].alias(f"{tag}_payment_status"),
            d["ReviewRating"].alias(f"{tag}_review_rating"),
            d["ReviewMessage"].alias(f"{tag}_review_message"),
        )
    j = side(first, "first").join(side(latest, "last"), "id")
    changed = F.lit(False)
    for c in ("status", "payment_status", "review_rating", "review_message"):
        changed = changed | ~F.col(f"first_{c}").eqNullSafe(F.col(f"last_{c}"))
    return j.where(changed).select(
        F.col("id").alias("order_id"), "first_fetched_at", "last_fetched_at",
        "first_status", "last_status", "first_review_rating", "last_review_rating",
    )


def late_arrivals(good: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (restaurant, creation day): orders that first landed over 24 hours
    after creation, and the worst delay in hours."""
    o = orders.select("id", "restaurant_id", "creation_date").join(arrivals(good), "id")
    delay = micros(F.col("arrived_at")) - micros(F.col("creation_date"))
    late = o.select("restaurant_id", F.to_date("creation_date").alias("day"), delay.alias("delay")).where(
        F.col("delay") > 24 * MICROS_PER_HOUR
    )
    return late.groupBy("restaurant_id", "day").agg(
        F.count(F.lit(1)).alias("late_orders"),
        (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def pre_floor_orders(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders the loader skips: the newest successful landing (valid JSON,
    ErrorCode 0, a Data object with an ID) is undated or dated before the floor."""
    ok = parsed.where(F.col("reason").isNull() | F.col("reason").isin("missing_field", "bad_creation_date", "no_address"))
    ok = ok.where(F.col("id").isNotNull())
    newest = pick_by(ok, ["id"], ["fetched_at", "body"], ["creation_date"], latest=True)
    reason = (
        F.when(F.col("creation_date").isNull(), F.lit("undated"))
        .when(F.col("creation_date") < ts(rules.history_floor), F.lit("before_floor"))
    )
    return newest.select(F.col("id").alias("order_id"), reason.alias("reason"), "creation_date").where(
        F.col("reason").isNotNull()
    )


def latest_listed_dates(summaries: DataFrame) -> DataFrame:
    """Per listed (restaurant_id, order_id) with a parseable date: the date on the
    page with the latest fetched_at, ties to the later date."""
    dated = summaries.where(F.col("creation_date").isNotNull() & F.col("order_id").isNotNull())
    return pick_by(dated, ["restaurant_id", "order_id"], ["fetched_at", "creation_date"], [], latest=True)


def orders_after_checkpoint(summaries: DataFrame, tracker: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Listed orders still to fetch: dated on or after the history floor and
    beyond the restaurant's checkpoint (all of them without a checkpoint)."""
    s = summaries.where(
        F.col("creation_date").isNotNull()
        & F.col("order_id").isNotNull()
        & (F.col("creation_date") >= ts(rules.history_floor))
    )
    t = tracker.select("restaurant_id", "last_order_id", "last_order_date")
    s = s.join(t, "restaurant_id", "left").where(
        F.col("last_order_id").isNull()
        | after(F.col("creation_date"), F.col("order_id"), F.col("last_order_date"), F.col("last_order_id"))
    )
    picked = pick_by(s, ["restaurant_id", "order_id"], ["fetched_at", "creation_date"], [], latest=True)
    return picked.select("restaurant_id", "order_id", "creation_date")


def unfetched_orders(summaries: DataFrame, parsed: DataFrame) -> DataFrame:
    """Listed orders with no good document, and how many landings they had."""
    listed = summaries.where(F.col("order_id").isNotNull()).select("restaurant_id", "order_id").distinct()
    good_ids = parsed.where(F.col("reason").isNull()).select(F.col("id").alias("order_id")).distinct()
    attempts = parsed.groupBy("order_id").agg(F.count(F.lit(1)).alias("attempts"))
    return listed.join(good_ids, "order_id", "left_anti").join(attempts, "order_id", "left").select(
        "restaurant_id", "order_id", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")
    )


def page_detail_mismatch(summaries: DataFrame, orders: DataFrame) -> DataFrame:
    """Listed orders whose list-page date differs from the loaded creation date."""
    listed = latest_listed_dates(summaries).select(
        "restaurant_id", "order_id", F.col("creation_date").alias("listed_date")
    )
    o = orders.select(F.col("id").alias("order_id"), F.col("creation_date").alias("detail_date"))
    return listed.join(o, "order_id").where(F.col("listed_date") != F.col("detail_date")).select(
        "restaurant_id", "order_id", "listed_date", "detail_date"
    )


def sync_stats(
    pages: DataFrame, summaries: DataFrame, parsed: DataFrame, tracker: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per restaurant listed in the pages: pages with summaries, orders listed,
    new and skipped, failed fetches and the newest listed date."""
    restaurants = pages.select("restaurant_id").distinct()
    read = page_listing(pages).where(F.col("listed") > 0).groupBy("restaurant_id").agg(
        F.count_distinct("crawl_id", "page_index").alias("pages")
    )
    listed = summaries.where(F.col("order_id").isNotNull())
    seen = listed.groupBy("restaurant_id").agg(
        F.count_distinct("order_id").alias("orders_seen"),
        F.max("creation_date").alias("newest_order_date"),
    )
    new = orders_after_checkpoint(summaries, tracker, rules).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("new_orders")
    )
    landed = parsed.select("order_id").distinct()
    good_ids = parsed.where(F.col("reason").isNull()).select(F.col("id").alias("order_id")).distinct()
    failed = (
        listed.select("restaurant_id", "order_id").distinct()
        .join(landed, "order_id", "left_semi")
        .join(good_ids, "order_id", "left_anti")
        .groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("errors"))
    )
    j = restaurants.join(read, "restaurant_id", "left").join(seen, "restaurant_id", "left") \
        .join(new, "restaurant_id", "left").join(failed, "restaurant_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "restaurant_id", z("pages").alias("pages"), z("orders_seen").alias("orders_seen"),
        z("new_orders").alias("new_orders"), (z("orders_seen") - z("new_orders")).alias("skipped_orders"),
        z("errors").alias("errors"), "newest_order_date",
    )


def new_orders(good: DataFrame, latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders in the batch landed at or after ``rules.cut`` that no earlier
    landing already stored."""
    cut = ts(rules.cut)
    stored = good.where(F.col("fetched_at") < cut).select("id").distinct()
    batch = good.where(F.col("fetched_at") >= cut).groupBy("id").agg(F.min("fetched_at").alias("first_fetched_at"))
    fresh = batch.join(stored, "id", "left_anti")
    rest = latest.select("id", F.col("data.Restaurant.ID").alias("restaurant_id"))
    return fresh.join(rest, "id").select(F.col("id").alias("order_id"), "restaurant_id", "first_fetched_at")


def restaurant_renames(latest: DataFrame) -> DataFrame:
    """Each distinct trimmed restaurant name seen on orders, for restaurants with
    two or more names, with the first and last order time showing it."""
    name = F.regexp_replace(F.col("data.Restaurant.Name"), r"^\s+|\s+$", "")
    rows = latest.select(F.col("data.Restaurant.ID").alias("restaurant_id"), name.alias("name"), "creation_date")
    names = rows.where(F.col("name").isNotNull()).groupBy("restaurant_id", "name").agg(
        F.min("creation_date").alias("first_seen"), F.max("creation_date").alias("last_seen")
    )
    multi = names.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return names.join(multi.select("restaurant_id"), "restaurant_id", "left_semi")


DATE_PATHS = ("$.Data.CreationDate", "$.Data.OrderDate", "$.Data.Customer.BirthDate", "$.Data.Customer.CreationDate")


def parse_mixed_dates(parsed: DataFrame) -> DataFrame:
    """Every distinct date string in valid documents, parsed by shape."""
    doc = F.col("doc")
    values = F.array(*[
        F.when(F.schema_of_variant(F.try_variant_get(doc, p, "variant")) == "STRING",
               F.try_variant_get(doc, p, "string"))
        for p in DATE_PATHS
    ])
    raw = parsed.where(doc.isNotNull()).select(F.explode(values).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", mixed_date(F.col("raw")).alias("parsed"))

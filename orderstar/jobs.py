"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``order_docs.parquet``, ``order_pages.parquet``, ``processed_ledger.parquet``,
``sync_tracker.parquet``, ``resync_requests.parquet``) and returns a DataFrame.

Jobs that write (the loads, the warehouse build and the streams) write under a
fresh run folder of :func:`orderstar.session.warehouse_root` and return what
they published, read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderstar.functions.dates import format_timestamp, ts
from orderstar.operators import audit, checkpoints, ledger, quality, reports
from orderstar.operators.calendar import extend_calendar as _extend_calendar
from orderstar.operators.dimensions import (
    dim_customer as _dim_customer,
    dim_payment_method as _dim_payment_method,
    dim_promotion as _dim_promotion,
    dim_restaurant as _dim_restaurant,
)
from orderstar.operators.documents import (
    first_versions, good_documents, latest_and_first, latest_versions, quarantine_documents as _quarantine,
)
from orderstar.operators.entities import ENTITY_TABLES, entity_tables, payment_elements
from orderstar.operators.key_checks import judged_keys, key_check_report, keyed_rows, violating_rows
from orderstar.operators.fields import field_inventory as _field_inventory
from orderstar.operators.facts import fact_changes, fact_orders, fact_payments as _fact_payments
from orderstar.operators.history import customer_history
from orderstar.operators.metrics import (
    fact_customer_metrics as _fact_customer_metrics,
    fact_restaurant_metrics as _fact_restaurant_metrics,
    restaurant_daily_sales as _restaurant_daily_sales,
    restaurant_rating_history as _restaurant_rating_history,
)
from orderstar.plans.erasure import erase_inactive_customers as _erase_inactive_customers
from orderstar.plans.fact_months import MONTHLY_FACTS, load_fact_months
from orderstar.plans.load import load_documents
from orderstar.plans.parts import PartStore
from orderstar.plans.resync import resync_and_load as _resync_and_load
from orderstar.plans.store import TableStore
from orderstar.plans.sync import incremental_sync as _incremental_sync
from orderstar.plans.warehouse import current_facts_stage, star_stage
from orderstar.rules import DEFAULT_RULES, Rules
from orderstar.session import run_folder, use_utc
from orderstar.sources.documents import page_summaries, parse_order_docs
from orderstar.sources.tables import read_table
from orderstar.streaming import loads as streams


class Landed:
    """Lazily parsed landed tables of one folder, shared by the steps of a job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def parsed(self) -> DataFrame:
        return self._memo("_parsed", lambda: parse_order_docs(self.table("order_docs")))

    @property
    def good(self) -> DataFrame:
        return self._memo("_good", lambda: good_documents(self.parsed))

    @property
    def latest(self) -> DataFrame:
        return self._memo("_latest", lambda: latest_versions(self.good))

    @property
    def first(self) -> DataFrame:
        return self._memo("_first", lambda: first_versions(self.good))

    def both(self) -> tuple[DataFrame, DataFrame]:
        """Latest and first versions from one aggregate, for jobs needing both."""
        if "_both" not in self._cache:
            self._cache["_both"] = latest_and_first(self.good)
        return self._cache["_both"]

    def entity(self, name: str) -> DataFrame:
        return self._memo(f"_{name}", lambda: ENTITY_TABLES[name](self.latest))

    @property
    def orders(self) -> DataFrame:
        return self.entity("orders")

    @property
    def summaries(self) -> DataFrame:
        return self._memo("_summaries", lambda: page_summaries(self.table("order_pages")))

    def restaurant_names(self) -> DataFrame:
        return self.latest.select("id", F.col("data.Restaurant.Name").alias("restaurant_name"))


# --- dates and checks ------------------------------------------------------------------------


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.parse_mixed_dates(Landed(spark, folder).parsed)


def format_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    o = Landed(spark, folder).orders
    return o.select(F.col("id").alias("order_id"), format_timestamp(F.col("creation_date")).alias("creation_text"))


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_required(Landed(spark, folder).table("order_docs"))


def validate_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_numeric(Landed(spark, folder).table("order_docs"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(entity_tables(Landed(spark, folder).latest))


def key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check not-null columns, unique keys and the loader's references. Writes every
    violating row, and returns the rows checked and violations for each rule."""
    d = Landed(spark, folder)
    store = TableStore(spark, run_folder(spark, "key_checks"))
    orders, payments = store.save("orders", 1, d.orders), store.save("payments", 1, payment_elements(d.latest))
    keyed = keyed_rows({
        "orders": orders, "payments": payments, "fact_customer_metrics": _fact_customer_metrics(orders),
        "fact_restaurant_metrics": _fact_restaurant_metrics(orders, d.entity("payments")),
        "processed_ledger": d.table("processed_ledger"), "resync_requests": d.table("resync_requests"),
    })
    judged = store.save("judged_keys", 1, judged_keys(keyed))
    store.write(1, {"key_violations": violating_rows(keyed, judged)})
    return key_check_report(judged)


def in_weekly_window(spark: SparkSession, folder: str) -> DataFrame:
    return quality.landing_window(Landed(spark, folder).table("order_docs"))


def quarantine_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(Landed(spark, folder).parsed)


def pre_floor_orders(spark: SparkSession, folder: str) -> DataFrame:
    return audit.pre_floor_orders(Landed(spark, folder).parsed)


# --- ledger ----------------------------------------------------------------------------------


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return ledger.mark_processed(d.orders, d.table("processed_ledger"))


def reset_processed(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return ledger.reset_processed(d.table("processed_ledger"), d.table("resync_requests"), d.orders)


def unprocessed_orders(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return ledger.unprocessed_orders(d.orders, d.table("processed_ledger"))


def dirty_restaurant_days(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return ledger.dirty_restaurant_days(d.orders, d.table("processed_ledger"))


def ledger_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.ledger_duplicates(Landed(spark, folder).table("processed_ledger"))


# --- entities --------------------------------------------------------------------------------


def restaurants_table(spark: SparkSession, folder: str) -> DataFrame:
    return Landed(spark, folder).entity("restaurants")


def customers_table(spark: SparkSession, folder: str) -> DataFrame:
    return Landed(spark, folder).entity("customers")


def customer_addresses_table(spark: SparkSession, folder: str) -> DataFrame:
    return Landed(spark, folder).entity("customer_addresses")


def promotions_table(spark: SparkSession, folder: str) -> DataFrame:
    return Landed(spark, folder).entity("promotions")


def payments_table(spark: SparkSession, folder: str) -> DataFrame:
    return Landed(spark, folder).entity("payments")


def load_order_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed document into a fresh store and return its orders table."""
    d = Landed(spark, folder)
    store = TableStore(spark, run_folder(spark, "load_order_entities"))
    load_documents(store, d.table("order_docs"), 1)
    return store.read("orders")


# --- dimensions, calendar and facts ----------------------------------------------------------


def dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_restaurant(Landed(spark, folder).entity("restaurants"))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return _dim_customer(d.entity("customers"), d.orders)


def dim_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_promotion(Landed(spark, folder).latest)


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return _dim_payment_method(d.entity("payments"), d.orders)


def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The hours the calendar must hold: every loaded order's day and a year
    ahead. The full attribute rows are written as dim_datetime by build_warehouse."""
    return _extend_calendar(Landed(spark, folder).orders).select("datetime_key", "datetime", "date")


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_payments(Landed(spark, folder).first)


def fact_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_customer_metrics(Landed(spark, folder).orders)


def fact_restaurant_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return _fact_restaurant_metrics(d.orders, d.entity("payments"))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish entities and the star schema; return the order fact."""
    d = Landed(spark, folder)
    store = TableStore(spark, run_folder(spark, "build_warehouse"))
    load_documents(store, d.table("order_docs"), 1, stages=[star_stage()])
    return store.read("fact_orders")


def _fact_orders(d: Landed) -> DataFrame:
    return fact_orders(d.first)


def sales_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_day_part(_fact_orders(Landed(spark, folder)))


def holiday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_sales(_fact_orders(Landed(spark, folder)))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return reports.payment_method_mix(_fact_payments(d.first), _dim_payment_method(d.entity("payments"), d.orders))


def customer_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return reports.customer_segment_mix(_dim_customer(d.entity("customers"), d.orders))


def customer_history_type2(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(Landed(spark, folder).latest)


# --- sales analytics -------------------------------------------------------------------------


def restaurant_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _restaurant_daily_sales(Landed(spark, folder).orders)


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_customers(Landed(spark, folder).orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_order_value_quantiles(Landed(spark, folder).orders)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return reports.payment_reconciliation(d.orders, d.entity("payments"))


def revenue_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_trends(Landed(spark, folder).orders)


def promotion_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promotion_effectiveness(Landed(spark, folder).orders)


def delivery_vs_pickup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_vs_pickup(Landed(spark, folder).orders)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohorts(Landed(spark, folder).orders)


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_lifecycle(Landed(spark, folder).orders)


def delivery_areas(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return reports.delivery_areas(d.orders, d.entity("customer_addresses"))


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restated_months(Landed(spark, folder).good)


def restaurant_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return _restaurant_rating_history(Landed(spark, folder).orders)


# --- landing audits --------------------------------------------------------------------------


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_landings(Landed(spark, folder).parsed)


def field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _field_inventory(Landed(spark, folder).table("order_docs"))


def order_edits(spark: SparkSession, folder: str) -> DataFrame:
    latest, first = Landed(spark, folder).both()
    return audit.order_edits(first, latest)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return audit.late_arrivals(d.good, d.orders)


def new_orders(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return audit.new_orders(d.good, d.latest)


def restaurant_renames(spark: SparkSession, folder: str) -> DataFrame:
    return audit.restaurant_renames(Landed(spark, folder).latest)


def refresh_late_metrics(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customer metric rows that a late batch (landed at or after ``rules.cut``) changes."""
    d = Landed(spark, folder)
    cut = ts(rules.cut)
    old_docs = parse_order_docs(d.table("order_docs").where(F.col("fetched_at") < cut))
    old = _fact_customer_metrics(entity_tables(latest_versions(good_documents(old_docs)))["orders"])
    new = _fact_customer_metrics(d.orders)
    measures = ["daily_orders", "daily_spend", "points_used", "running_order_count", "running_total_spend",
                "running_avg_order_value", "days_since_last_order", "order_frequency_days"]
    o = old.select("order_id", *[F.col(m).alias(f"old_{m}") for m in measures], F.lit(True).alias("was"))
    j = new.join(o, "order_id", "left")
    changed = F.col("was").isNull()
    for m in measures:
        changed = changed | ~F.col(m).eqNullSafe(F.col(f"old_{m}"))
    return j.where(changed).select(
        "order_id", F.col("was").isNull().alias("is_new"), "running_order_count", "running_total_spend",
        "days_since_last_order", "order_frequency_days",
    )


# --- pages and checkpoints -------------------------------------------------------------------


def orders_after_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return audit.orders_after_checkpoint(d.summaries, d.table("sync_tracker"))


def unfetched_orders(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return audit.unfetched_orders(d.summaries, d.parsed)


def page_detail_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return audit.page_detail_mismatch(d.summaries, d.orders)


def sync_stats(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return audit.sync_stats(d.table("order_pages"), d.summaries, d.parsed, d.table("sync_tracker"))


def init_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return checkpoints.init_checkpoints(d.table("sync_tracker"), d.orders)


def bootstrap_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return checkpoints.bootstrap_checkpoints(d.orders, d.restaurant_names())


def resync_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return checkpoints.resync_restaurants(d.table("sync_tracker"), d.table("resync_requests"), d.orders)


def seek_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return checkpoints.seek_checkpoints(d.table("sync_tracker"), d.orders)


def checkpoint_report(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return checkpoints.checkpoint_report(checkpoints.seek_checkpoints(d.table("sync_tracker"), d.orders))


def checkpoint_backlog(spark: SparkSession, folder: str) -> DataFrame:
    d = Landed(spark, folder)
    return checkpoints.checkpoint_backlog(d.table("sync_tracker"), d.orders)


# --- loads -----------------------------------------------------------------------------------


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """One batch load of all landed documents; returns the published checkpoints."""
    d = Landed(spark, folder)
    store = TableStore(spark, run_folder(spark, "incremental_sync"))
    _incremental_sync(store, d.table("order_docs"), d.table("sync_tracker"), d.table("processed_ledger"), 1)
    return store.read("sync_tracker")


def resync_and_load(
    spark: SparkSession, folder: str, cut: str = "2024-07-01 00:00:00", skip_duplicate_checks: bool = False
) -> DataFrame:
    """Load what landed before ``cut``, apply the resync requests, and load the rest from
    the rewound checkpoints. Returns what was loaded and skipped for each restaurant."""
    d = Landed(spark, folder)
    docs, landed = d.table("order_docs"), F.col("fetched_at")
    store = TableStore(spark, run_folder(spark, "resync_and_load"))
    load_documents(store, docs.where(landed < ts(cut)), 1)
    _resync_and_load(store, docs.where(landed >= ts(cut)), d.table("sync_tracker"), d.table("processed_ledger"),
                     d.table("resync_requests"), 2, skip_duplicate_checks=skip_duplicate_checks)
    return store.read("resync_report")


def refresh_order_facts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build facts that follow edits from what landed before ``rules.cut``, then refresh
    them with the rest. Returns the order facts that this added or changed."""
    docs, landed = Landed(spark, folder).table("order_docs"), F.col("fetched_at")
    store = TableStore(spark, run_folder(spark, "refresh_order_facts"))
    for version, batch in enumerate((docs.where(landed < ts(rules.cut)), docs.where(landed >= ts(rules.cut))), 1):
        load_documents(store, batch, version, rules, stages=[current_facts_stage(rules)], entities=False)
    return fact_changes(store.read("fact_orders", 1), store.read("fact_orders", 2))


def refresh_fact_months(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build monthly facts from what landed before ``rules.cut``, then fold in the rest.
    Returns the second load's row counts: a row for each table and month it rewrote."""
    docs, landed = Landed(spark, folder).table("order_docs"), F.col("fetched_at")
    store = PartStore(spark, run_folder(spark, "refresh_fact_months"))
    for version, batch in enumerate((docs.where(landed < ts(rules.cut)), docs.where(landed >= ts(rules.cut))), 1):
        load_fact_months(store, batch, version, rules)
    log = store.load_log().where((F.col("version") == 2) & F.col("table_name").isin(*MONTHLY_FACTS))
    return log.select("table_name", F.col("part").cast("int").alias("year_month"), "rows_before", "added", "changed", "removed", "rows_after")


def erase_inactive_customers(spark: SparkSession, folder: str, cut: str = "2024-01-01 00:00:00") -> DataFrame:
    """Build the warehouse, then erase the personal data of customers without an order since
    ``cut`` from all its tables. Returns what was erased, one row per customer."""
    d = Landed(spark, folder)
    store = TableStore(spark, run_folder(spark, "erase_inactive_customers"))
    load_documents(store, d.table("order_docs"), 1, stages=[star_stage()])
    _erase_inactive_customers(store, 2, cut)
    return store.read("erasure_report")


def stream_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load as a stream over order_docs until caught up; returns the
    checkpoints it published."""
    d = Landed(spark, folder)
    run = run_folder(spark, "stream_sync")
    q = streams.stream_sync(
        streams.landed_stream(spark, folder, "order_docs.parquet"), f"{run}/store", f"{run}/progress",
        d.table("sync_tracker"), d.table("processed_ledger"),
    )
    q.awaitTermination()
    return TableStore(spark, f"{run}/store").read("sync_tracker")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_quarantine")
    q = streams.stream_quarantine(streams.landed_stream(use_utc(spark), folder, "order_docs.parquet"),
                                  f"{run}/quarantine", f"{run}/progress")
    q.awaitTermination()
    schema = "order_id bigint, restaurant_id bigint, fetched_at timestamp, reason string, body string"
    try:
        written = spark.read.schema(schema).parquet(f"{run}/quarantine")
    except AnalysisException:  # no micro-batch ran: nothing landed
        return spark.createDataFrame([], schema)
    return written.select("order_id", "restaurant_id", "fetched_at", "reason", "body")


def stream_restaurant_daily(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_restaurant_daily")
    q = streams.stream_restaurant_daily(streams.landed_stream(use_utc(spark), folder, "order_docs.parquet"),
                                        f"{run}/store", f"{run}/progress")
    q.awaitTermination()
    return TableStore(spark, f"{run}/store").read("restaurant_daily")


# --- further order analytics -------------------------------------------------------------------


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer across all restaurants: order count, spend, half-up average,
    first and last order, and the restaurant of the first order."""
    from orderstar.operators.metrics import customer_lifetime as _lifetime

    return _lifetime(Landed(spark, folder).orders)


def customer_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and UTC day: orders, spend and points used."""
    from orderstar.operators.metrics import customer_daily

    return customer_daily(Landed(spark, folder).orders)


def bank_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Bank-holiday dates for every year with loaded orders: whether each is an
    England bank holiday, and whether the fixed weekday rules alone give it
    (they miss Christmas Tuesday substitutes and one-off changes)."""
    from orderstar.operators.calendar import bank_holidays as _rules, england_holidays

    years = Landed(spark, folder).orders.select(F.year("creation_date").alias("year")).distinct()
    simple = _rules(years).select("date", F.lit(True).alias("by_fixed_rules"))
    england = england_holidays(years).select("date", F.lit(True).alias("is_england_holiday"))
    return england.join(simple, "date", "full").select(
        "date",
        F.year("date").alias("year"),
        F.coalesce("is_england_holiday", F.lit(False)).alias("is_england_holiday"),
        F.coalesce("by_fixed_rules", F.lit(False)).alias("by_fixed_rules"),
    )


def star_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star and list every fact key missing from its dimension; an
    empty result means the warehouse is consistent."""
    from orderstar.plans.warehouse import STAR_TABLES, orphan_keys

    d = Landed(spark, folder)
    store = TableStore(spark, run_folder(spark, "star_orphans"))
    load_documents(store, d.table("order_docs"), 1, stages=[star_stage()])
    return orphan_keys({t: store.read(t) for t in STAR_TABLES})

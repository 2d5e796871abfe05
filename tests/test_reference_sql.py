"""Jobs against their reference SQL in DuckDB over the landed tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from orderstar import jobs
from orderstar.reference_sql import PARTIAL_REFERENCE_SQL, REFERENCE_SQL

from tests.conftest import data_dir

TABLES = ("order_docs", "order_pages", "processed_ledger", "sync_tracker", "resync_requests")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    return [c[0] for c in rel.description], rel.fetchall()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, sample):
    folder = f"{data_dir()}/{sample}"
    df = getattr(jobs, name)(spark, folder)
    cols, expected = _duck(folder, REFERENCE_SQL[name])
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(expected)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PARTIAL_REFERENCE_SQL))
def test_job_columns_match_reference_sql(spark, name, sample):
    folder = f"{data_dir()}/{sample}"
    cols, expected = _duck(folder, PARTIAL_REFERENCE_SQL[name])
    got = getattr(jobs, name)(spark, folder).select(*cols).collect()
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_daily_customers_accuracy(spark, sample):
    """Against exact distinct counts: at most 5% off on 95% of rows, never over 15%."""
    folder = f"{data_dir()}/{sample}"
    got = {(r[0], r[1]): r[2] for r in jobs.approx_daily_customers(spark, folder).collect()}
    exact = {(r[0], r[1]): r[2] for r in jobs.Landed(spark, folder).orders.groupBy(
        "restaurant_id", jobs.F.to_date("creation_date")).agg(jobs.F.count_distinct("customer_id")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, sample):
    """Median and p90 lie within 1% of the group size (at least one position)
    of ranks ceil(0.5 n) and ceil(0.9 n)."""
    import math

    folder = f"{data_dir()}/{sample}"
    o = jobs.Landed(spark, folder).orders
    ym = (jobs.F.year("creation_date") * 100 + jobs.F.month("creation_date")).alias("ym")
    groups = {}
    for r in o.select("restaurant_id", ym, jobs.F.col("total").cast("double").alias("t")).collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, v in zip((0.5, 0.9), got[k]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (k, q)

"""Boundary cases of the scalar functions, worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.functions.business import age_group, customer_segment, day_part, calendar_peak, external_id, payment_flags
from orderstar.functions.dates import epoch_date, format_timestamp, hour_key, mixed_date, ts
from orderstar.functions.money import mean_cents, ratio_2dp


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_epoch_dates(spark):
    df = spark.createDataFrame(
        [("/Date(1704067200123)/",), ("/Date(-86400000)/",), ("/Date(1704067200000+0100)/",), ("NULL",), ("",),
         ("null",), (None,), ("/Date(99999999999999999999)/",)], "s string")
    got = [r.x for r in df.select(epoch_date(F.col("s")).alias("x")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert got[1] == dt.datetime(1969, 12, 31)
    assert got[2:] == [None] * 6


def test_mixed_dates(spark):
    df = spark.createDataFrame(
        [("/Date(1704067200000)/",), ("/Date(1704067200000+0100)/",), ("2024-01-01T10:00:00Z",),
         ("2024-01-01T10:00:00+01:00",), ("2024-01-01T10:00:00",), ("2024-01-02",), ("",), ("null",),
         ("NULL",), ("garbage",)], "s string")
    got = [r.x for r in df.select(mixed_date(F.col("s")).alias("x")).collect()]
    assert got == [dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 9),
                   dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2), None, None, None, None]


def test_format_drops_fractions(spark):
    assert one(spark, format_timestamp(ts("2024-03-04 05:06:07.999"))) == "2024-03-04 05:06:07"


def test_external_id(spark):
    # JSON values as they appear in promotion documents: strings and numbers differ.
    df = spark.createDataFrame([('"12"',), ("12",), ('"AB1"',), ('"-5"',), ('""',), ("null",), ("-5",), ("7.9",)], "j string")
    got = [r.x for r in df.select(external_id(F.parse_json("j")).alias("x")).collect()]
    assert got == [12, 12, 0, 0, 0, 0, -5, 7]


def test_segments(spark):
    rows = [(24, "50.00"), (24, "49.99"), (12, "1.00"), (11, "99.00"), (3, "1.00"), (2, "99.00")]
    df = spark.createDataFrame([(n, Decimal(a)) for n, a in rows], "n int, a decimal(18,2)")
    got = [r.x for r in df.select(customer_segment(F.col("n"), F.col("a")).alias("x")).collect()]
    assert got == ["VIP", "Regular", "Regular", "Occasional", "Occasional", "New"]


def test_age_bands(spark):
    as_of = ts("2025-01-03 00:00:00")
    assert one(spark, age_group(as_of - F.expr("INTERVAL 6569 DAYS"), as_of)) == "Under 18"
    assert one(spark, age_group(as_of - F.expr("INTERVAL 6570 DAYS"), as_of)) == "18-24"
    assert one(spark, age_group(F.lit(None).cast("timestamp"), as_of)) == "Unknown"


def test_hour_bands(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    got = {r.h: (r.p, r.k) for r in df.select("h", day_part(F.col("h")).alias("p"), calendar_peak(F.col("h")).alias("k")).collect()}
    assert got[11] == ("off_hours", True) and got[16] == ("off_hours", True)
    assert got[17] == ("dinner", False) and got[20] == ("dinner", False) and got[22] == ("dinner", False)
    assert got[23][0] == "off_hours" and got[6][0] == "breakfast" and got[12][0] == "lunch"


def test_payment_flags(spark):
    f3 = payment_flags(F.lit(3), F.lit(0))
    f4 = payment_flags(F.lit(4), F.lit(0.3))
    fn = payment_flags(F.lit(None).cast("int"), F.lit(None).cast("double"))
    assert one(spark, f3["is_card"]) and not one(spark, f4["is_card"])
    assert one(spark, f4["requires_extra_charge"]) and not one(spark, f3["requires_extra_charge"])
    assert one(spark, payment_flags(F.lit(2), F.lit(0))["is_cash"]) and one(spark, payment_flags(F.lit(2), F.lit(0))["is_digital"])
    assert not any(one(spark, c) for c in fn.values())


def test_money_half_up(spark):
    assert one(spark, mean_cents(F.lit(Decimal("39.37")), F.lit(2))) == Decimal("19.69")
    assert one(spark, mean_cents(F.lit(Decimal("10.00")), F.lit(3))) == Decimal("3.33")
    assert one(spark, mean_cents(F.lit(Decimal("10.00")), F.lit(0))) is None


def test_hour_key(spark):
    assert one(spark, hour_key(ts("2024-01-02 13:59:59"))) == 2024010213


def test_mixed_dates_need_a_whole_date(spark):
    from orderstar.functions.dates import mixed_date

    texts = {
        "T10:30": None, " 2024-01-01T10:00:00": None, "2024-1-1T1:2:3": None, "2024-01-01T10:00:00 Europe/Paris": None,
        "/Date(5)/\n": None, "2024-01-01\n": None, "2024-01-01T10:00:00\n": None,
        "2024-01-01T10:00:00Z": "2024-01-01 10:00:00", "2024-01-01T10:00:00.5+01:00": "2024-01-01 09:00:00.5", "2024-01-01": "2024-01-01 00:00:00",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", mixed_date(F.col("t")).cast("string").alias("d"))
    assert {r.t: r.d for r in df.collect()} == texts


def test_local_folders_are_refused_on_a_cluster():
    import pytest

    from orderstar.session import check_shared

    check_shared("/tmp/warehouse", "local[8]")
    check_shared("hdfs://name/warehouse", "yarn")
    with pytest.raises(ValueError):
        check_shared("file:/tmp/warehouse", "spark://host:7077")


def test_ratio_rounds_the_exact_double(spark):
    """As Python's round does, which rounds the double's exact value, halves to even."""
    pairs = [(n, d) for n in range(0, 1500, 7) for d in range(1, 200)] + [(671, 40), (1, 8), (3, 8), (1234567, 8)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", ratio_2dp(F.col("n"), F.col("d"))).collect()
    assert all(got == round(n / d, 2) for n, d, got in rows)

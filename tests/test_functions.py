"""Value cases of the text readers, including odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelkit.functions import (
    amount_value,
    canonical_id,
    count_value,
    day_value,
    guarded_ratio,
    month_text,
    normalize_label,
    week_start,
)
from funnelkit.operators.outliers import flag_above_mean, zero_above_limit


def apply(spark, fn, values, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [row.out for row in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_unreadably_large_counts_exceed_every_threshold(spark):
    values = ["9" * 33, "1e40", "-" + "9" * 33, "100", "101", "junk", None]
    assert apply(spark, zero_above_limit, values) == [0, 0, 0, 100, 0, 0, 0]
    flags = apply(spark, lambda c: flag_above_mean(c, F.lit(80.0)), values)
    assert flags == [1, 1, 0, 0, 0, 0, 0]
    assert apply(spark, lambda c: flag_above_mean(c, F.lit(None).cast("double")), values) == [0] * 7


def test_labels(spark):
    values = ["search -shopping", "Always - On", "demand gen", "Demand Gen", "a   b", None, " Paid  Social "]
    assert apply(spark, normalize_label, values) == [
        "search-shopping",
        "always-on",
        "demandgen",
        "demand gen",
        "a  b",
        None,
        "paid social",
    ]


def test_counts(spark):
    values = ["42", "007", "12abc", "3.9", "1e3", "1,234", None, "", " ", "f", "-5", "+7", " 7", ".5", "9" * 20]
    assert apply(spark, count_value, values) == [
        42, 7, 12, 3, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 9223372036854775807,
    ]


def test_canonical_ids(spark):
    cases = {
        "123.000": "123",
        "120.0": "120",
        "12.50": "12.5",
        "007": "007",
        None: None,
        "1.2E+10": "12000000000",
        "123456789012345678.0": "123456789012345678",
        "abc.def": "abc.def",
        "sale+promo": "sale+promo",
        "4100013.000": "4100013",
        "4.100013E+6": "4100013",
        "4.100013e+06": "4100013",
        "1e3": "1e3",
        "tbd": "tbd",
        " 123.0": " 123.0",
        ".5": "0.5",
        "5.": "5",
        "-1.50": "-1.5",
        "1.5e-3": "0.0015",
        "1.00000000001": "1.00000000001",
        "1" * 29 + ".0": "1" * 29 + ".0",
        "1" * 28 + ".0": "1" * 28,
    }
    assert apply(spark, canonical_id, list(cases)) == list(cases.values())


def test_amounts(spark):
    values = ["12.50", "12,50", "-3.5", "1e3", " 7", "f", "", None, "n/a", "5e3", "12.5000005"]
    expected = ["12.5", "12", "-3.5", "1000", "7", "0", "0", None, "0", "5000", "12.500001"]
    got = apply(spark, amount_value, values)
    assert got == [None if e is None else Decimal(e).quantize(Decimal("0.000001")) for e in expected]


def test_amount_too_large_fails(spark):
    with pytest.raises(Exception):
        apply(spark, amount_value, ["123456789012345678"])


def test_days(spark):
    cases = {
        "2024-01-31 10:30:00": dt.date(2024, 1, 31),
        "2024-01-31T23:30:00-02:00": dt.date(2024, 2, 1),
        "2024-01-31T00:30:00+01:00": dt.date(2024, 1, 30),
        "2024-01-31 00:00:00.000": dt.date(2024, 1, 31),
        "2024-01-31T10:30Z": dt.date(2024, 1, 31),
        "31/01/2024": None,
        "2024-1-5": None,
        "": None,
        "2024": None,
        "2024-02-30": None,
        "unknown": None,
        "2024-01-31T25:00:00": None,
        None: None,
    }
    assert apply(spark, day_value, list(cases)) == list(cases.values())


def test_days_ignore_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert apply(spark, day_value, ["2024-01-31T23:30:00-02:00", "2024-01-31 23:59"]) == [
            dt.date(2024, 2, 1),
            dt.date(2024, 1, 31),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_months_and_weeks(spark):
    days = ["2024-01-01", "2024-01-07", "2024-01-08", "2024-02-29", None]
    assert apply(spark, lambda c: month_text(c.cast("date")), days) == [
        "2024-01", "2024-01", "2024-01", "2024-02", None,
    ]
    assert apply(spark, lambda c: week_start(c.cast("date")), days) == [
        dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 2, 26), None,
    ]


def test_guarded_ratio(spark):
    df = spark.createDataFrame(
        [(1, 4), (5, 0), (5, -2), (5, None), (None, 4), (7, 2)], "n long, d long"
    )
    got = [r.r for r in df.select(guarded_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.25, 0.0, 0.0, 0.0, None, 3.5]


def test_trailing_newlines_and_absurd_exponents_are_not_repaired(spark):
    odd = ["123.0\n", "1.5e+2147483647", "1.5e+99999999999999999999", "0.0e+2147483647"]
    assert apply(spark, canonical_id, odd) == [*odd[:3], "0"]
    assert apply(spark, day_value, ["2024-01-31\n", "2024-01-31T10:00\n"]) == [None, None]

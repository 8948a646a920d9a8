"""A small pipeline worked out by hand, and the row rules on their own."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.impute import fill_from_group_max
from funnelkit.operators.outliers import add_mean_flags, apply_limit_rule, apply_mean_rule
from funnelkit.operators.quality import lead_violations, web_order_violations
from funnelkit.plans import marts, staging
from funnelkit.schemas import CHANNEL_COLUMNS, LEADS_COLUMNS, WEB_COLUMNS

# Rows made up for the test, small enough to work the results out by hand.
CHANNELS = [
    ("101", "Spring  Sale", "Always - On", "Paid Search", "search -shopping", "Brand"),
    ("101.000", "spring sale", "always-on", "paid search", "search-shopping", ""),
    ("102", "Video", "Seasonal", "Paid Social", "demand gen", "A"),
    ("102", "Video", "Seasonal", "Paid Social", "demand gen", "B"),
]

LEADS = [
    ("2024-01-05", "EUR", "IE", "101", "100", "10", "5", "1", "2", "2", "1", "1", "20.50"),
    ("2024-01-06", "EUR", "IE", "101", "100", "10", "101", "2", "0", "0", "0", "0", "9.50"),
    ("2024-01-05", "GBP", "GB", "103", "1000", "10", "4", "0", "2", "1", "1", "0", "12.50"),
]

WEB = [
    ("2024-01-05", "IE", "101", "10.50", "10", "2", "1", "1", "1"),
    (None, " ", "101", "5.50", "10", "2", "2", "3", "1"),
    ("2024-01-05", "ES", "102", "8.50", "100", "2", "150", "200", "1"),
    (None, None, "999", "1.50", None, "2", "1", "0", "1"),
]

LOADED = dt.datetime(2024, 2, 1, 12, 0, 0)


def _frame(spark, rows, columns, load_time=True):
    schema = ", ".join(f"{c} string" for c in columns)
    if load_time:
        rows = [(*r, LOADED) for r in rows]
        schema += ", loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def golden(spark):
    channels = staging.stage_channels(_frame(spark, CHANNELS, CHANNEL_COLUMNS, load_time=False))
    leads = staging.stage_leads_funnel(_frame(spark, LEADS, LEADS_COLUMNS))
    web = staging.stage_web_orders(_frame(spark, WEB, WEB_COLUMNS), leads)
    dimension = marts.channel_dimension(channels)
    return {
        "channels": channels,
        "leads": leads,
        "web": web,
        "dimension": dimension,
        "daily": marts.daily_performance(web, leads, dimension),
        "monthly": marts.monthly_performance(web, leads),
    }


def test_channels_and_dimension(golden):
    assert golden["channels"].count() == 3
    keys = sorted(
        (r.channel_key, r.campaign_id, r.channel_5) for r in golden["dimension"].collect()
    )
    assert keys == [(1, "101", "brand"), (2, "102", "a"), (3, "102", "b")]


def test_staging_keeps_rows_and_fills_keys(golden):
    web = golden["web"].collect()
    assert len(web) == 4
    assert all(r.date is not None and r.country_code is not None for r in web)
    imputed = [r for r in web if r.campaign_id == "999"][0]
    assert (imputed.date, imputed.country_code) == (dt.date(1970, 1, 1), "unknown")
    borrowed = [r for r in web if r.campaign_id == "101" and r.total_spend_eur == Decimal("5.5")][0]
    assert (borrowed.date, borrowed.country_code) == (dt.date(2024, 1, 6), "IE")


def test_data_tests(golden):
    web = web_order_violations(golden["web"]).collect()
    assert [(r.campaign_id, r.error_message) for r in web] == [
        ("999", "Error: Orders cannot exceed Sessions")
    ]
    leads = lead_violations(golden["leads"]).collect()
    assert [(r.date, r.error_message) for r in leads] == [
        (dt.date(2024, 1, 6), "Error: Fake Leads cannot exceed Total Leads")
    ]


def test_daily_fact(golden):
    rows = golden["daily"].select(
        "date", "country_code", "campaign_id", "channel_key", "ctr", "cpc", "cpl",
        "nb_of_sessions", "nb_of_orders", "total_valid_leads", "total_orders", "total_spend",
    ).collect()
    got = sorted(
        (str(r.date), r.country_code, r.campaign_id, r.channel_key, round(r.ctr, 6), round(r.cpc, 6),
         round(r.cpl, 6), r.nb_of_sessions, r.nb_of_orders, r.total_valid_leads, r.total_orders,
         float(r.total_spend))
        for r in rows
    )
    expected = sorted([
        ("2024-01-05", "IE", "101", 1, 0.1, 3.1, 7.75, 10, 1, 4, 2, 31.0),
        ("2024-01-06", "IE", "101", 1, 0.1, 1.5, 0.0, 10, 0, -2, 0, 15.0),
        ("2024-01-05", "ES", "102", 2, 0.0, 0.0, 0.0, 40, 0, 0, 0, 8.5),
        ("2024-01-05", "ES", "102", 3, 0.0, 0.0, 0.0, 40, 0, 0, 0, 8.5),
        ("2024-01-05", "GB", "103", None, 0.025, 1.25, 3.125, 0, 0, 4, 0, 12.5),
        ("1970-01-01", "unknown", "999", None, 0.0, 0.0, 0.0, 0, 0, 0, 0, 1.5),
    ], key=repr)
    assert sorted(got, key=repr) == expected


def test_monthly_fact(golden):
    rows = {
        (r.month, r.country_code, r.campaign_id): r for r in golden["monthly"].collect()
    }
    assert len(rows) == 4
    ie = rows[("2024-01", "IE", "101")]
    assert float(ie.total_spend_eur) == 46.0 and ie.total_orders == 3 and ie.total_item_sold == 4
    assert ie.cost_per_click == pytest.approx(0.8)
    assert ie.cost_per_lead == pytest.approx(6.0)
    assert ie.blended_cost_per_lead == pytest.approx(9.2)
    assert ie.cost_per_order == pytest.approx(10.0)
    assert ie.blended_cost_per_order == pytest.approx(46 / 3)
    assert ie.order_conversion_rate == pytest.approx(3.0)
    es = rows[("2024-01", "ES", "102")]
    assert es.total_item_sold == 150 and es.cost_per_click == 0.0
    gb = rows[("2024-01", "GB", "103")]
    assert gb.cost_per_click is None and gb.blended_cost_per_lead is None
    assert gb.order_conversion_rate is None and gb.cost_per_lead == pytest.approx(3.125)
    unknown = rows[("1970-01", "unknown", "999")]
    assert unknown.cost_per_order is None and unknown.blended_cost_per_order is None
    assert unknown.total_orders == 1 and unknown.total_item_sold == 0


def test_mean_rule_and_flags(spark):
    def run(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
        replaced = apply_mean_rule(df, ["c"]).orderBy("i").collect()
        flagged = add_mean_flags(df, ["c"]).orderBy("i").collect()
        return [r.c for r in replaced], [r.is_outlier_c for r in flagged]

    assert run(["10", "10", "100", None]) == ([10, 10, 40, 0], [0, 0, 1, 0])
    assert run(["10", "30"]) == ([10, 30], [0, 0])
    assert run(["0", "5"]) == ([0, 3], [0, 1])
    assert run(["10", "10", "100", "f"]) == ([10, 10, 30, 0], [0, 0, 1, 0])
    assert run([None, None]) == ([0, 0], [0, 0])


def test_limit_rule(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["100", "101", "100.5", "f", None, "12x"])], "i int, c string")
    assert [r.c for r in apply_limit_rule(df, ["c"]).orderBy("i").collect()] == [100, 0, 0, 0, 0, 12]


def test_valid_orders(spark):
    rows = [("1", "1"), ("2", "3"), ("2", "1"), ("0", "5"), (None, "1"), ("150", "200")]
    web = spark.createDataFrame(
        [("2024-01-01", "IE", "1", "1", "1", "1", o, i, "0", LOADED) for o, i in rows],
        ", ".join(f"{c} string" for c in WEB_COLUMNS) + ", loaded_at timestamp",
    ).withColumn("i", F.monotonically_increasing_id())
    leads = spark.createDataFrame([], ", ".join(f"{c} string" for c in LEADS_COLUMNS) + ", loaded_at timestamp")
    staged = staging.stage_web_orders(web.drop("i"), staging.stage_leads_funnel(leads))
    assert sorted(r.nb_of_valid_order for r in staged.collect()) == sorted([1, 2, 0, 0, 0, 150])


def test_fill_channel_5(spark):
    rows = [("c", "x", "brand"), ("c", "x", "generic"), ("c", "x", ""), ("c", "x", None),
            ("d", "x", ""), ("d", "x", None), ("e", "x", None), (None, None, "")]
    df = spark.createDataFrame(rows, "campaign_id string, channel_3 string, channel_5 string")
    filled = fill_from_group_max(df, "channel_5", ["campaign_id", "channel_3"]).collect()
    got = sorted((r.campaign_id or "", "~" if r.channel_5 is None else r.channel_5) for r in filled)
    assert got == sorted([("c", "brand"), ("c", "generic"), ("c", "generic"), ("c", "generic"),
                          ("d", ""), ("d", ""), ("e", "~"), ("", "")])

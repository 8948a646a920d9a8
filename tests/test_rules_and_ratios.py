"""Outlier rules passed as data, ratios, order rules and reports over time,
with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelkit import jobs
from funnelkit.operators import outliers
from funnelkit.operators.metrics import monthly_ratio
from funnelkit.operators.outliers import LimitRule, MeanRule
from funnelkit.operators.quality import web_order_violations
from funnelkit.plans import history, staging
from funnelkit.schemas import LEADS_COLUMNS, LEADS_COUNT_COLUMNS, WEB_COLUMNS
from funnelkit.sources.storage import Warehouse


def test_rules_per_group_and_whole_table(spark):
    rows = [("GB", "10", "7"), ("GB", "50", "50x"), ("GB", "0", "-3"), (None, "3", "51"), (None, "5", None), ("IE", None, "9" * 60)]
    df = spark.createDataFrame(rows, "country string, clicks string, sqls string")
    rules = [MeanRule("clicks", 1.5, scope=("country",)), LimitRule("sqls", 50)]
    # Means of clicks: GB 20, NULL 4, IE none.
    found = {tuple(r) for r in outliers.apply_rules(df, ["clicks", "sqls"], rules).collect()}
    assert found == {
        ("GB", 10, 7, 0), ("GB", 20, 50, 1), ("GB", 0, 0, 0), (None, 3, 0, 1), (None, 5, 0, 0), ("IE", 0, 0, 1),
    }


@pytest.mark.parametrize(
    "rules",
    [[LimitRule("visits", 1)], [LimitRule("sqls", 1), LimitRule("sqls", 2)], [MeanRule("sqls", 2.0, scope=("region",))]],
)
def test_rules_that_fit_no_column_fail(spark, rules):
    df = spark.createDataFrame([("GB", "1")], "country string, sqls string")
    with pytest.raises(ValueError, match="outlier rule"):
        outliers.apply_rules(df, ["sqls"], rules)


def test_staging_rules_as_data_give_the_staged_counts(spark, small):
    rules = [MeanRule(c, 1.5) for c in staging.LEADS_MEAN_RULE] + [LimitRule(c, 100) for c in staging.LEADS_LIMIT_RULE]
    cleaned = jobs.configured_outlier_rules(spark, small, rules).select(*LEADS_COUNT_COLUMNS)
    staged = jobs.staged_leads(spark, small).select(*LEADS_COUNT_COLUMNS)
    assert cleaned.exceptAll(staged).isEmpty() and staged.exceptAll(cleaned).isEmpty()


def test_monthly_rates(spark):
    counts = {
        "total_impressions": 1000, "total_clicks": 200, "total_leads": 50, "total_sqls": 20, "total_meetings": 10,
        "total_signed": 4, "total_sessions": 400, "total_signups": 80, "total_orders": 16,
    }
    rates = {
        "click_through_rate": 0.2,
        "session_to_signup_rate": 0.2,
        "signup_to_order_rate": 0.2,
        "lead_conversion_rate": 0.25,
        "sql_conversion_rate": 0.4,
        "meeting_conversion_rate": 0.5,
        "signed_conversion_rate": 0.4,
        "order_conversion_rate": 4.0,
    }
    month = spark.createDataFrame([tuple(counts.values())], list(counts))
    assert month.select(*[monthly_ratio(name) for name in rates]).first().asDict() == rates


def test_valid_order_whose_items_were_zeroed(spark):
    """One order of 200 items is valid, but the items exceed the limit."""
    loaded = dt.datetime(2024, 2, 1)
    rows = [("2024-01-05", "IE", "1", "1.00", "10", "2", "1", items, "1", loaded) for items in ("200", "2")]
    web = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in WEB_COLUMNS) + ", loaded_at timestamp")
    no_leads = staging.stage_leads_funnel(
        spark.createDataFrame([], ", ".join(f"{c} string" for c in LEADS_COLUMNS) + ", loaded_at timestamp")
    )
    found = web_order_violations(staging.stage_web_orders(web, no_leads)).collect()
    assert [(r.nb_of_poslite_items_ordered, r.error_message) for r in found] == [
        (0, "Error: Valid Orders must have at least 1 Order and 1 Item Ordered")
    ]


def test_sales_cycle_counts_calendar_days(spark):
    day = dt.date(2024, 3, 1)
    rows = [("a", 0, 10, 1), ("a", 13, 10, 4), ("a", 14, 0, 2), ("a", 15, 5, 8), (None, 29, 1, 1), ("a", None, 99, 99)]
    daily = spark.createDataFrame(
        [(c, None if d is None else day + dt.timedelta(d), leads, deals) for c, d, leads, deals in rows],
        "campaign_id string, date date, valid_leads long, total_pos_lite_deals long",
    )
    found = history.sales_cycle_conversion(daily, F.lit(day + dt.timedelta(29)))
    assert {((r.date - day).days, *tuple(r)[2:]) for r in found.collect()} == {
        (0, 10, 6, 0.6), (13, 20, 10, 0.5), (14, 10, 8, 0.8), (15, 15, 0, 0.0), (29, 1, None, None),
    }


def test_changes_of_replaced_dates(spark):
    """The second delivery thins out one date, brings one and leaves one."""
    layout = "date date, total_spend_eur decimal(20,6), total_pos_lite_deals long"
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]

    def staged(*rows):
        return spark.createDataFrame([(d, None if s is None else Decimal(s), n) for d, s, n in rows], layout)

    warehouse = Warehouse.fresh(spark, "test-changes")
    warehouse.write(staged((days[0], "5", 1), (days[0], "7", 2), (days[1], "1", 1), (None, None, 3)), "stg_leads_funnel", "date")
    later = staged((days[0], "4", 0), (days[2], "2", 1), (None, None, 3))
    changes = history.replace_dates_with_report(warehouse, later, "stg_leads_funnel")
    assert {(r.date, r.rows_before, r.rows_change, r.spend_change, r.sales_change) for r in changes.collect()} == {
        (days[0], 2, -1, Decimal(-8), -3), (days[2], 0, 1, Decimal(2), 1), (None, 1, 0, Decimal(0), 0),
    }
    again = history.replace_dates_with_report(warehouse, later, "stg_leads_funnel").collect()
    assert {(r.rows_change, r.spend_change, r.sales_change) for r in again} == {(0, 0, 0)}
    assert warehouse.row_count("stg_leads_funnel") == 4


def test_staging_compiles(spark, small):
    """No stage falls back to interpreted code because its code is too large."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert jobs.staged_leads(spark, small).where("valid_leads > 1000000").count() == 0
        jobs.staged_web(spark, small).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")

"""Data tests on the staged funnels.

A data test keeps the rows that break any of its rules and labels each
with the first rule it breaks; an empty result means the test passes.
The tests only report: they never remove rows from staged tables or facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS_EXCEED_SESSIONS = "Error: Orders cannot exceed Sessions"
VALID_ORDER_WITHOUT_ITEMS = "Error: Valid Orders must have at least 1 Order and 1 Item Ordered"
CLICKS_EXCEED_IMPRESSIONS = "Error: Total Clicks cannot exceed Total Impressions"
FAKE_LEADS_EXCEED_LEADS = "Error: Fake Leads cannot exceed Total Leads"

WEB_ORDERS_TEST = "web_orders_constraints"
LEADS_FUNNEL_TEST = "leads_funnel_constraints"


def first_broken_rule(rules: Sequence[tuple[Column, str]]) -> Column:
    """The message of the first rule a row breaks, else NULL."""
    label = None
    for condition, message in rules:
        label = (F.when if label is None else label.when)(condition, F.lit(message))
    return label


def find_violations(
    df: DataFrame, rules: Sequence[tuple[Column, str]], columns: Sequence[str]
) -> DataFrame:
    """Rows breaking any rule, with ``columns`` and an ``error_message``."""
    return df.select(*columns, first_broken_rule(rules).alias("error_message")).where(
        F.col("error_message").isNotNull()
    )


def web_order_rules() -> list[tuple[Column, str]]:
    orders, sessions = F.col("nb_of_orders"), F.col("nb_of_sessions")
    items, valid = F.col("nb_of_poslite_items_ordered"), F.col("nb_of_valid_order")
    return [
        (orders > sessions, ORDERS_EXCEED_SESSIONS),
        ((valid == 1) & ((orders < 1) | (items < 1)), VALID_ORDER_WITHOUT_ITEMS),
    ]


def lead_rules(
    clicks: str = "total_clicks",
    impressions: str = "total_impressions",
    fake_leads: str = "total_fake_leads",
    leads: str = "total_leads",
) -> list[tuple[Column, str]]:
    return [
        (F.col(clicks) > F.col(impressions), CLICKS_EXCEED_IMPRESSIONS),
        (F.col(fake_leads) > F.col(leads), FAKE_LEADS_EXCEED_LEADS),
    ]


WEB_VIOLATION_COLUMNS = (
    "campaign_id",
    "date",
    "country_code",
    "nb_of_sessions",
    "nb_of_orders",
    "nb_of_poslite_items_ordered",
    "nb_of_valid_order",
)

LEAD_VIOLATION_COLUMNS = (
    "campaign_id",
    "date",
    "country_code",
    "total_impressions",
    "total_clicks",
    "total_leads",
    "total_fake_leads",
    "total_sqls",
    "total_meeting_done",
    "total_signed_leads",
    "total_pos_lite_deals",
)


def web_order_violations(staged_web: DataFrame) -> DataFrame:
    """Staged web rows whose orders exceed sessions, or that count as one
    valid order without an order or an item."""
    return find_violations(staged_web, web_order_rules(), WEB_VIOLATION_COLUMNS)


def lead_violations(staged_leads: DataFrame) -> DataFrame:
    """Staged leads rows whose clicks exceed impressions or whose fake
    leads exceed leads."""
    return find_violations(staged_leads, lead_rules(), LEAD_VIOLATION_COLUMNS)


def data_test_results(staged_web: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """Failures per data test, with 'pass' or 'fail', as a build's
    validation step. Both counts come from one scan of each staged table."""
    spark = staged_web.sparkSession
    web = web_order_violations(staged_web).select(F.lit(WEB_ORDERS_TEST).alias("test_name"))
    leads = lead_violations(staged_leads).select(F.lit(LEADS_FUNNEL_TEST).alias("test_name"))
    names = spark.createDataFrame([(WEB_ORDERS_TEST,), (LEADS_FUNNEL_TEST,)], "test_name string")
    counts = web.unionByName(leads).groupBy("test_name").agg(F.count("*").alias("failures"))
    return (
        names.join(counts, "test_name", "left")
        .select(
            "test_name",
            F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        )
        .withColumn(
            "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
        )
    )

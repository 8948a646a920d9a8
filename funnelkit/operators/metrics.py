"""KPI measures of the daily and monthly facts.

Every ratio is a guarded division in double (0 when the denominator is
not positive). Ratios read the aligned totals *before* missing funnels are
zero-filled, so a ratio that mixes the two funnels is NULL when its
denominator is positive but the other funnel is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numbers import guarded_ratio, null_as_zero
from funnelkit.operators.rollups import SPEND_TYPE


def _spend(col: Column) -> Column:
    return null_as_zero(col).cast(SPEND_TYPE)


def _count(col: Column) -> Column:
    return null_as_zero(col).cast("long")


def both_spends(web_spend: Column, leads_spend: Column) -> Column:
    """Spend of both funnels, a missing or NULL side counting as 0."""
    return (null_as_zero(web_spend) + null_as_zero(leads_spend)).cast(SPEND_TYPE)


def ctr() -> Column:
    """Click-through rate: leads-funnel clicks per impression."""
    return guarded_ratio(F.col("total_clicks"), F.col("total_impressions"))


def cpc() -> Column:
    """Cost per click: both funnels' spend per leads-funnel click."""
    return guarded_ratio(both_spends(F.col("web_spend"), F.col("leads_spend")), F.col("total_clicks"))


def cpl() -> Column:
    """Cost per valid lead: both funnels' spend per valid lead."""
    return guarded_ratio(both_spends(F.col("web_spend"), F.col("leads_spend")), F.col("valid_leads"))


# Monthly ratios as (name, numerator, denominator) over the aligned monthly
# columns; a numerator given as a pair is the plain (NULL-propagating) sum.
MONTHLY_RATIOS = (
    ("click_through_rate", "total_clicks", "total_impressions"),
    ("cost_per_click", "web_spend", "total_clicks"),
    ("cost_per_lead", "leads_spend", "total_leads"),
    ("blended_cost_per_lead", ("web_spend", "leads_spend"), "total_leads"),
    ("cost_per_order", "leads_spend", "total_orders"),
    ("blended_cost_per_order", ("web_spend", "leads_spend"), "total_orders"),
    ("session_to_signup_rate", "total_signups", "total_sessions"),
    ("signup_to_order_rate", "total_orders", "total_signups"),
    ("lead_conversion_rate", "total_leads", "total_clicks"),
    ("sql_conversion_rate", "total_sqls", "total_leads"),
    ("meeting_conversion_rate", "total_meetings", "total_sqls"),
    ("signed_conversion_rate", "total_signed", "total_meetings"),
    ("order_conversion_rate", "total_orders", "total_signed"),
)


def monthly_ratio(name: str) -> Column:
    """One monthly ratio over the aligned (not zero-filled) columns."""
    for ratio_name, numerator, denominator in MONTHLY_RATIOS:
        if ratio_name == name:
            if isinstance(numerator, tuple):
                num = sum((F.col(c) for c in numerator[1:]), F.col(numerator[0]))
            else:
                num = F.col(numerator)
            return guarded_ratio(num, F.col(denominator)).alias(name)
    raise KeyError(name)


def daily_fact(attached: DataFrame) -> DataFrame:
    """Daily fact rows from aligned daily totals with channels attached."""
    spend = both_spends(F.col("web_spend"), F.col("leads_spend"))
    return attached.select(
        "date",
        "country_code",
        "campaign_id",
        F.col("channel_key").cast("long").alias("channel_key"),
        "channel_3",
        "channel_4",
        _count(F.col("total_impressions")).alias("total_impressions"),
        _count(F.col("total_clicks")).alias("total_clicks"),
        ctr().alias("ctr"),
        cpc().alias("cpc"),
        cpl().alias("cpl"),
        _count(F.col("nb_of_sessions")).alias("nb_of_sessions"),
        _count(F.col("nb_of_signups")).alias("nb_of_signups"),
        _count(F.col("nb_of_orders")).alias("nb_of_orders"),
        _count(F.col("nb_of_poslite_items_ordered")).alias("nb_of_poslite_items_ordered"),
        _spend(F.col("web_spend")).alias("web_spend"),
        _count(F.col("valid_leads")).alias("total_valid_leads"),
        _count(F.col("total_sqls")).alias("total_sqls"),
        _count(F.col("total_meeting_done")).alias("total_meeting_done"),
        _count(F.col("total_signed_leads")).alias("total_signed_leads"),
        _count(F.col("total_pos_lite_deals")).alias("total_pos_lite_deals"),
        _spend(F.col("leads_spend")).alias("leads_spend"),
        (_count(F.col("nb_of_orders")) + _count(F.col("total_pos_lite_deals")))
        .cast("long")
        .alias("total_orders"),
        spend.alias("total_spend"),
    )


def monthly_fact(aligned: DataFrame) -> DataFrame:
    """Monthly fact rows from aligned monthly totals, in one projection so
    that the ratios read the aligned columns, not their zero-filled copies."""
    return aligned.select(
        "month",
        "country_code",
        "campaign_id",
        both_spends(F.col("web_spend"), F.col("leads_spend")).alias("total_spend_eur"),
        _spend(F.col("web_spend")).alias("web_spend_eur"),
        _spend(F.col("leads_spend")).alias("leads_spend_eur"),
        _count(F.col("total_sessions")).alias("total_sessions"),
        _count(F.col("total_signups")).alias("total_signups"),
        _count(F.col("total_impressions")).alias("total_impressions"),
        _count(F.col("total_clicks")).alias("total_clicks"),
        _count(F.col("total_orders")).alias("total_orders"),
        _count(F.col("total_valid_orders")).alias("total_valid_orders"),
        _count(F.col("total_leads")).alias("total_leads"),
        _count(F.col("total_valid_leads")).alias("total_valid_leads"),
        _count(F.col("total_sqls")).alias("total_sqls"),
        _count(F.col("total_meetings")).alias("total_meetings"),
        _count(F.col("total_signed")).alias("total_signed"),
        _count(F.col("total_deals")).alias("total_deals"),
        (_count(F.col("total_valid_orders")) + _count(F.col("total_deals")))
        .cast("long")
        .alias("total_item_sold"),
        *[monthly_ratio(name) for name, _, _ in MONTHLY_RATIOS],
    )

"""Funnel totals by period, country and campaign, and their alignment.

Each funnel is aggregated on its own before the two meet: partial
aggregation on every executor shrinks a hot campaign to one row per task
and group before the shuffle, and the full outer join then reuses the
aggregates' hash partitioning on the same keys, so aligning the funnels
adds no exchange of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.dates import month_text

SPEND_TYPE = "decimal(38,6)"

DAILY_KEYS = ("date", "country_code", "campaign_id")
MONTHLY_KEYS = ("month", "country_code", "campaign_id")


def conditional_sum(value: str, condition: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; other rows add 0."""
    return F.sum(F.when(condition, F.col(value)).otherwise(F.lit(0))).cast("long")


def _long_sum(value: str) -> Column:
    return F.sum(value).cast("long")


def _spend_sum(value: str) -> Column:
    return F.sum(value).cast(SPEND_TYPE)


def web_daily_totals(staged_web: DataFrame) -> DataFrame:
    """Web totals per day, country and campaign.

    Orders and items ordered count only on rows with exactly one valid
    order, so a row with two or more valid orders adds none of them.
    Spend is NULL when every spend of the group is NULL.
    """
    single_valid_order = F.col("nb_of_valid_order") == 1
    return staged_web.groupBy(*DAILY_KEYS).agg(
        _long_sum("nb_of_sessions").alias("nb_of_sessions"),
        _long_sum("nb_of_signups").alias("nb_of_signups"),
        conditional_sum("nb_of_orders", single_valid_order).alias("nb_of_orders"),
        conditional_sum("nb_of_poslite_items_ordered", single_valid_order).alias(
            "nb_of_poslite_items_ordered"
        ),
        _spend_sum("total_spend_eur").alias("web_spend"),
    )


def leads_daily_totals(staged_leads: DataFrame) -> DataFrame:
    """Leads totals per day, country and campaign: eight counts, valid
    leads and spend. NULL keys form their own groups."""
    return staged_leads.groupBy(*DAILY_KEYS).agg(
        _long_sum("total_impressions").alias("total_impressions"),
        _long_sum("total_clicks").alias("total_clicks"),
        _spend_sum("total_spend_eur").alias("leads_spend"),
        _long_sum("total_leads").alias("total_leads"),
        _long_sum("total_fake_leads").alias("total_fake_leads"),
        _long_sum("valid_leads").alias("valid_leads"),
        _long_sum("total_sqls").alias("total_sqls"),
        _long_sum("total_meeting_done").alias("total_meeting_done"),
        _long_sum("total_signed_leads").alias("total_signed_leads"),
        _long_sum("total_pos_lite_deals").alias("total_pos_lite_deals"),
    )


def web_monthly_totals(staged_web: DataFrame) -> DataFrame:
    """Web totals per month, country and campaign, with unconditional
    order sums and the sum of valid orders."""
    return (
        staged_web.withColumn("month", month_text(F.col("date")))
        .groupBy(*MONTHLY_KEYS)
        .agg(
            _spend_sum("total_spend_eur").alias("web_spend"),
            _long_sum("nb_of_sessions").alias("total_sessions"),
            _long_sum("nb_of_signups").alias("total_signups"),
            _long_sum("nb_of_orders").alias("total_orders"),
            _long_sum("nb_of_valid_order").alias("total_valid_orders"),
            _long_sum("nb_of_poslite_items_ordered").alias("total_items_ordered"),
            _long_sum("nb_poslite_items_dispatched").alias("total_items_dispatched"),
        )
    )


def leads_monthly_totals(staged_leads: DataFrame) -> DataFrame:
    """Leads totals per month, country and campaign."""
    return (
        staged_leads.withColumn("month", month_text(F.col("date")))
        .groupBy(*MONTHLY_KEYS)
        .agg(
            _spend_sum("total_spend_eur").alias("leads_spend"),
            _long_sum("total_impressions").alias("total_impressions"),
            _long_sum("total_clicks").alias("total_clicks"),
            _long_sum("total_leads").alias("total_leads"),
            _long_sum("valid_leads").alias("total_valid_leads"),
            _long_sum("total_sqls").alias("total_sqls"),
            _long_sum("total_meeting_done").alias("total_meetings"),
            _long_sum("total_signed_leads").alias("total_signed"),
            _long_sum("total_pos_lite_deals").alias("total_deals"),
        )
    )


def align_funnels(web: DataFrame, leads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put web and leads totals side by side on equal, non-NULL keys.

    Groups found in one funnel only are kept with the other funnel's
    measures NULL; keys come from whichever side exists, so a key with a
    NULL part can appear once per funnel. Nothing is zero-filled here.
    """
    joined = web.join(leads, on=list(keys), how="full")
    measures = [c for c in web.columns if c not in keys] + [
        c for c in leads.columns if c not in keys
    ]
    return joined.select(*keys, *measures)


def align_funnels_daily(staged_web: DataFrame, staged_leads: DataFrame) -> DataFrame:
    return align_funnels(
        web_daily_totals(staged_web), leads_daily_totals(staged_leads), DAILY_KEYS
    )


def align_funnels_monthly(staged_web: DataFrame, staged_leads: DataFrame) -> DataFrame:
    return align_funnels(
        web_monthly_totals(staged_web), leads_monthly_totals(staged_leads), MONTHLY_KEYS
    )


def attach_channels(aligned: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach channel key and labels by campaign.

    A row is repeated once per dimension row of its campaign, and kept
    once with NULL channel columns when its campaign has none or is NULL.
    Measures of a campaign with several channel tuples are therefore
    repeated; sum them per channel, not across channels.
    """
    return aligned.join(
        dimension.select("campaign_id", "channel_key", "channel_3", "channel_4", "channel_5"),
        on="campaign_id",
        how="left",
    )

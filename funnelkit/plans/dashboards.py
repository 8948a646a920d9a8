"""Monthly views by channel group in which every campaign counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.numbers import guarded_ratio
from funnelkit.operators.rollups import SPEND_TYPE

#: Neighbouring stages of each funnel, by name and monthly total.
FUNNEL_STAGES = {
    "leads": (
        ("impressions", "total_impressions"),
        ("clicks", "total_clicks"),
        ("leads", "total_leads"),
        ("sqls", "total_sqls"),
        ("meetings", "total_meetings"),
        ("signed", "total_signed"),
        ("deals", "total_deals"),
    ),
    "web": (("sessions", "total_sessions"), ("signups", "total_signups"), ("orders", "total_orders")),
}


def with_channel_group(monthly: DataFrame, staged_channels: DataFrame) -> DataFrame:
    """Add each campaign's ``channel_3``: the smallest that is not empty.

    A campaign can be mapped to several channel tuples. With one of them its
    measures are not repeated, so totals over channels stay right.
    """
    groups = (
        staged_channels.where(F.col("campaign_id").isNotNull() & (F.col("channel_3") != ""))
        .groupBy("campaign_id")
        .agg(F.min("channel_3").alias("channel_3"))
    )
    return monthly.join(groups, "campaign_id", "left")


def monthly_dashboard_cube(monthly: DataFrame, staged_channels: DataFrame) -> DataFrame:
    """Totals for every combination of month, country and channel group and
    for all their subtotals, down to one grand total.

    A column that a subtotal combines is NULL and its ``all_`` flag is 1, which
    tells it from a value that is NULL. ``campaigns`` counts distinct
    campaigns and so does not add up over rows.
    """
    flags = {"month": "all_months", "country_code": "all_countries", "channel_3": "all_channels"}
    sums = {"total_spend_eur": SPEND_TYPE, "total_valid_leads": "long", "total_item_sold": "long"}
    cube = with_channel_group(monthly, staged_channels).cube(*flags).agg(
        *[F.grouping(column).cast("int").alias(flag) for column, flag in flags.items()],
        *[F.sum(column).cast(kind).alias(column) for column, kind in sums.items()],
        F.count_distinct("campaign_id").alias("campaigns"),
    )
    cost = guarded_ratio(F.col("total_spend_eur"), F.col("total_item_sold")).alias("cost_per_sale")
    return cube.select(*flags, *flags.values(), *sums, "campaigns", cost)


def campaign_channel_spend_share(monthly: DataFrame, staged_channels: DataFrame) -> DataFrame:
    """Each campaign's share of its channel group's spend in a month, and the
    group's share of all spend. Shares of a total that is not positive are 0."""
    spend = (
        with_channel_group(monthly, staged_channels)
        .groupBy("month", "campaign_id", "channel_3")
        .agg(F.sum("total_spend_eur").cast(SPEND_TYPE).alias("spend"))
    )
    # Totals are summed from partial sums and joined back, not windowed, as a
    # month holds all campaigns.
    groups = spend.groupBy("month", "channel_3").agg(F.sum("spend").cast(SPEND_TYPE).alias("channel_spend"))
    months = Window.partitionBy("month")
    groups = groups.select(
        F.col("month").alias("_month"),
        F.col("channel_3").alias("_channel"),
        "channel_spend",
        F.sum("channel_spend").over(months).alias("month_spend"),
    )
    same = F.col("month").eqNullSafe(F.col("_month")) & F.col("channel_3").eqNullSafe(F.col("_channel"))
    return spend.join(groups, same).select(
        "month",
        "campaign_id",
        "channel_3",
        "spend",
        "channel_spend",
        guarded_ratio(F.col("spend"), F.col("channel_spend")).alias("campaign_share"),
        guarded_ratio(F.col("channel_spend"), F.col("month_spend")).alias("channel_share"),
    )


def funnel_stage_dropoff_monthly(country_funnel: DataFrame) -> DataFrame:
    """What each month and country loses between neighbouring funnel stages;
    negative where the later stage is larger."""
    steps = [
        F.struct(
            F.lit(funnel).alias("funnel"),
            F.lit(before).alias("from_stage"),
            F.lit(after).alias("to_stage"),
            F.col(before_total).alias("from_count"),
            F.col(after_total).alias("to_count"),
        )
        for funnel, stages in FUNNEL_STAGES.items()
        for (before, before_total), (after, after_total) in zip(stages, stages[1:])
    ]
    lost = F.col("from_count") - F.col("to_count")
    return country_funnel.select("month", "country_code", F.inline(F.array(*steps))).select(
        "*", lost.alias("lost"), guarded_ratio(lost, F.col("from_count")).alias("loss_rate")
    )

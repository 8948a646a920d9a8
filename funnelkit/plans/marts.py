"""Marts: the channel dimension and the daily and monthly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.keys import number_rows
from funnelkit.operators.metrics import daily_fact, monthly_fact
from funnelkit.operators.rollups import align_funnels_daily, align_funnels_monthly, attach_channels
from funnelkit.schemas import CHANNEL_DIMENSION

DIMENSION_COLUMNS = ("campaign_id", "channel_3", "channel_4", "channel_5")


def channel_dimension(staged_channels: DataFrame) -> DataFrame:
    """Distinct campaign and channel tuples with a surrogate ``channel_key``.

    Keys run 1..N without gaps in the order of campaign_id, channel_3,
    channel_4, channel_5 (code-point order, NULL first), so the same input
    always gives the same keys. A campaign can hold several keys.
    """
    tuples = staged_channels.select(*DIMENSION_COLUMNS).distinct()
    order = [F.col(c).asc_nulls_first() for c in DIMENSION_COLUMNS]
    return number_rows(tuples, order, "channel_key").select(*CHANNEL_DIMENSION.names)


def daily_performance(
    staged_web: DataFrame, staged_leads: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Daily fact by date, country and campaign, with channels attached.

    The two funnels are aggregated and aligned, then each row is repeated
    once per channel tuple of its campaign (kept once, with NULL channel
    columns, when it has none). Beware: a campaign with several channel
    tuples has its measures repeated, so daily spend summed over channels
    exceeds the funnels' spend. The monthly fact is computed from staging
    and is not a roll-up of this table.
    """
    aligned = align_funnels_daily(staged_web, staged_leads)
    return daily_fact(attach_channels(aligned, dimension))


def monthly_performance(staged_web: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """Monthly fact by month, country and campaign, without channels,
    with spend, funnel totals and thirteen cost and conversion ratios."""
    return monthly_fact(align_funnels_monthly(staged_web, staged_leads))

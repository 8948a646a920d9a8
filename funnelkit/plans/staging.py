"""Staging: clean the raw extracts row by row.

Each function takes conformed raw rows (all business columns as text)
and returns typed, cleaned rows. The funnel stagers keep one output row per
input row, repeats included, and carry each raw count alongside its
cleaned value as ``source_<name>`` for audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.dates import day_value
from funnelkit.functions.ids import canonical_id
from funnelkit.functions.numbers import amount_value, count_value
from funnelkit.functions.text import normalize_label
from funnelkit.operators.impute import (
    campaign_defaults,
    fill_from_group_max,
    impute_date_country,
)
from funnelkit.operators.outliers import (
    column_means,
    flag_above_mean,
    replace_above_mean,
    zero_above_limit,
)
from funnelkit.schemas import (
    CHANNEL_COLUMNS,
    LEADS_COUNT_COLUMNS,
    STAGED_LEADS,
    STAGED_WEB,
    WEB_COUNT_COLUMNS,
)
from funnelkit.settings import DEFAULT_RULES, CleaningRules

LABEL_COLUMNS = CHANNEL_COLUMNS[1:]

# Which rule cleans each funnel count.
LEADS_MEAN_RULE = ("total_impressions", "total_clicks")
LEADS_LIMIT_RULE = ("total_leads", "total_fake_leads", "total_sqls", "total_meeting_done")
LEADS_PLAIN = ("total_signed_leads", "total_pos_lite_deals")
WEB_MEAN_RULE = ("nb_of_sessions", "nb_of_signups")
WEB_LIMIT_RULE = ("nb_of_orders", "nb_of_poslite_items_ordered")
WEB_PLAIN = ("nb_poslite_items_dispatched",)


def normalize_channel_rows(raw_channels: DataFrame) -> DataFrame:
    """Channel rows with every label normalized; ids left raw."""
    return raw_channels.select(
        "campaign_id", *[normalize_label(F.col(c)).alias(c) for c in LABEL_COLUMNS]
    )


def clean_channel_rows(raw_channels: DataFrame) -> DataFrame:
    """Canonical ids, normalized labels, and ``channel_5`` blanks filled
    within (campaign, channel_3, channel_4); one row per input row."""
    cleaned = raw_channels.select(
        canonical_id(F.col("campaign_id")).alias("campaign_id"),
        *[normalize_label(F.col(c)).alias(c) for c in LABEL_COLUMNS],
    )
    return fill_from_group_max(cleaned, "channel_5", ("campaign_id", "channel_3", "channel_4"))


def stage_channels(raw_channels: DataFrame) -> DataFrame:
    """Cleaned campaign-to-channel rows, each distinct row once.

    A campaign can keep several rows when its channel tuples truly differ.
    """
    return clean_channel_rows(raw_channels).select(*CHANNEL_COLUMNS).distinct()


def stage_leads_funnel(raw_leads: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean the leads extract row by row.

    Dates become UTC days (NULL when unreadable, no default); currency and
    country pass through; ids become canonical. Impressions and clicks
    follow the mean rule over this extract, leads, fake leads, SQLs and
    meetings the limit rule, and signed leads and deals are plain counts.
    Spend is read as an amount without currency conversion, and valid
    leads are leads minus fake leads (possibly negative).
    """
    means = column_means(raw_leads, LEADS_MEAN_RULE)
    counts = {}
    for name in LEADS_MEAN_RULE:
        counts[name] = replace_above_mean(F.col(name), means[name], rules.mean_factor)
    for name in LEADS_LIMIT_RULE:
        counts[name] = zero_above_limit(F.col(name), rules.count_limit)
    for name in LEADS_PLAIN:
        counts[name] = count_value(F.col(name))
    staged = raw_leads.select(
        day_value(F.col("date")).alias("date"),
        F.col("currency"),
        F.col("country_code"),
        canonical_id(F.col("campaign_id")).alias("campaign_id"),
        *[F.col(c).alias(f"source_{c}") for c in LEADS_COUNT_COLUMNS],
        *[counts[c].alias(c) for c in LEADS_COUNT_COLUMNS],
        amount_value(F.col("total_spend")).alias("total_spend_eur"),
    )
    return staged.withColumn(
        "valid_leads", (F.col("total_leads") - F.col("total_fake_leads")).cast("long")
    ).select(*STAGED_LEADS.names)


def clean_web_rows(raw_web: DataFrame) -> DataFrame:
    """Web rows with a parsed day (NULL when unreadable), canonical id and
    raw country; the raw counts stay as they are."""
    return raw_web.select(
        day_value(F.col("date")).alias("date"),
        F.col("country_code"),
        canonical_id(F.col("campaign_id")).alias("campaign_id"),
        *[c for c in ("total_spend_eur", *WEB_COUNT_COLUMNS)],
    )


def valid_orders() -> Column:
    """A raw web row's order count when it has at least one order and at
    least as many items ordered, else 0. No outlier rule applies."""
    orders = count_value(F.col("nb_of_orders"))
    items = count_value(F.col("nb_of_poslite_items_ordered"))
    return F.when((orders >= 1) & (items >= orders), orders).otherwise(F.lit(0)).cast("long")


def valid_leads(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """A raw leads row's leads and fake leads under the limit rule, and
    their difference, which may be negative."""
    total, fake = (
        zero_above_limit(F.col(c), rules.count_limit) for c in ("total_leads", "total_fake_leads")
    )
    return {"total_leads": total, "total_fake_leads": fake, "valid_leads": (total - fake).cast("long")}


def stage_web_orders(
    raw_web: DataFrame, staged_leads: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean, impute and flag the web extract row by row.

    A missing or unreadable day and a blank country are taken from the
    campaign's staged leads (latest day, greatest country), else from the
    defaults, so neither is ever NULL. Sessions and signups follow the mean
    rule, orders and items ordered the limit rule; all five counts get a
    mean-rule outlier flag.
    """
    means = column_means(raw_web, WEB_COUNT_COLUMNS)
    defaults = campaign_defaults(staged_leads, rules)
    imputed = impute_date_country(clean_web_rows(raw_web), defaults, rules)

    counts = {}
    for name in WEB_MEAN_RULE:
        counts[name] = replace_above_mean(F.col(name), means[name], rules.mean_factor)
    for name in WEB_LIMIT_RULE:
        counts[name] = zero_above_limit(F.col(name), rules.count_limit)
    for name in WEB_PLAIN:
        counts[name] = count_value(F.col(name))

    return imputed.select(
        "date",
        "country_code",
        "campaign_id",
        amount_value(F.col("total_spend_eur")).alias("total_spend_eur"),
        *[F.col(c).alias(f"source_{c}") for c in WEB_COUNT_COLUMNS],
        *[counts[c].alias(c) for c in WEB_COUNT_COLUMNS],
        *[
            flag_above_mean(F.col(c), means[c], rules.mean_factor).alias(f"is_outlier_{c}")
            for c in WEB_COUNT_COLUMNS
        ],
        valid_orders().alias("nb_of_valid_order"),
    ).select(*STAGED_WEB.names)

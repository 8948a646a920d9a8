"""Column layouts of the raw extracts and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw campaign-to-channel mapping, every column free text.
CHANNEL_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "campaign_period_budget_category",
    "channel_3",
    "channel_4",
    "channel_5",
)

# Pre-aggregated counts of the sales-leads funnel, in funnel order.
LEADS_COUNT_COLUMNS = (
    "total_impressions",
    "total_clicks",
    "total_leads",
    "total_fake_leads",
    "total_sqls",
    "total_meeting_done",
    "total_signed_leads",
    "total_pos_lite_deals",
)

LEADS_COLUMNS = (
    "date",
    "currency",
    "country_code",
    "campaign_id",
    *LEADS_COUNT_COLUMNS,
    "total_spend",
)

# Pre-aggregated counts of the web funnel, in funnel order.
WEB_COUNT_COLUMNS = (
    "nb_of_sessions",
    "nb_of_signups",
    "nb_of_orders",
    "nb_of_poslite_items_ordered",
    "nb_poslite_items_dispatched",
)

WEB_COLUMNS = (
    "date",
    "country_code",
    "campaign_id",
    "total_spend_eur",
    *WEB_COUNT_COLUMNS,
)

LOAD_TIME_COLUMN = "loaded_at"


_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "date": DateType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "decimal(20,6)": DecimalType(20, 6),
    "decimal(38,6)": DecimalType(38, 6),
}


def _struct(layout: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."``."""
    fields = []
    for item in layout.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


STAGED_CHANNELS = _struct(
    "campaign_id string, campaign_name string, campaign_period_budget_category string, "
    "channel_3 string, channel_4 string, channel_5 string"
)

STAGED_LEADS = _struct(
    "date date, currency string, country_code string, campaign_id string, "
    + ", ".join(f"source_{c} string" for c in LEADS_COUNT_COLUMNS)
    + ", "
    + ", ".join(f"{c} bigint" for c in LEADS_COUNT_COLUMNS)
    + ", total_spend_eur decimal(20,6), valid_leads bigint"
)

STAGED_WEB = _struct(
    "date date, country_code string, campaign_id string, total_spend_eur decimal(20,6), "
    + ", ".join(f"source_{c} string" for c in WEB_COUNT_COLUMNS)
    + ", "
    + ", ".join(f"{c} bigint" for c in WEB_COUNT_COLUMNS)
    + ", "
    + ", ".join(f"is_outlier_{c} int" for c in WEB_COUNT_COLUMNS)
    + ", nb_of_valid_order bigint"
)

CHANNEL_DIMENSION = _struct(
    "channel_key bigint, campaign_id string, channel_3 string, channel_4 string, channel_5 string"
)

DAILY_FACT = _struct(
    "date date, country_code string, campaign_id string, channel_key bigint, "
    "channel_3 string, channel_4 string, total_impressions bigint, total_clicks bigint, "
    "ctr double, cpc double, cpl double, nb_of_sessions bigint, nb_of_signups bigint, "
    "nb_of_orders bigint, nb_of_poslite_items_ordered bigint, web_spend decimal(38,6), "
    "total_valid_leads bigint, total_sqls bigint, total_meeting_done bigint, "
    "total_signed_leads bigint, total_pos_lite_deals bigint, leads_spend decimal(38,6), "
    "total_orders bigint, total_spend decimal(38,6)"
)

MONTHLY_FACT = _struct(
    "month string, country_code string, campaign_id string, total_spend_eur decimal(38,6), "
    "web_spend_eur decimal(38,6), leads_spend_eur decimal(38,6), total_sessions bigint, "
    "total_signups bigint, total_impressions bigint, total_clicks bigint, total_orders bigint, "
    "total_valid_orders bigint, total_leads bigint, total_valid_leads bigint, total_sqls bigint, "
    "total_meetings bigint, total_signed bigint, total_deals bigint, total_item_sold bigint, "
    "click_through_rate double, cost_per_click double, cost_per_lead double, "
    "blended_cost_per_lead double, cost_per_order double, blended_cost_per_order double, "
    "session_to_signup_rate double, signup_to_order_rate double, lead_conversion_rate double, "
    "sql_conversion_rate double, meeting_conversion_rate double, "
    "signed_conversion_rate double, order_conversion_rate double"
)

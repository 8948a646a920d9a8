"""Reports over the staged tables and facts.

Each report is one DataFrame function built from aggregations, joins and
windows keyed by campaign, country, day or month, so it runs distributed
whatever the size of its inputs. Windows are always partitioned by a
business key and never gather a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from funnelkit.functions.dates import day_value, month_text, week_start
from funnelkit.functions.ids import canonical_id
from funnelkit.functions.numbers import NUMBER_PATTERN, guarded_ratio, measure_value
from funnelkit.operators.outliers import above, column_means
from funnelkit.operators.quality import (
    LEADS_FUNNEL_TEST,
    WEB_ORDERS_TEST,
    lead_violations,
    web_order_violations,
)
from funnelkit.operators.rollups import SPEND_TYPE
from funnelkit.schemas import LEADS_COUNT_COLUMNS, WEB_COUNT_COLUMNS
from funnelkit.settings import DEFAULT_RULES, CleaningRules

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Currency each market is billed in.
MARKET_CURRENCY = {"IE": "EUR", "ES": "EUR", "GB": "GBP", "CH": "CHF"}


def _spend_sum(col: str | Column) -> Column:
    return F.sum(col).cast(SPEND_TYPE)


def _spend_sum_zero(col: str | Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SPEND_TYPE)


def _long_sum(col: str) -> Column:
    return F.sum(col).cast("long")


# -- channel and country views of the facts ----------------------------------------


def channel_performance_daily(daily: DataFrame) -> DataFrame:
    """Daily spend, clicks, valid leads and orders per channel group and
    sub-channel. Rows without a channel form their own (NULL) group. The
    daily fact repeats a campaign's measures once per channel tuple, and
    the sums count them exactly as the fact holds them."""
    return (
        daily.groupBy("date", "channel_3", "channel_4")
        .agg(
            _spend_sum("total_spend").alias("total_spend"),
            _long_sum("total_impressions").alias("total_impressions"),
            _long_sum("total_clicks").alias("total_clicks"),
            _long_sum("total_valid_leads").alias("total_valid_leads"),
            _long_sum("total_orders").alias("total_orders"),
        )
        .withColumn("ctr", guarded_ratio(F.col("total_clicks"), F.col("total_impressions")))
    )


COUNTRY_FUNNEL_SUMS = (
    "total_sessions",
    "total_signups",
    "total_orders",
    "total_impressions",
    "total_clicks",
    "total_leads",
    "total_valid_leads",
    "total_sqls",
    "total_meetings",
    "total_signed",
    "total_deals",
)


def country_funnel_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly funnel per country over all campaigns, with conversion rates
    recomputed from the summed counts (never NULL)."""
    sums = monthly.groupBy("month", "country_code").agg(
        _spend_sum("total_spend_eur").alias("total_spend_eur"),
        *[_long_sum(c).alias(c) for c in COUNTRY_FUNNEL_SUMS],
    )
    return sums.select(
        "*",
        guarded_ratio(F.col("total_signups"), F.col("total_sessions")).alias("session_to_signup_rate"),
        guarded_ratio(F.col("total_leads"), F.col("total_clicks")).alias("lead_conversion_rate"),
        guarded_ratio(F.col("total_sqls"), F.col("total_leads")).alias("sql_conversion_rate"),
        guarded_ratio(F.col("total_signed"), F.col("total_meetings")).alias("signed_conversion_rate"),
        guarded_ratio(F.col("total_spend_eur"), F.col("total_leads")).alias("blended_cost_per_lead"),
    )


def top_campaigns_by_spend(monthly: DataFrame, top: int = 10) -> DataFrame:
    """For each month, the ``top`` campaigns by spend over both funnels and
    all countries; ties go to the smaller campaign id. Spark keeps only the
    best ``top`` rows of each month per task before the shuffle."""
    spend = (
        monthly.where(F.col("month").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("month", "campaign_id")
        .agg(_spend_sum("total_spend_eur").alias("total_spend_eur"))
    )
    order = Window.partitionBy("month").orderBy(
        F.col("total_spend_eur").desc(), F.col("campaign_id").asc()
    )
    return (
        spend.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int").alias("rank"), "campaign_id", "total_spend_eur")
    )


def campaign_lifetime_summary(monthly: DataFrame) -> DataFrame:
    """Per campaign: first and last month, active months, lifetime spend and
    sales (valid orders plus deals), and spend per sale."""
    return (
        monthly.where(F.col("campaign_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count_distinct("month").cast("long").alias("active_months"),
            _spend_sum("total_spend_eur").alias("total_spend"),
            _long_sum("total_item_sold").alias("total_item_sold"),
        )
        .withColumn(
            "cost_per_sale",
            F.when(
                F.col("total_item_sold") > 0,
                F.col("total_spend").cast("double") / F.col("total_item_sold").cast("double"),
            ),
        )
    )


def daily_monthly_spend_reconciliation(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Month, country and campaign keys where the daily fact's spend does not
    add up to the monthly fact's; the gap comes from campaigns with several
    channel tuples, whose daily rows the fact repeats."""
    keys = ("month", "country_code", "campaign_id")
    complete = F.col("country_code").isNotNull() & F.col("campaign_id").isNotNull()
    from_daily = (
        daily.where(complete & F.col("date").isNotNull())
        .withColumn("month", month_text(F.col("date")))
        .groupBy(*keys)
        .agg(_spend_sum("total_spend").alias("daily_spend"))
    )
    from_monthly = (
        monthly.where(complete & F.col("month").isNotNull())
        .groupBy(*keys)
        .agg(_spend_sum("total_spend_eur").alias("monthly_spend"))
    )
    both = from_daily.join(from_monthly, list(keys), "full").select(
        *keys,
        F.coalesce("daily_spend", F.lit(0)).cast(SPEND_TYPE).alias("daily_spend"),
        F.coalesce("monthly_spend", F.lit(0)).cast(SPEND_TYPE).alias("monthly_spend"),
    )
    return both.withColumn(
        "difference", (F.col("daily_spend") - F.col("monthly_spend")).cast(SPEND_TYPE)
    ).where(F.col("difference") != 0)


# -- spend over time ------------------------------------------------------------------


def month_to_date_spend(aligned_daily: DataFrame) -> DataFrame:
    """Running month-to-date spend per campaign over both funnels and all
    countries. The window is partitioned by campaign and month, so it holds
    at most one row per day."""
    day_spend = (
        aligned_daily.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "date")
        .agg(
            F.sum(
                F.coalesce("web_spend", F.lit(0)) + F.coalesce("leads_spend", F.lit(0))
            ).cast(SPEND_TYPE).alias("day_spend")
        )
    )
    to_date = (
        Window.partitionBy("campaign_id", month_text(F.col("date")))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return day_spend.withColumn("mtd_spend", F.sum("day_spend").over(to_date).cast(SPEND_TYPE))


def weekly_spend_change(staged_web: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """Weekly spend per country over both funnels, with the relative change
    against the week that starts seven days earlier (NULL when that week has
    no rows or no positive spend)."""
    rows = staged_web.select("date", "country_code", "total_spend_eur").unionByName(
        staged_leads.select("date", "country_code", "total_spend_eur")
    )
    weekly = (
        rows.where(F.col("date").isNotNull() & F.col("country_code").isNotNull())
        .groupBy("country_code", week_start(F.col("date")).alias("week_start"))
        .agg(_spend_sum_zero(F.coalesce("total_spend_eur", F.lit(0))).alias("spend"))
    )
    previous = weekly.select(
        "country_code",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("spend").alias("prev_spend"),
    )
    return weekly.join(previous, ["country_code", "week_start"], "left").withColumn(
        "change",
        F.when(
            F.col("prev_spend") > 0,
            (F.col("spend") - F.col("prev_spend")).cast("double") / F.col("prev_spend").cast("double"),
        ),
    )


def campaign_day_gaps(staged_leads: DataFrame) -> DataFrame:
    """Days inside each campaign's first-to-last leads day on which the
    campaign has no staged leads row in any country."""
    dated = staged_leads.where(
        F.col("campaign_id").isNotNull() & F.col("date").isNotNull()
    ).select("campaign_id", "date")
    present = dated.distinct()
    spans = dated.groupBy("campaign_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select(
        "campaign_id", F.explode(F.sequence("first", "last")).alias("missing_date")
    )
    return days.join(
        present.withColumnRenamed("date", "missing_date"), ["campaign_id", "missing_date"], "left_anti"
    )


# -- campaigns -------------------------------------------------------------------------


def orphan_campaigns(
    staged_web: DataFrame, staged_leads: DataFrame, staged_channels: DataFrame
) -> DataFrame:
    """Campaigns found in either staged funnel but absent from the cleaned
    channel mapping, with their row counts and spend."""

    def per_campaign(df: DataFrame, rows: str, spend: str) -> DataFrame:
        return (
            df.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id")
            .agg(F.count("*").alias(rows), F.sum("total_spend_eur").alias(spend))
        )

    funnels = per_campaign(staged_web, "web_rows", "web_spend").join(
        per_campaign(staged_leads, "leads_rows", "leads_spend"), "campaign_id", "full"
    )
    mapped = staged_channels.where(F.col("campaign_id").isNotNull()).select("campaign_id").distinct()
    return funnels.join(mapped, "campaign_id", "left_anti").select(
        "campaign_id",
        F.coalesce("web_rows", F.lit(0)).cast("long").alias("web_rows"),
        F.coalesce("leads_rows", F.lit(0)).cast("long").alias("leads_rows"),
        (F.coalesce("web_spend", F.lit(0)) + F.coalesce("leads_spend", F.lit(0)))
        .cast(SPEND_TYPE)
        .alias("total_spend"),
    )


def multi_channel_campaigns(dimension: DataFrame) -> DataFrame:
    """Campaigns with two or more channel tuples, whose daily measures the
    daily fact repeats."""
    return (
        dimension.groupBy("campaign_id")
        .agg(
            F.count("*").cast("long").alias("channel_rows"),
            F.count_distinct("channel_4").cast("long").alias("distinct_channel_4"),
        )
        .where(F.col("channel_rows") >= 2)
    )


def campaign_id_variants(raw_ids: DataFrame) -> DataFrame:
    """Canonical ids with more than one raw spelling, from a one-column
    DataFrame of raw ``campaign_id`` values (one row per raw row). Raw
    spellings are counted first, so a hot campaign is reduced to one row per
    spelling before its canonical id is computed."""
    spellings = (
        raw_ids.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count("*").alias("rows"))
    )
    return (
        spellings.groupBy(canonical_id(F.col("campaign_id")).alias("campaign_id"))
        .agg(F.count("*").cast("long").alias("variants"), _long_sum("rows").alias("raw_rows"))
        .where(F.col("variants") > 1)
    )


# -- data quality ----------------------------------------------------------------------


def violation_summary_daily(staged_web: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """Violations per data test, day and message."""
    web = web_order_violations(staged_web).select(
        F.lit(WEB_ORDERS_TEST).alias("test_name"), "date", "error_message"
    )
    leads = lead_violations(staged_leads).select(
        F.lit(LEADS_FUNNEL_TEST).alias("test_name"), "date", "error_message"
    )
    return (
        web.unionByName(leads)
        .groupBy("test_name", "date", "error_message")
        .agg(F.count("*").cast("long").alias("violations"))
    )


def currency_mismatch_summary(staged_leads: DataFrame) -> DataFrame:
    """Leads rows whose currency does not fit their market, per market and
    currency as stored. Spend is summed without conversion, so these rows
    distort spend totals."""
    country = F.upper(F.trim(F.col("country_code")))
    currency = F.upper(F.trim(F.col("currency")))
    expected = F.create_map(*[F.lit(v) for pair in MARKET_CURRENCY.items() for v in pair])[country]
    mismatched = country.isin(*MARKET_CURRENCY) & (currency.isNull() | (currency != expected))
    return (
        staged_leads.where(mismatched)
        .groupBy(country.alias("country"), F.col("currency"))
        .agg(
            F.count("*").cast("long").alias("rows"),
            _spend_sum_zero(F.coalesce("total_spend_eur", F.lit(0))).alias("spend"),
        )
    )


def late_arrival_report(raw: Mapping[str, DataFrame], late_after_days: int = 3) -> DataFrame:
    """Per extract and day, the rows loaded more than ``late_after_days``
    after the start (00:00 UTC) of the day they describe, and the greatest
    lag in whole hours. ``raw`` maps a table name to its raw rows."""
    parts = [
        df.select(F.lit(name).alias("table_name"), day_value(F.col("date")).alias("day"), "loaded_at")
        for name, df in raw.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    lag = F.unix_micros("loaded_at") - F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY)
    return (
        rows.where(F.col("day").isNotNull())
        .withColumn("lag", lag)
        .groupBy("table_name", "day")
        .agg(
            F.count("*").cast("long").alias("rows"),
            F.count(F.when(F.col("lag") > late_after_days * MICROS_PER_DAY, 1)).cast("long").alias(
                "late_rows"
            ),
            F.floor(F.max("lag") / F.lit(MICROS_PER_HOUR)).cast("long").alias("max_lag_hours"),
        )
    )


# Which outlier rule each raw count of each extract is cleaned by.
OUTLIER_RULES = {
    "web_orders": (
        ("nb_of_sessions", "mean"),
        ("nb_of_signups", "mean"),
        ("nb_of_orders", "limit"),
        ("nb_of_poslite_items_ordered", "limit"),
    ),
    "leads_funnel": (
        ("total_impressions", "mean"),
        ("total_clicks", "mean"),
        ("total_leads", "limit"),
        ("total_fake_leads", "limit"),
        ("total_sqls", "limit"),
        ("total_meeting_done", "limit"),
    ),
}


def outlier_share_by_column(
    raw: Mapping[str, DataFrame], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """For each count column with an outlier rule: its threshold, and how
    many rows the rule changed. One aggregation pass per extract."""
    results = []
    for table, columns in OUTLIER_RULES.items():
        df = raw[table]
        means = column_means(df, [c for c, rule in columns if rule == "mean"])
        thresholds = {
            c: (means[c] * F.lit(rules.mean_factor) if rule == "mean" else F.lit(float(rules.count_limit)))
            for c, rule in columns
        }
        counts = df.agg(
            F.count("*").alias("rows"),
            *[
                F.count(F.when(above(F.col(c), thresholds[c]), 1)).alias(c)
                for c, _ in columns
            ],
        )
        lines = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                thresholds[column].cast("double").alias("threshold"),
                F.col("rows").cast("long").alias("rows"),
                F.col(column).cast("long").alias("outlier_rows"),
                guarded_ratio(F.col(column), F.col("rows")).alias("share"),
            )
            for column, rule in columns
        ]
        results.append(counts.select(F.inline(F.array(*lines))))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


AUDITED_COLUMNS = {
    "web_orders": (WEB_COUNT_COLUMNS, "total_spend_eur"),
    "leads_funnel": (LEADS_COUNT_COLUMNS, "total_spend"),
}


def cleaning_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw dirt per count and spend column: NULLs, blanks, and values the
    cleaning rules could only partly read (a count that is not only digits,
    a spend that is not one complete number). One pass per extract."""
    results = []
    for table, (counts, spend) in AUDITED_COLUMNS.items():
        df = raw[table]
        expected = {c: r"^[0-9]+\z" for c in counts}
        expected[spend] = "^" + NUMBER_PATTERN + r"\z"
        columns = [*counts, spend]

        def kinds(c: str) -> list[Column]:
            value = F.col(c)
            blank = value.rlike(r"^ *\z")
            return [
                F.count(F.when(value.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(blank, 1)).alias(f"{c}__blank"),
                F.count(F.when(~blank & ~value.rlike(expected[c]), 1)).alias(f"{c}__unreadable"),
            ]

        stats = df.agg(F.count("*").alias("rows"), *[k for c in columns for k in kinds(c)])
        lines = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col(f"{c}__null").cast("long").alias("null_rows"),
                F.col(f"{c}__blank").cast("long").alias("blank_rows"),
                F.col(f"{c}__unreadable").cast("long").alias("unreadable_rows"),
            )
            for c in columns
        ]
        results.append(stats.select(F.inline(F.array(*lines))))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values (32 bytes), equal for equal rows only.

    Each value is led by its length, so no two different rows give the same
    text; NULL is told from every value.
    """
    values = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType):
            value = F.unix_micros(value)  # local times repeat when clocks go back
        text = value.cast("string")
        values.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*values), 256))


def repeated_raw_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeats in each raw extract (every column equal, NULL equal to
    NULL). Copies are counted with partial aggregation, so even a row
    delivered millions of times is reduced on each executor first. Rows are
    told apart by their digests, so tasks hold 32 bytes of each, not its texts."""
    results = []
    for table, df in raw.items():
        copies = df.groupBy(row_digest(df).alias("row")).agg(F.count("*").alias("copies"))
        results.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
                F.count("*").cast("long").alias("distinct_rows"),
                F.count(F.when(F.col("copies") > 1, 1)).cast("long").alias("repeated_groups"),
            ).select(
                F.lit(table).alias("table_name"),
                "rows",
                "distinct_rows",
                "repeated_groups",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def distinct_values(frames: Sequence[DataFrame], name: str) -> DataFrame:
    """Distinct non-NULL values of one-column DataFrames, as column ``name``."""
    out = frames[0].toDF(name)
    for frame in frames[1:]:
        out = out.unionByName(frame.toDF(name))
    return out.where(F.col(name).isNotNull()).distinct()

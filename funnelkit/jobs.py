"""Runnable jobs over a folder of extracts.

Every job takes a Spark session and the folder that holds the extracts as
``<name>.parquet`` (``channels``, ``leads_funnel``, ``web_orders`` and the
later ``leads_funnel_refresh`` / ``web_orders_refresh``) and returns a
DataFrame. Jobs that store tables write them into a new warehouse folder
under the cluster's shared checkpoint folder and return what they read
back from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.functions.dates import day_value, month_text
from funnelkit.functions.ids import canonical_id
from funnelkit.functions.numbers import amount_value, count_value
from funnelkit.operators import estimates, impute, outliers, quality, rollups, trim
from funnelkit.operators.metrics import cpc, cpl, ctr, monthly_ratio
from funnelkit.plans import dashboards, history, marts, reports, staging
from funnelkit.plans.build import (
    ALL_TABLES,
    FACT_DAILY,
    FACT_MONTHLY,
    RAW_CHANNELS,
    RAW_LEADS,
    RAW_WEB,
    Extracts,
    FunnelBuild,
)
from funnelkit.schemas import (
    CHANNEL_COLUMNS,
    LEADS_COLUMNS,
    LEADS_COUNT_COLUMNS,
    WEB_COLUMNS,
    WEB_COUNT_COLUMNS,
)
from funnelkit.sources.readers import read_source
from funnelkit.sources.storage import Warehouse
from funnelkit.streaming import jobs as streaming_jobs
from funnelkit.streaming import sources as streaming_sources

# -- sources -------------------------------------------------------------------


def _location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def base_extracts(source_dir: str) -> Extracts:
    return Extracts(
        channels=_location(source_dir, "channels"),
        leads_funnel=_location(source_dir, "leads_funnel"),
        web_orders=_location(source_dir, "web_orders"),
    )


def refresh_extracts(source_dir: str) -> Extracts:
    return Extracts(
        channels=_location(source_dir, "channels"),
        leads_funnel=_location(source_dir, "leads_funnel_refresh"),
        web_orders=_location(source_dir, "web_orders_refresh"),
    )


def channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, _location(source_dir, "channels"), CHANNEL_COLUMNS, ())


def leads(spark: SparkSession, source_dir: str, name: str = "leads_funnel") -> DataFrame:
    return read_source(spark, _location(source_dir, name), LEADS_COLUMNS)


def web(spark: SparkSession, source_dir: str, name: str = "web_orders") -> DataFrame:
    return read_source(spark, _location(source_dir, name), WEB_COLUMNS)


def staged_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_leads_funnel(leads(spark, source_dir))


def staged_web(
    spark: SparkSession, source_dir: str, leads_staged: DataFrame | None = None
) -> DataFrame:
    """Staged web orders, imputed from ``leads_staged`` (staged here when
    not given)."""
    if leads_staged is None:
        leads_staged = staged_leads(spark, source_dir)
    return staging.stage_web_orders(web(spark, source_dir), leads_staged)


def staged_funnels(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged web orders and staged leads, the leads staged once for both."""
    leads_staged = staged_leads(spark, source_dir)
    return staged_web(spark, source_dir, leads_staged), leads_staged


def staged_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_channels(channels(spark, source_dir))


def _built(spark: SparkSession, source_dir: str, purpose: str, *tables: str) -> FunnelBuild:
    """A full refresh into a new warehouse: of ``tables`` and what they need,
    or of every table."""
    build = FunnelBuild(Warehouse.fresh(spark, purpose))
    build.run(base_extracts(source_dir), tables=tables or ALL_TABLES)
    return build


# -- base layer and builds -----------------------------------------------------


def snapshot_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store untouched copies of the three raw extracts; report row counts."""
    build = FunnelBuild(Warehouse.fresh(spark, "snapshot"))
    extracts = base_extracts(source_dir)
    run_id = "snapshot"
    for step in build.plan(extracts, incremental=False)[:3]:
        build.execute(step, run_id)
    counts = [(name, build.warehouse.row_count(name)) for name in (RAW_CHANNELS, RAW_LEADS, RAW_WEB)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def full_refresh_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table from the base extracts; report each row count."""
    return _built(spark, source_dir, "full-refresh").row_counts()


def incremental_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh on the base extracts, then an incremental run on the
    later extracts; returns the stored daily fact afterwards."""
    build = _built(spark, source_dir, "incremental")
    build.run(refresh_extracts(source_dir), incremental=True)
    return build.daily()


def refresh_staged_leads_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored staged leads after replacing the dates of the later extract."""
    build = FunnelBuild(Warehouse.fresh(spark, "refresh-leads"))
    build.warehouse.write(staged_leads(spark, source_dir), "stg_leads_funnel", partition_by="date")
    refreshed = staging.stage_leads_funnel(leads(spark, source_dir, "leads_funnel_refresh"))
    build.warehouse.replace_partitions(refreshed, "stg_leads_funnel", "date")
    return build.staged_leads()


def refresh_staged_web_orders_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored staged web orders after replacing the dates of the later
    extract, imputed from the refreshed stored staged leads."""
    build = FunnelBuild(Warehouse.fresh(spark, "refresh-web"))
    wh = build.warehouse
    wh.write(staged_leads(spark, source_dir), "stg_leads_funnel", partition_by="date")
    wh.write(
        staging.stage_web_orders(web(spark, source_dir), build.staged_leads()),
        "stg_web_orders",
        partition_by="date",
    )
    refreshed_leads = staging.stage_leads_funnel(leads(spark, source_dir, "leads_funnel_refresh"))
    wh.replace_partitions(refreshed_leads, "stg_leads_funnel", "date")
    refreshed_web = staging.stage_web_orders(
        web(spark, source_dir, "web_orders_refresh"), build.staged_leads()
    )
    wh.replace_partitions(refreshed_web, "stg_web_orders", "date")
    return build.staged_web()


def refresh_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the later extracts changed, per staged funnel and date written."""
    build = FunnelBuild(Warehouse.fresh(spark, "refresh-changes"))
    wh = build.warehouse
    wh.write(staged_leads(spark, source_dir), "stg_leads_funnel", partition_by="date")
    wh.write(
        staging.stage_web_orders(web(spark, source_dir), build.staged_leads()),
        "stg_web_orders",
        partition_by="date",
    )
    refreshed_leads = staging.stage_leads_funnel(leads(spark, source_dir, "leads_funnel_refresh"))
    leads_changes = history.replace_dates_with_report(wh, refreshed_leads, "stg_leads_funnel")
    # Web rows take missing dates and countries from the refreshed leads.
    refreshed_web = staging.stage_web_orders(
        web(spark, source_dir, "web_orders_refresh"), build.staged_leads()
    )
    return leads_changes.unionByName(history.replace_dates_with_report(wh, refreshed_web, "stg_web_orders"))


def restart_after_stop(spark: SparkSession, source_dir: str, stop_after: int = 5) -> DataFrame:
    """Recovery drill: an incremental run stops after ``stop_after`` steps
    and is resumed under the same run id; returns the stored staged leads,
    which equal those of one uninterrupted run."""
    build = _built(spark, source_dir, "restart")
    extracts = refresh_extracts(source_dir)
    run_id = "incremental-run"
    for step in build.plan(extracts, incremental=True)[:stop_after]:
        build.execute(step, run_id)
    build.run(extracts, incremental=True, run_id=run_id)
    return build.staged_leads()


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of both data tests over the staged funnels."""
    return quality.data_test_results(*staged_funnels(spark, source_dir))


# -- staging and marts, stored and read back -------------------------------------


def stage_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    build = FunnelBuild(Warehouse.fresh(spark, "stage-channels"))
    build.warehouse.write(staged_channels(spark, source_dir), "stg_channels")
    return build.staged_channels()


def stage_leads_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    build = FunnelBuild(Warehouse.fresh(spark, "stage-leads"))
    build.warehouse.write(staged_leads(spark, source_dir), "stg_leads_funnel", partition_by="date")
    return build.staged_leads()


def stage_web_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    build = FunnelBuild(Warehouse.fresh(spark, "stage-web"))
    wh = build.warehouse
    wh.write(staged_leads(spark, source_dir), "stg_leads_funnel", partition_by="date")
    wh.write(
        staging.stage_web_orders(web(spark, source_dir), build.staged_leads()),
        "stg_web_orders",
        partition_by="date",
    )
    return build.staged_web()


def channel_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    build = FunnelBuild(Warehouse.fresh(spark, "dimension"))
    build.warehouse.write(marts.channel_dimension(staged_channels(spark, source_dir)), "dim_channels")
    return build.dimension()


def daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily fact, after a build of what it needs."""
    return _built(spark, source_dir, "daily", FACT_DAILY).daily()


def monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored monthly fact, after a build of what it needs."""
    return _built(spark, source_dir, "monthly", FACT_MONTHLY).monthly()


def web_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.web_order_violations(staged_web(spark, source_dir))


def lead_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.lead_violations(staged_leads(spark, source_dir))


# -- row-level cleaning rules ---------------------------------------------------------


def normalize_channel_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel rows with every label normalized; ids left raw."""
    return staging.normalize_channel_rows(channels(spark, source_dir))


def coerce_funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight leads counts read by their leading digits."""
    return leads(spark, source_dir).select(
        *[count_value(F.col(c)).alias(c) for c in LEADS_COUNT_COLUMNS]
    )


def canonical_campaign_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw campaign id of the three extracts, with its
    canonical form."""
    ids = reports.distinct_values(
        [
            channels(spark, source_dir).select("campaign_id"),
            leads(spark, source_dir).select("campaign_id"),
            web(spark, source_dir).select("campaign_id"),
        ],
        "raw_campaign_id",
    )
    return ids.withColumn("campaign_id", canonical_id(F.col("raw_campaign_id")))


def coerce_spend_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw spend text of both funnels, with its amount."""
    values = reports.distinct_values(
        [
            leads(spark, source_dir).select("total_spend"),
            web(spark, source_dir).select("total_spend_eur"),
        ],
        "raw_value",
    )
    return values.withColumn("amount", amount_value(F.col("raw_value")))


def normalize_funnel_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw date text of both funnels, with its UTC day."""
    dates = reports.distinct_values(
        [leads(spark, source_dir).select("date"), web(spark, source_dir).select("date")],
        "raw_date",
    )
    return dates.withColumn("day", day_value(F.col("raw_date")))


def month_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct staged day of both funnels (NULL once), with its
    reporting month."""
    web_staged, leads_staged = staged_funnels(spark, source_dir)
    days = leads_staged.select("date").unionByName(web_staged.select("date")).distinct()
    return days.withColumn("month", month_text(F.col("date")))


def zero_counts_above_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead counts under the limit rule."""
    return outliers.apply_limit_rule(
        leads(spark, source_dir), staging.LEADS_LIMIT_RULE
    ).select(*staging.LEADS_LIMIT_RULE)


def replace_counts_above_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions and clicks under the mean rule."""
    return outliers.apply_mean_rule(
        leads(spark, source_dir), staging.LEADS_MEAN_RULE
    ).select(*staging.LEADS_MEAN_RULE)


#: A rule set other than the one that staging uses.
LEAD_COUNT_RULES = (
    outliers.MeanRule("total_impressions", 1.5, scope=("country_code",)),
    outliers.MeanRule("total_clicks", 3.0),
    outliers.LimitRule("total_leads", 100),
    outliers.LimitRule("total_sqls", 50),
)


def configured_outlier_rules(
    spark: SparkSession, source_dir: str, rules: Sequence[outliers.OutlierRule] = LEAD_COUNT_RULES
) -> DataFrame:
    """Lead counts cleaned under a rule set of the caller's."""
    country = F.nullif(F.upper(F.trim("country_code")), F.lit(""))
    rows = leads(spark, source_dir).select(
        canonical_id(F.col("campaign_id")).alias("campaign_id"), country.alias("country_code"), *LEADS_COUNT_COLUMNS
    )
    return outliers.apply_rules(rows, LEADS_COUNT_COLUMNS, rules)


def flag_web_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean-rule outlier flags of the five web counts."""
    return outliers.add_mean_flags(web(spark, source_dir), WEB_COUNT_COLUMNS).select(
        *[f"is_outlier_{c}" for c in WEB_COUNT_COLUMNS]
    )


def valid_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders of each web row."""
    return web(spark, source_dir).select(staging.valid_orders().alias("nb_of_valid_order"))


def valid_leads_per_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads, fake leads and valid leads of each leads row."""
    columns = staging.valid_leads()
    return leads(spark, source_dir).select(*[value.alias(name) for name, value in columns.items()])


def fill_channel_5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel rows with blank channel_5 filled within their group."""
    return staging.clean_channel_rows(channels(spark, source_dir)).select(
        "campaign_id", "channel_3", "channel_4", "channel_5"
    )


def campaign_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign, the latest staged leads day and greatest country."""
    return impute.campaign_defaults(staged_leads(spark, source_dir))


def impute_web_date_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each web row's raw date and country beside the filled ones."""
    raw = web(spark, source_dir).select(
        F.col("date").alias("raw_date"),
        F.col("country_code").alias("raw_country_code"),
        canonical_id(F.col("campaign_id")).alias("campaign_id"),
        day_value(F.col("date")).alias("date"),
        F.col("country_code"),
    )
    defaults = impute.campaign_defaults(staged_leads(spark, source_dir))
    return impute.impute_date_country(raw, defaults).select(
        "raw_date", "raw_country_code", "campaign_id", "date", "country_code"
    )


# -- funnel totals and their alignment ------------------------------------------------


def web_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.web_daily_totals(staged_web(spark, source_dir))


def leads_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.leads_daily_totals(staged_leads(spark, source_dir))


def web_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.web_monthly_totals(staged_web(spark, source_dir))


def leads_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.leads_monthly_totals(staged_leads(spark, source_dir))


def align_funnels_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.align_funnels_daily(*staged_funnels(spark, source_dir))


def align_funnels_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.align_funnels_monthly(*staged_funnels(spark, source_dir))


def _dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.channel_dimension(staged_channels(spark, source_dir))


def attach_channels_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned daily rows repeated once per channel tuple of their campaign."""
    aligned = align_funnels_daily(spark, source_dir)
    attached = rollups.attach_channels(aligned, _dimension(spark, source_dir))
    return attached.select(
        "date",
        "country_code",
        "campaign_id",
        "web_spend",
        "leads_spend",
        "channel_key",
        "channel_3",
        "channel_4",
        "channel_5",
    )


def _daily_ratio(spark: SparkSession, source_dir: str, name: str, measure) -> DataFrame:
    return align_funnels_daily(spark, source_dir).select(
        "date", "country_code", "campaign_id", measure.alias(name)
    )


def ctr_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _daily_ratio(spark, source_dir, "ctr", ctr())


def cpc_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _daily_ratio(spark, source_dir, "cpc", cpc())


def cpl_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _daily_ratio(spark, source_dir, "cpl", cpl())


def monthly_ratio_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One monthly ratio per aligned monthly row, read before zero-filling."""
    return align_funnels_monthly(spark, source_dir).select(
        "month", "country_code", "campaign_id", monthly_ratio(name)
    )


def click_through_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "click_through_rate")


def cost_per_click_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "cost_per_click")


def cost_per_lead_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "cost_per_lead")


def blended_cost_per_lead_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "blended_cost_per_lead")


def cost_per_order_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "cost_per_order")


def blended_cost_per_order_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "blended_cost_per_order")


def session_to_signup_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "session_to_signup_rate")


def signup_to_order_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "signup_to_order_rate")


def lead_conversion_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "lead_conversion_rate")


def sql_conversion_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "sql_conversion_rate")


def meeting_conversion_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "meeting_conversion_rate")


def signed_conversion_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "signed_conversion_rate")


def order_conversion_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ratio_report(spark, source_dir, "order_conversion_rate")


# -- reports ------------------------------------------------------------------------------


def _daily_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_performance(*staged_funnels(spark, source_dir), _dimension(spark, source_dir))


def _monthly_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_performance(*staged_funnels(spark, source_dir))


def channel_performance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.channel_performance_daily(_daily_fact(spark, source_dir))


def country_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_funnel_monthly(_monthly_fact(spark, source_dir))


def funnel_stage_dropoff_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.funnel_stage_dropoff_monthly(country_funnel_monthly(spark, source_dir))


def monthly_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.monthly_dashboard_cube(
        _monthly_fact(spark, source_dir), staged_channels(spark, source_dir)
    )


def campaign_channel_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.campaign_channel_spend_share(
        _monthly_fact(spark, source_dir), staged_channels(spark, source_dir)
    )


def monthly_restatement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.monthly_restatement_history(web(spark, source_dir), leads(spark, source_dir))


def sales_cycle_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling two-week conversion of valid leads into deals per campaign."""
    latest = leads(spark, source_dir).agg(F.max(day_value(F.col("date")))).first()[0]
    daily = rollups.leads_daily_totals(staged_leads(spark, source_dir))
    return history.sales_cycle_conversion(daily, F.lit(latest).cast("date"))


def top_campaigns_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_campaigns_by_spend(_monthly_fact(spark, source_dir))


def orphan_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orphan_campaigns(*staged_funnels(spark, source_dir), staged_channels(spark, source_dir))


def multi_channel_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.multi_channel_campaigns(_dimension(spark, source_dir))


def violation_summary_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.violation_summary_daily(*staged_funnels(spark, source_dir))


def _raw_funnels(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {"web_orders": web(spark, source_dir), "leads_funnel": leads(spark, source_dir)}


def outlier_share_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.outlier_share_by_column(_raw_funnels(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cleaning_audit(_raw_funnels(spark, source_dir))


def repeated_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("channels", "leads_funnel", "web_orders", "leads_funnel_refresh", "web_orders_refresh")
    return reports.repeated_raw_rows(
        {name: spark.read.parquet(_location(source_dir, name)) for name in names}
    )


def daily_monthly_spend_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_monthly_spend_reconciliation(
        _daily_fact(spark, source_dir), _monthly_fact(spark, source_dir)
    )


def month_to_date_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_to_date_spend(align_funnels_daily(spark, source_dir))


def weekly_spend_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_spend_change(*staged_funnels(spark, source_dir))


def campaign_day_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_day_gaps(staged_leads(spark, source_dir))


def currency_mismatch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.currency_mismatch_summary(staged_leads(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_report(_raw_funnels(spark, source_dir))


def campaign_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_lifetime_summary(_monthly_fact(spark, source_dir))


def campaign_id_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    raw_ids = (
        channels(spark, source_dir)
        .select("campaign_id")
        .unionByName(leads(spark, source_dir).select("campaign_id"))
        .unionByName(web(spark, source_dir).select("campaign_id"))
    )
    return reports.campaign_id_variants(raw_ids)


# -- estimates and statistics --------------------------------------------------------------


def approx_distinct_campaigns_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct campaigns with leads activity per day."""
    dated = staged_leads(spark, source_dir).where(F.col("date").isNotNull())
    return estimates.approx_distinct_per_group(dated, "date", "campaign_id", "campaigns")


def approx_spend_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of web spend per row, per country."""
    return estimates.approx_quantiles_per_group(
        staged_web(spark, source_dir),
        "country_code",
        "total_spend_eur",
        (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)),
    )


def approx_heavy_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns carrying at least 1% of leads rows."""
    ids = leads(spark, source_dir).select(canonical_id(F.col("campaign_id")).alias("campaign_id"))
    return estimates.heavy_hitters(ids, "campaign_id", 0.01)


def iterative_outlier_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated 1.5 x mean trimming of impressions per country."""
    values = leads(spark, source_dir).select(
        "country_code", amount_value(F.col("total_impressions")).alias("impressions")
    )
    return trim.iterative_trim(values, "country_code", "impressions")


def deals_on_spend_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of daily deals on daily leads spend per market."""
    daily = rollups.leads_daily_totals(staged_leads(spark, source_dir)).where(
        F.col("date").isNotNull()
        & F.col("leads_spend").isNotNull()
        & F.col("country_code").isin(*reports.MARKET_CURRENCY)
    )
    return estimates.least_squares_per_group(daily, "country_code", "leads_spend", "total_pos_lite_deals")


# -- streams ----------------------------------------------------------------------------------


def _stream(spark: SparkSession, source_dir: str, name: str, columns, conform_columns=True) -> DataFrame:
    # As a pattern, the name fits an extract of one file and a folder of files.
    location = f"{source_dir.rstrip('/')}/{{{name}.parquet}}"
    return streaming_sources.read_stream(
        spark, location, columns, conform_columns=conform_columns
    )


def _streamed(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """What a stream stored; an empty table if it had nothing to store."""
    try:
        return spark.read.schema(schema).parquet(location).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def stream_web_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily web totals kept by a streaming query over the web extract."""
    wh = Warehouse.fresh(spark, "stream-web-totals")
    query = streaming_jobs.web_daily_totals_stream(
        _stream(spark, source_dir, "web_orders", WEB_COLUMNS),
        wh.location("web_daily_totals"),
        wh.location("_checkpoint"),
    )
    query.awaitTermination()
    layout = StructType.fromDDL(streaming_jobs.WEB_STREAM_LAYOUT)
    return streaming_jobs.current_totals(_streamed(spark, wh.location("web_daily_totals"), layout))


def stream_lead_rule_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads rows diverted to quarantine by a streaming query."""
    wh = Warehouse.fresh(spark, "stream-quarantine")
    stream = _stream(spark, source_dir, "leads_funnel", LEADS_COLUMNS)
    quarantined = streaming_jobs.lead_rule_check(stream).select(*streaming_jobs.QUARANTINE_COLUMNS).schema
    query = streaming_jobs.lead_rule_quarantine_stream(
        stream,
        wh.location("quarantine"),
        wh.location("accepted"),
        wh.location("_checkpoint"),
    )
    query.awaitTermination()
    return _streamed(spark, wh.location("quarantine"), quarantined)


def stream_dedup_raw_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads rows with exact re-deliveries dropped by a streaming query."""
    wh = Warehouse.fresh(spark, "stream-dedup")
    stream = _stream(spark, source_dir, "leads_funnel", LEADS_COLUMNS).select(
        *LEADS_COLUMNS, "loaded_at"
    )
    query = streaming_jobs.dedup_leads_stream(stream, wh.location("leads"), wh.location("_checkpoint"))
    query.awaitTermination()
    return _streamed(spark, wh.location("leads"), stream.schema)

"""Every job against its DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from funnelkit import jobs
from funnelkit.plans import reference_sql as sql

# Job and the SQL that states its result.
CHECKS = {
    "snapshot_raw_sources": (jobs.snapshot_raw_sources, sql.RAW_SNAPSHOT_COUNTS_SQL),
    "stage_channels": (jobs.stage_channels, sql.STAGED_CHANNELS_SQL),
    "stage_leads_funnel": (jobs.stage_leads_funnel, sql.STAGED_LEADS_SQL),
    "stage_web_orders": (jobs.stage_web_orders, sql.STAGED_WEB_SQL),
    "channel_dimension": (jobs.channel_dimension, sql.CHANNEL_DIMENSION_SQL),
    "daily_performance": (jobs.daily_performance, sql.DAILY_PERFORMANCE_SQL),
    "monthly_performance": (jobs.monthly_performance, sql.MONTHLY_PERFORMANCE_SQL),
    "web_order_violations": (jobs.web_order_violations, sql.WEB_ORDER_VIOLATIONS_SQL),
    "lead_violations": (jobs.lead_violations, sql.LEAD_VIOLATIONS_SQL),
    "full_refresh_build": (jobs.full_refresh_build, sql.FULL_REFRESH_COUNTS_SQL),
    "refresh_staged_leads_by_date": (jobs.refresh_staged_leads_by_date, sql.REFRESHED_STAGED_LEADS_SQL),
    "refresh_staged_web_orders_by_date": (
        jobs.refresh_staged_web_orders_by_date,
        sql.REFRESHED_STAGED_WEB_SQL,
    ),
    "incremental_build": (jobs.incremental_build, sql.INCREMENTAL_DAILY_SQL),
    "restart_after_stop": (jobs.restart_after_stop, sql.REFRESHED_STAGED_LEADS_SQL),
    "run_data_tests": (jobs.run_data_tests, sql.DATA_TEST_RESULTS_SQL),
    "normalize_channel_labels": (jobs.normalize_channel_labels, sql.NORMALIZED_LABELS_SQL),
    "coerce_funnel_counts": (jobs.coerce_funnel_counts, sql.COERCED_COUNTS_SQL),
    "canonical_campaign_ids": (jobs.canonical_campaign_ids, sql.CANONICAL_IDS_SQL),
    "coerce_spend_amounts": (jobs.coerce_spend_amounts, sql.SPEND_AMOUNTS_SQL),
    "normalize_funnel_dates": (jobs.normalize_funnel_dates, sql.FUNNEL_DAYS_SQL),
    "month_bucket": (jobs.month_bucket, sql.MONTH_BUCKETS_SQL),
    "zero_counts_above_limit": (jobs.zero_counts_above_limit, sql.LIMIT_RULE_COUNTS_SQL),
    "replace_counts_above_mean": (jobs.replace_counts_above_mean, sql.MEAN_RULE_COUNTS_SQL),
    "flag_web_outliers": (jobs.flag_web_outliers, sql.WEB_OUTLIER_FLAGS_SQL),
    "valid_order_count": (jobs.valid_order_count, sql.VALID_ORDERS_SQL),
    "valid_leads_per_row": (jobs.valid_leads_per_row, sql.VALID_LEADS_SQL),
    "fill_channel_5": (jobs.fill_channel_5, sql.FILLED_CHANNEL_5_SQL),
    "campaign_defaults": (jobs.campaign_defaults, sql.CAMPAIGN_DEFAULTS_SQL),
    "impute_web_date_country": (jobs.impute_web_date_country, sql.IMPUTED_WEB_SQL),
    "web_daily_totals": (jobs.web_daily_totals, sql.WEB_DAILY_TOTALS_SQL),
    "leads_daily_totals": (jobs.leads_daily_totals, sql.LEADS_DAILY_TOTALS_SQL),
    "web_monthly_totals": (jobs.web_monthly_totals, sql.WEB_MONTHLY_TOTALS_SQL),
    "leads_monthly_totals": (jobs.leads_monthly_totals, sql.LEADS_MONTHLY_TOTALS_SQL),
    "align_funnels_daily": (jobs.align_funnels_daily, sql.ALIGNED_DAILY_SQL),
    "align_funnels_monthly": (jobs.align_funnels_monthly, sql.ALIGNED_MONTHLY_SQL),
    "attach_channels_daily": (jobs.attach_channels_daily, sql.ATTACHED_CHANNELS_SQL),
    "ctr_daily": (jobs.ctr_daily, sql.CTR_DAILY_SQL),
    "cpc_daily": (jobs.cpc_daily, sql.CPC_DAILY_SQL),
    "cpl_daily": (jobs.cpl_daily, sql.CPL_DAILY_SQL),
    "channel_performance_daily": (jobs.channel_performance_daily, sql.CHANNEL_PERFORMANCE_DAILY_SQL),
    "country_funnel_monthly": (jobs.country_funnel_monthly, sql.COUNTRY_FUNNEL_MONTHLY_SQL),
    "top_campaigns_by_spend": (jobs.top_campaigns_by_spend, sql.TOP_CAMPAIGNS_SQL),
    "orphan_campaigns": (jobs.orphan_campaigns, sql.ORPHAN_CAMPAIGNS_SQL),
    "multi_channel_campaigns": (jobs.multi_channel_campaigns, sql.MULTI_CHANNEL_CAMPAIGNS_SQL),
    "violation_summary_daily": (jobs.violation_summary_daily, sql.VIOLATION_SUMMARY_SQL),
    "outlier_share_by_column": (jobs.outlier_share_by_column, sql.OUTLIER_SHARE_SQL),
    "cleaning_audit": (jobs.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    "repeated_raw_rows": (jobs.repeated_raw_rows, sql.REPEATED_RAW_ROWS_SQL),
    "daily_monthly_spend_reconciliation": (
        jobs.daily_monthly_spend_reconciliation,
        sql.DAILY_MONTHLY_RECONCILIATION_SQL,
    ),
    "month_to_date_spend": (jobs.month_to_date_spend, sql.MONTH_TO_DATE_SPEND_SQL),
    "weekly_spend_change": (jobs.weekly_spend_change, sql.WEEKLY_SPEND_CHANGE_SQL),
    "campaign_day_gaps": (jobs.campaign_day_gaps, sql.CAMPAIGN_DAY_GAPS_SQL),
    "currency_mismatch_summary": (jobs.currency_mismatch_summary, sql.CURRENCY_MISMATCH_SQL),
    "late_arrival_report": (jobs.late_arrival_report, sql.LATE_ARRIVALS_SQL),
    "campaign_lifetime_summary": (jobs.campaign_lifetime_summary, sql.CAMPAIGN_LIFETIME_SQL),
    "campaign_id_variants": (jobs.campaign_id_variants, sql.CAMPAIGN_ID_VARIANTS_SQL),
    "stream_web_daily_totals": (jobs.stream_web_daily_totals, sql.STREAMED_WEB_TOTALS_SQL),
    "stream_lead_rule_quarantine": (jobs.stream_lead_rule_quarantine, sql.STREAMED_QUARANTINE_SQL),
    "stream_dedup_raw_leads": (jobs.stream_dedup_raw_leads, sql.STREAMED_DEDUP_SQL),
    "approx_heavy_campaigns": (jobs.approx_heavy_campaigns, sql.HEAVY_CAMPAIGNS_SQL),
    "configured_outlier_rules": (jobs.configured_outlier_rules, sql.CONFIGURED_OUTLIERS_SQL),
    "refresh_change_report": (jobs.refresh_change_report, sql.REFRESH_CHANGES_SQL),
    "monthly_restatement_history": (jobs.monthly_restatement_history, sql.RESTATEMENT_HISTORY_SQL),
    "sales_cycle_conversion": (jobs.sales_cycle_conversion, sql.SALES_CYCLE_SQL),
    "monthly_dashboard_cube": (jobs.monthly_dashboard_cube, sql.DASHBOARD_CUBE_SQL),
    "campaign_channel_spend_share": (jobs.campaign_channel_spend_share, sql.CHANNEL_SPEND_SHARE_SQL),
    "funnel_stage_dropoff_monthly": (jobs.funnel_stage_dropoff_monthly, sql.STAGE_DROPOFF_SQL),
    **{
        f"{name}_monthly": (
            (lambda n: lambda spark, folder: jobs.monthly_ratio_report(spark, folder, n))(name),
            sql.MONTHLY_RATIO_SQL[name],
        )
        for name in sql.MONTHLY_RATIO_SQL
    },
}

# The core tables, also checked on larger tables and on the odd rows,
# computed without storing them.
CORE = {
    "staged_channels": (jobs.staged_channels, sql.STAGED_CHANNELS_SQL),
    "staged_leads": (jobs.staged_leads, sql.STAGED_LEADS_SQL),
    "staged_web": (jobs.staged_web, sql.STAGED_WEB_SQL),
    "daily_fact": (jobs._daily_fact, sql.DAILY_PERFORMANCE_SQL),
    "monthly_fact": (jobs._monthly_fact, sql.MONTHLY_PERFORMANCE_SQL),
    "web_order_violations": CHECKS["web_order_violations"],
    "lead_violations": CHECKS["lead_violations"],
    "configured_outlier_rules": CHECKS["configured_outlier_rules"],
    "monthly_restatement_history": CHECKS["monthly_restatement_history"],
    "sales_cycle_conversion": CHECKS["sales_cycle_conversion"],
    "monthly_dashboard_cube": CHECKS["monthly_dashboard_cube"],
}


# Jobs that store tables; on the small tables they run over one month of days.
STORING = {
    "snapshot_raw_sources",
    "stage_channels",
    "stage_leads_funnel",
    "stage_web_orders",
    "channel_dimension",
    "daily_performance",
    "monthly_performance",
    "full_refresh_build",
    "refresh_staged_leads_by_date",
    "refresh_staged_web_orders_by_date",
    "incremental_build",
    "restart_after_stop",
    "refresh_change_report",
}


@pytest.mark.parametrize("name", sorted(set(CHECKS) - STORING))
def test_small_tables(spark, small, name):
    job, statement = CHECKS[name]
    assert_same_rows(job(spark, small), small, statement)


@pytest.mark.parametrize("name", sorted(STORING))
def test_stored_tables(spark, narrow, name):
    job, statement = CHECKS[name]
    assert_same_rows(job(spark, narrow), narrow, statement)


@pytest.mark.parametrize("name", sorted(CORE))
def test_odd_rows(spark, odd, name):
    job, statement = CORE[name]
    assert_same_rows(job(spark, odd), odd, statement)


@pytest.mark.parametrize("name", sorted(CORE))
def test_medium_tables(spark, medium, name):
    job, statement = CORE[name]
    assert_same_rows(job(spark, medium), medium, statement)

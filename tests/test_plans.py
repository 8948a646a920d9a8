"""Physical plans: no Python in the hot path, no table gathered in one task."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from funnelkit import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_functions_in_staging_and_marts(spark, small):
    for job in (jobs.staged_leads, jobs.staged_web, jobs._daily_fact, jobs._monthly_fact):
        text = plan_text(job(spark, small))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
            assert marker not in text


def test_staging_has_no_unpartitioned_window(spark, small):
    for job in (jobs.staged_leads, jobs.staged_web):
        text = plan_text(job(spark, small))
        assert "Window" not in text
        # Means are computed once beforehand; the staging pass reads constants.
        assert "Subquery" not in text


def test_funnel_alignment_reuses_aggregate_partitioning(spark, small):
    text = plan_text(jobs.align_funnels_daily(spark, small))
    join = text.split("SortMergeJoin", 1)
    if len(join) == 2:
        # Only the two aggregations exchange rows; the join adds none.
        assert text.count("Exchange hashpartitioning(date") + text.count("Exchange hashpartitioning(") <= 6


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(jobs.ctr_daily(spark, small))
    assert "ReadSchema: struct<date:string,country_code:string,campaign_id:string,total_impressions:string,total_clicks:string" in text


def test_per_row_rules_scan_one_extract_once(spark, small):
    for job in (jobs.valid_order_count, jobs.valid_leads_per_row):
        text = plan_text(job(spark, small))
        assert text.count("Scan parquet  (") + text.count("Scan parquet (") == 1
        assert "Exchange" not in text and "Join" not in text

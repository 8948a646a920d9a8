"""Extracts delivered as folders of part files, and CSV headers that differ."""

from __future__ import annotations

import pytest

from funnelkit import jobs
from funnelkit.schemas import LEADS_COLUMNS, WEB_COLUMNS
from funnelkit.sources.readers import read_csv_extract


def test_streams_read_extract_folders(spark, small, tmp_path):
    leads = spark.read.parquet(f"{small}/leads_funnel.parquet").limit(200)
    leads.repartition(3).write.parquet(str(tmp_path / "leads_funnel.parquet"))
    deduped = jobs.stream_dedup_raw_leads(spark, str(tmp_path))
    assert deduped.count() == leads.select(*LEADS_COLUMNS, "loaded_at").distinct().count()


def test_quarantine_is_empty_without_rule_breaks(spark, small, tmp_path):
    leads = spark.read.parquet(f"{small}/leads_funnel.parquet").limit(0)
    leads.write.parquet(str(tmp_path / "leads_funnel.parquet"))
    assert jobs.stream_lead_rule_quarantine(spark, str(tmp_path)).count() == 0


def test_csv_files_with_another_column_order_are_refused(spark, tmp_path):
    columns = [*WEB_COLUMNS, "loaded_at"]
    values = ["x"] * len(WEB_COLUMNS) + ["2024-01-01T00:00:00"]
    for name, order in (("a", columns), ("b", columns[::-1])):
        row = ",".join(values if order is columns else values[::-1])
        (tmp_path / f"{name}.csv").write_text(",".join(order) + "\n" + row + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_extract(spark, str(tmp_path), WEB_COLUMNS).collect()

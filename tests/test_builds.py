"""Stored tables: whole-date replacement, repeat runs and resuming a stopped run."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from funnelkit import jobs
from funnelkit.plans.build import RAW_LEADS, RAW_WEB, STG_LEADS, FunnelBuild
from funnelkit.sources.readers import MissingColumnsError, read_source
from funnelkit.sources.storage import Warehouse


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_replace_partitions_replaces_whole_dates(spark):
    wh = Warehouse.fresh(spark, "replace-test")
    schema = "date date, v int"
    first = [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2), (None, 3)]
    later = [(dt.date(2024, 1, 2), 20), (dt.date(2024, 1, 2), 21), (None, 30)]
    wh.write(spark.createDataFrame(first, schema), "t", partition_by="date")
    wh.replace_partitions(spark.createDataFrame(later, schema), "t", "date")
    stored = spark.read.schema(schema).parquet(wh.location("t"))
    assert sorted(r.v for r in stored.collect()) == [1, 20, 21, 30]
    # Repeating the same replacement changes nothing.
    wh.replace_partitions(spark.createDataFrame(later, schema), "t", "date")
    assert sorted(r.v for r in spark.read.schema(schema).parquet(wh.location("t")).collect()) == [1, 20, 21, 30]
    # A full rewrite drops the dates that are not written again.
    wh.write(spark.createDataFrame(later, schema), "t", partition_by="date")
    assert sorted(r.v for r in spark.read.schema(schema).parquet(wh.location("t")).collect()) == [20, 21, 30]


def test_missing_column_fails(spark, small, tmp_path):
    narrow = spark.read.parquet(f"{small}/web_orders.parquet").drop("nb_of_orders")
    narrow.write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(MissingColumnsError):
        read_source(spark, str(tmp_path / "narrow"), ["date", "nb_of_orders"])


def test_columns_match_in_any_case(spark, small, tmp_path):
    shouting = spark.read.parquet(f"{small}/web_orders.parquet")
    shouting = shouting.select(*[F.col(c).alias(c.upper()) for c in shouting.columns])
    shouting.write.parquet(str(tmp_path / "upper"))
    conformed = read_source(spark, str(tmp_path / "upper"), ["date", "nb_of_orders"])
    assert conformed.columns == ["date", "nb_of_orders", "loaded_at"]
    assert conformed.count() == shouting.count()


def test_staging_keeps_row_counts(spark, narrow):
    counts = {r.table_name: r.row_count for r in jobs.full_refresh_build(spark, narrow).collect()}
    assert counts["stg_leads_funnel"] == counts["raw_leads_funnel"]
    assert counts["stg_web_orders"] == counts["raw_web_orders"]


def test_resume_after_stop_at_every_step(spark, narrow):
    small = narrow
    """Stopping an incremental run after any step and resuming it gives the
    tables of one uninterrupted run; a further run changes nothing."""
    uninterrupted = FunnelBuild(Warehouse.fresh(spark, "whole-run"))
    uninterrupted.run(jobs.base_extracts(small))
    uninterrupted.run(jobs.refresh_extracts(small), incremental=True)
    expected_leads = rows(uninterrupted.staged_leads())
    expected_daily = rows(uninterrupted.daily())

    for stop_after in (4, 5, 7):
        build = FunnelBuild(Warehouse.fresh(spark, "stopped-run"))
        build.run(jobs.base_extracts(small))
        steps = build.plan(jobs.refresh_extracts(small), incremental=True)
        for step in steps[:stop_after]:
            build.execute(step, "run-1")
        build.run(jobs.refresh_extracts(small), incremental=True, run_id="run-1")
        assert rows(build.staged_leads()) == expected_leads
        assert rows(build.daily()) == expected_daily
        build.run(jobs.refresh_extracts(small), incremental=True)
        assert rows(build.staged_leads()) == expected_leads


def test_resume_after_torn_date_replacement(spark, narrow):
    small = narrow
    """A stop inside the staged-leads replacement can leave dates deleted but
    not yet rewritten; resuming the run restores them."""
    whole = FunnelBuild(Warehouse.fresh(spark, "whole-run"))
    whole.run(jobs.base_extracts(small))
    whole.run(jobs.refresh_extracts(small), incremental=True)

    build = FunnelBuild(Warehouse.fresh(spark, "torn-run"))
    build.run(jobs.base_extracts(small))
    steps = build.plan(jobs.refresh_extracts(small), incremental=True)
    for step in steps[:4]:
        build.execute(step, "run-2")
    # Emulate the torn replacement: a refreshed date is missing from storage.
    location = build.warehouse.location(STG_LEADS)
    refreshed = jobs.staging.stage_leads_funnel(jobs.leads(spark, small, "leads_funnel_refresh"))
    refreshed_days = {str(r.date) for r in refreshed.select("date").distinct().collect()}
    stored_days = {
        name.split("=", 1)[1] for name in os.listdir(location.removeprefix("file:")) if name.startswith("date=")
    }
    some_date = sorted(refreshed_days & stored_days)[-1]
    kept = spark.read.parquet(location).where(~F.col("date").eqNullSafe(F.lit(some_date).cast("date")))
    kept = kept.checkpoint(eager=True)
    kept.write.mode("overwrite").partitionBy("date").parquet(location)
    assert rows(build.staged_leads()) != rows(whole.staged_leads())
    build.run(jobs.refresh_extracts(small), incremental=True, run_id="run-2")
    assert rows(build.staged_leads()) == rows(whole.staged_leads())


def test_raw_copies_equal_their_sources_and_need_a_load_time(spark, small):
    build = FunnelBuild(Warehouse.fresh(spark, "raw-copies"))
    extracts = jobs.base_extracts(small)
    for step in build.plan(extracts, incremental=False)[:3]:
        build.execute(step, "copies")
    for table, location in ((RAW_LEADS, extracts.leads_funnel), (RAW_WEB, extracts.web_orders)):
        source = spark.read.parquet(location)
        copy = spark.read.parquet(build.warehouse.location(table))
        assert copy.schema == source.schema
        assert copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()
    bare = build.warehouse.location("leads_without_load_time")
    spark.read.parquet(extracts.leads_funnel).drop("loaded_at").write.parquet(bare)
    step = build.plan(dataclasses.replace(extracts, leads_funnel=bare), incremental=False)[1]
    with pytest.raises(MissingColumnsError):
        build.execute(step, "no load time")

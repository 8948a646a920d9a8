"""Estimates within their bounds, and statistics against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelkit import jobs
from funnelkit.operators.trim import iterative_trim


def test_distinct_campaigns_within_bound(spark, medium):
    got = {r.date: r.campaigns for r in jobs.approx_distinct_campaigns_daily(spark, medium).collect()}
    staged = jobs.staged_leads(spark, medium).where(F.col("date").isNotNull())
    exact = {
        r.date: r.n
        for r in staged.groupBy("date").agg(F.count_distinct("campaign_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        bound = 5 if n < 100 else 0.05 * n
        assert abs(got[day] - n) <= bound


def test_spend_quantiles_within_one_point(spark, medium):
    result = jobs.approx_spend_quantiles_by_country(spark, medium).collect()
    spend = jobs.staged_web(spark, medium).where(F.col("total_spend_eur").isNotNull())
    values = spend.select("country_code", F.col("total_spend_eur").cast("double").alias("v")).toPandas()
    assert len(result) == values["country_code"].nunique(dropna=False)
    for row in result:
        group = values[values["country_code"].isna()] if row.country_code is None else values[
            values["country_code"] == row.country_code
        ]
        v = np.sort(group["v"].to_numpy())
        assert row.n == len(v)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            share = np.searchsorted(v, estimate, side="right") / len(v)
            assert abs(share - q) <= 0.01 or estimate in v and (
                np.searchsorted(v, estimate, side="left") / len(v) <= q <= share
            )


def test_heavy_campaigns(spark, medium):
    got = {r.campaign_id: r.est_rows for r in jobs.approx_heavy_campaigns(spark, medium).collect()}
    ids = jobs.leads(spark, medium).select(
        jobs.canonical_id(F.col("campaign_id")).alias("c")
    ).toPandas()["c"]
    n = len(ids)
    counts = ids.dropna().value_counts()
    for campaign, rows in counts.items():
        if rows >= 0.01 * n:
            assert abs(got[campaign] - rows) <= 0.001 * n
        if rows < 0.005 * n:
            assert campaign not in got


def _trim_brute_force(values: list[float], factor: float = 1.5):
    kept = list(values)
    rounds = 0
    while True:
        rounds += 1
        mean = sum(kept) / len(kept) if kept else None
        remaining = [v for v in kept if mean is not None and v <= factor * mean] if kept else []
        if len(remaining) == len(kept):
            return rounds, mean, len(kept), len(values) - len(kept)
        kept = remaining


def test_iterative_trim_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up values: a heavy-tailed group, a group with negatives, and a NULL group.
    rows += [("a", float(v)) for v in rng.integers(0, 5000, 300)] + [("a", 90000.0)]
    rows += [("b", -9.0), ("b", 0.0), ("b", 5.0), ("b", 700.0)]
    rows += [(None, 10.0), (None, 10.0), (None, 100.0)]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").select(
        "g", F.col("v").cast("decimal(20,6)").alias("v")
    )
    got = {r.g: r for r in iterative_trim(df, "g", "v").collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    for group, values in frame.groupby("g", dropna=False):
        key = None if pd.isna(group) else group
        rounds, mean, kept, removed = _trim_brute_force(values["v"].tolist())
        row = got[key]
        assert (row.rounds, row.kept, row.removed) == (rounds, kept, removed)
        assert row.final_mean == (pytest.approx(mean) if mean is not None else None)
    assert "c" not in got


def test_regression_matches_numpy(spark, medium):
    result = {r.country_code: r for r in jobs.deals_on_spend_regression(spark, medium).collect()}
    daily = jobs.rollups.leads_daily_totals(jobs.staged_leads(spark, medium)).where(
        F.col("date").isNotNull() & F.col("leads_spend").isNotNull()
        & F.col("country_code").isin("IE", "ES", "GB", "CH")
    ).select("country_code", F.col("leads_spend").cast("double").alias("x"),
             F.col("total_pos_lite_deals").cast("double").alias("y")).toPandas()
    assert set(result) == set(daily["country_code"])
    for country, group in daily.groupby("country_code"):
        slope, intercept = np.polyfit(group["x"], group["y"], 1)
        row = result[country]
        assert row.n == len(group)
        assert row.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        residual = group["y"] - (intercept + slope * group["x"])
        r2 = 1 - (residual**2).sum() / ((group["y"] - group["y"].mean()) ** 2).sum()
        assert row.r2 == pytest.approx(r2, rel=1e-6)

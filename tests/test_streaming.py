"""Streaming jobs over files that land in several deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from compare import normalized
from funnelkit.schemas import LEADS_COLUMNS, WEB_COLUMNS
from funnelkit.sources.storage import Warehouse
from funnelkit.streaming import jobs as streaming
from funnelkit.streaming.sources import read_stream

WEB_SCHEMA = ", ".join(f"{c} string" for c in WEB_COLUMNS) + ", loaded_at timestamp"
LEADS_SCHEMA = ", ".join(f"{c} string" for c in LEADS_COLUMNS) + ", loaded_at timestamp"


def _deliver(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_web_totals_update_late_days_and_survive_restart(spark):
    wh = Warehouse.fresh(spark, "stream-test")
    landing = wh.location("landing")
    # Made-up deliveries; the second holds late rows for days 1 and 2 (one with
    # an offset that moves it to the next UTC day), a repeat and a junk row.
    # Spend "2,50" reads as 2 by its numeric prefix.
    first = [
        ("2024-01-01", "IE", "101", "10.00", "5", "1", "1", "1", "0", _t(2)),
        ("2024-01-02", " IE ", "101.0", "2,50", "7", "f", "150", "1", "0", _t(3)),
    ]
    second = [
        ("2024-01-01T23:00:00-02:00", "IE", "101", "1.00", "3", "2", "2", "2", "0", _t(9)),
        ("2024-01-01", "IE", "101", None, "1", "1", "1", "1", "0", _t(9)),
        ("2024-01-01", "IE", "101", None, "1", "1", "1", "1", "0", _t(9)),
        ("bad", "", None, "x", "1", "0", "0", "0", "0", _t(9)),
    ]
    _deliver(spark, first, WEB_SCHEMA, landing, "part-1")
    table, checkpoint = wh.location("totals"), wh.location("_checkpoint")

    def run():
        stream = read_stream(spark, landing, WEB_COLUMNS, max_files_per_trigger=1, recursive=True)
        streaming.web_daily_totals_stream(stream, table, checkpoint).awaitTermination()
        stored = streaming.current_totals(
            spark.read.schema(streaming.WEB_STREAM_LAYOUT).parquet(table)
        )
        return {(r.date, r.country_code, r.campaign_id): (r.sessions, r.signups, r.orders, r.spend)
                for r in stored.collect()}

    after_first = run()
    assert after_first == {
        (dt.date(2024, 1, 1), "IE", "101"): (5, 1, 1, Decimal("10")),
        (dt.date(2024, 1, 2), "IE", "101"): (7, 0, 0, Decimal("2")),
    }
    # Restarting on the same checkpoint with nothing new changes nothing.
    assert run() == after_first
    _deliver(spark, second, WEB_SCHEMA, landing, "part-2")
    final = run()
    assert final == {
        (dt.date(2024, 1, 1), "IE", "101"): (7, 3, 3, Decimal("10")),
        (dt.date(2024, 1, 2), "IE", "101"): (10, 2, 2, Decimal("3")),
        (None, None, None): (1, 0, 0, Decimal("0")),
    }
    # A batch that is written again, as after a stop inside its write, changes nothing.
    layout = spark.read.schema(streaming.WEB_STREAM_LAYOUT)
    last = layout.parquet(table).where("load_batch = 1").checkpoint()
    streaming.store_changed_totals(table)(last, 1)
    assert run() == final


def test_quarantine_and_dedup(spark):
    wh = Warehouse.fresh(spark, "stream-test")
    landing = wh.location("landing")
    good = ("2024-01-01", "EUR", "IE", "101", "100", "10", "5", "1", "0", "0", "0", "0", "1.00", _t(2))
    clicks = ("2024-01-01", "EUR", "IE", "101", "10", "20", "5", "1", "0", "0", "0", "0", "1.00", _t(2))
    fake = ("2024-01-02", "EUR", "IE", "101", "100", "10", "101", "1", "0", "0", "0", "0", "1.00", _t(3))
    _deliver(spark, [good, clicks, fake, clicks], LEADS_SCHEMA, landing, "part-1")
    _deliver(spark, [good, fake], LEADS_SCHEMA, landing, "part-2")

    stream = read_stream(spark, landing, LEADS_COLUMNS, max_files_per_trigger=1, recursive=True)
    query = streaming.lead_rule_quarantine_stream(
        stream, wh.location("quarantine"), wh.location("accepted"), wh.location("_q")
    )
    query.awaitTermination()
    quarantined = spark.read.parquet(wh.location("quarantine")).collect()
    assert sorted(r.error_message for r in quarantined) == sorted(
        ["Error: Total Clicks cannot exceed Total Impressions"] * 2
        + ["Error: Fake Leads cannot exceed Total Leads"] * 2
    )
    assert spark.read.parquet(wh.location("accepted")).count() == 2

    stream = read_stream(spark, landing, LEADS_COLUMNS, max_files_per_trigger=1, recursive=True)
    streaming.dedup_leads_stream(stream, wh.location("dedup"), wh.location("_d")).awaitTermination()
    deduped = spark.read.parquet(wh.location("dedup"))
    assert normalized(tuple(r) for r in deduped.select(*LEADS_COLUMNS, "loaded_at").collect()) == normalized(
        {good, clicks, fake}
    )


def test_replayed_quarantine_batch_replaces_what_it_stored(spark):
    wh = Warehouse.fresh(spark, "stream-replay")
    row = ("2024-01-01", "EUR", "IE", "101", "10", "20", "5", "1", "0", "0", "0", "0", "1.00", _t(2))
    checked = streaming.lead_rule_check(spark.createDataFrame([row], LEADS_SCHEMA))
    write = streaming.route_by_rules(wh.location("quarantine"), wh.location("accepted"))
    write(checked, 0)
    write(checked, 1)
    assert spark.read.parquet(wh.location("quarantine")).count() == 2
    write(checked.limit(0), 1)
    assert [r.batch_id for r in spark.read.parquet(wh.location("quarantine")).collect()] == [0]
    assert spark.read.parquet(wh.location("accepted")).count() == 0


def test_dedup_keeps_rows_that_first_arrive_late(spark):
    """Made-up deliveries; the last brings older load times and old copies."""
    wh = Warehouse.fresh(spark, "stream-late")
    landing = wh.location("landing")
    row = ("2024-01-01", "EUR", "IE", "101", "100", "10", "5", "1", "0", "0", "0", "0", "1.00")
    other = ("2024-01-01", "EUR", "IE", "102", "100", "10", "5", "1", "0", "0", "0", "0", None)
    batches = [[(*row, _t(20))], [(*row, _t(21)), (*row, _t(20))], [(*other, _t(3)), (*row, _t(20)), (*other, _t(3))]]
    for number, rows in enumerate(batches):
        _deliver(spark, rows, LEADS_SCHEMA, landing, f"part-{number}")
        stream = read_stream(spark, landing, LEADS_COLUMNS, max_files_per_trigger=1, recursive=True)
        streaming.dedup_leads_stream(stream, wh.location("out"), wh.location("_c")).awaitTermination()
    kept = spark.read.parquet(wh.location("out")).select(*LEADS_COLUMNS, "loaded_at").collect()
    assert normalized(tuple(r) for r in kept) == normalized({r for rows in batches for r in rows})

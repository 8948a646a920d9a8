"""Streaming jobs over arriving funnel rows.

Every job keeps its progress in a checkpoint folder and writes through
sinks that tolerate a replayed micro-batch, so a stopped job restarted on
the same checkpoint neither loses nor double counts rows.

* :func:`web_daily_totals_stream` keeps daily web totals current: a
  stateful aggregation emits the groups a micro-batch changed, each batch
  stores them in its own folder, and readers take the latest. Late rows
  update their own day however late they are, so the state is not
  trimmed by a watermark; it holds one row per stored group.
* :func:`lead_rule_quarantine_stream` diverts rows breaking a funnel rule
  into a quarantine table and passes the others on; each batch replaces
  its own partition of both tables, so a replay leaves no duplicate.
* :func:`dedup_leads_stream` drops exact re-deliveries by comparing each
  batch with the stored rows of its load days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from funnelkit.functions.dates import day_value
from funnelkit.functions.ids import canonical_id
from funnelkit.functions.numbers import amount_value, count_value
from funnelkit.operators.outliers import zero_above_limit
from funnelkit.operators.quality import first_broken_rule, lead_rules
from funnelkit.settings import DEFAULT_RULES, CleaningRules

WEB_STREAM_KEYS = ("date", "country_code", "campaign_id")
WEB_STREAM_TOTALS = ("sessions", "signups", "orders", "spend")
WEB_STREAM_LAYOUT = (
    "date date, country_code string, campaign_id string, sessions bigint, signups bigint, "
    "orders bigint, spend decimal(38,6), load_batch bigint"
)


def clean_web_stream_rows(raw_web: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean each arriving web row on its own: no whole-extract mean and no
    imputation, since neither is known while rows are still arriving."""
    return raw_web.select(
        day_value(F.col("date")).alias("date"),
        F.nullif(F.trim(F.col("country_code")), F.lit("")).alias("country_code"),
        canonical_id(F.col("campaign_id")).alias("campaign_id"),
        count_value(F.col("nb_of_sessions")).alias("sessions"),
        count_value(F.col("nb_of_signups")).alias("signups"),
        zero_above_limit(F.col("nb_of_orders"), rules.count_limit).alias("orders"),
        amount_value(F.col("total_spend_eur")).alias("spend"),
    )


def web_daily_totals(cleaned: DataFrame) -> DataFrame:
    """Sums per day, country and campaign (NULLs are values); spend is NULL
    when every spend of the group is."""
    return cleaned.groupBy(*WEB_STREAM_KEYS).agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("signups").cast("long").alias("signups"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("spend").cast("decimal(38,6)").alias("spend"),
    )


def store_changed_totals(table_path: str):
    """A micro-batch writer that stores the groups a batch changed.

    Each batch has a folder of its own and never touches an earlier one, so
    a stop at any moment loses nothing: the replay writes the folder anew.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*WEB_STREAM_KEYS, *WEB_STREAM_TOTALS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .parquet(f"{table_path}/load_batch={batch_id}")
        )

    return write


def current_totals(stored: DataFrame) -> DataFrame:
    """The latest totals of every group, from the stored rows of all batches."""
    latest = F.max_by(F.struct(*WEB_STREAM_TOTALS), "load_batch").alias("latest")
    return stored.groupBy(*WEB_STREAM_KEYS).agg(latest).select(*WEB_STREAM_KEYS, "latest.*")


def web_daily_totals_stream(
    raw_web_stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = True,
):
    """Start the query that keeps daily web totals in ``table_path``; read
    them with :func:`current_totals`."""
    totals = web_daily_totals(clean_web_stream_rows(raw_web_stream, rules))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(store_changed_totals(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def lead_rule_check(raw_leads: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per arriving leads row: the values the funnel rules read, and the
    message of the first rule broken (NULL when none is)."""
    checked = raw_leads.select(
        canonical_id(F.col("campaign_id")).alias("campaign_id"),
        day_value(F.col("date")).alias("date"),
        F.col("country_code"),
        count_value(F.col("total_impressions")).alias("impressions"),
        count_value(F.col("total_clicks")).alias("clicks"),
        zero_above_limit(F.col("total_leads"), rules.count_limit).alias("leads"),
        zero_above_limit(F.col("total_fake_leads"), rules.count_limit).alias("fake_leads"),
        F.col("loaded_at"),
        F.struct(*[F.col(c) for c in raw_leads.columns]).alias("_raw"),
    )
    return checked.withColumn(
        "error_message", first_broken_rule(lead_rules("clicks", "impressions", "fake_leads", "leads"))
    )


QUARANTINE_COLUMNS = (
    "campaign_id",
    "date",
    "country_code",
    "impressions",
    "clicks",
    "leads",
    "fake_leads",
    "error_message",
    "loaded_at",
)


def route_by_rules(quarantine_path: str, accepted_path: str):
    """A micro-batch writer: rows breaking a rule go to the quarantine
    table, others unchanged to the accepted table. Each batch has a folder of
    its own in both, which a replay writes anew. Rows go to the files as they
    come, without the sort that partitioned writes need."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.checkpoint(eager=True)
        for rows, path in (
            (checked.where(F.col("error_message").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine_path),
            (checked.where(F.col("error_message").isNull()).select("_raw.*"), accepted_path),
        ):
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .parquet(f"{path}/batch_id={batch_id}")
            )

    return write


def lead_rule_quarantine_stream(
    raw_leads_stream: DataFrame,
    quarantine_path: str,
    accepted_path: str,
    checkpoint_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = True,
):
    """Start the query that splits arriving leads rows by the funnel rules."""
    writer = (
        lead_rule_check(raw_leads_stream, rules)
        .writeStream.foreachBatch(route_by_rules(quarantine_path, accepted_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def keep_new_rows(output_path: str):
    """Handler that stores the rows of a batch that no earlier batch brought.

    Copies are equal in every column (NULL equal to NULL), load time included,
    so only stored rows of the batch's own load days are read. Each batch has
    a folder of its own, which a replay after a stop writes anew.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.to_date("loaded_at")
        new = batch.distinct()
        if batch_id > 0:
            days = [r[0] for r in batch.select(day).distinct().collect()]
            layout = StructType(
                [*batch.schema, StructField("load_batch", LongType()), StructField("load_day", DateType())]
            )
            stored = spark.read.schema(layout).parquet(output_path)
            earlier = stored.where((F.col("load_batch") < batch_id) & F.col("load_day").isin(days))
            new = new.subtract(earlier.select(*batch.columns))
        (
            new.withColumn("load_day", day)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("load_day")
            .parquet(f"{output_path}/load_batch={batch_id}")
        )

    return handle


def dedup_leads_stream(
    raw_leads_stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start the query that keeps the first copy of each delivered row.

    A row is kept however late it first arrives. The stored rows themselves
    tell which copies to drop, so no state grows with the stream.
    """
    writer = raw_leads_stream.writeStream.foreachBatch(keep_new_rows(output_path)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

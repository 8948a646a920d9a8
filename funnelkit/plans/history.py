"""How figures change: by later deliveries, by late rows, over a sales cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.dates import day_value, month_text
from funnelkit.functions.numbers import amount_value, count_value, guarded_ratio, null_as_zero
from funnelkit.operators.rollups import SPEND_TYPE
from funnelkit.plans.staging import valid_leads, valid_orders
from funnelkit.sources.storage import Warehouse

MICROS_PER_DAY = 86_400_000_000

#: What counts as a sale in each staged funnel.
SALES_COLUMNS = {"stg_leads_funnel": "total_pos_lite_deals", "stg_web_orders": "nb_of_valid_order"}


# -- effect of a replacement by date ------------------------------------------------


def _date_totals(staged: DataFrame, sales: str, suffix: str) -> DataFrame:
    return staged.groupBy("date").agg(
        F.count("*").alias(f"rows_{suffix}"),
        F.coalesce(F.sum("total_spend_eur"), F.lit(0)).cast(SPEND_TYPE).alias(f"spend_{suffix}"),
        F.sum(sales).cast("long").alias(f"sales_{suffix}"),
    )


def replace_dates_with_report(warehouse: Warehouse, staged: DataFrame, name: str) -> DataFrame:
    """Replace the dates of ``staged`` in a stored staged funnel, and report.

    Returns one row per date that was written (NULL is one), with the rows,
    spend and sales stored for it before and after, and their change; a
    negative change marks a date that a thinner delivery overwrote.

    The new rows are stored first, so they are staged once, and so are the
    totals from before, which the replacement would otherwise change. Only
    the partitions of the written dates are read.
    """
    warehouse.write(staged, f"{name}_incoming")
    incoming = warehouse.read(f"{name}_incoming", staged.schema)
    # At most one value per calendar day.
    days = [row["date"] for row in incoming.select("date").distinct().collect()]

    def totals(suffix: str) -> DataFrame:
        stored = warehouse.read(name, staged.schema)
        written = F.col("date").isin([d for d in days if d is not None])
        if None in days:
            written = written | F.col("date").isNull()
        return _date_totals(stored.where(written), SALES_COLUMNS[name], suffix)

    before = totals("before")
    warehouse.write(before, f"{name}_before")
    warehouse.replace_partitions(incoming, name, "date")
    known = warehouse.read(f"{name}_before", before.schema).withColumnRenamed("date", "_date")
    both = totals("after").join(known, F.col("date").eqNullSafe(F.col("_date")), "left")
    columns = [F.lit(name).alias("table_name"), F.col("date")]
    for figure, kind in (("rows", "long"), ("spend", SPEND_TYPE), ("sales", "long")):
        old, new = null_as_zero(F.col(f"{figure}_before")), F.col(f"{figure}_after")
        columns += [
            old.cast(kind).alias(f"{figure}_before"),
            new.cast(kind).alias(f"{figure}_after"),
            (new - old).cast(kind).alias(f"{figure}_change"),
        ]
    return both.select(*columns)


# -- growth by late rows ------------------------------------------------------------


def _utc_month(loaded_at: Column) -> Column:
    """Month of a load time in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(loaded_at) / F.lit(MICROS_PER_DAY)).cast("int")
    return month_text(F.date_from_unix_date(day))


def monthly_restatement_history(raw_web: DataFrame, raw_leads: DataFrame) -> DataFrame:
    """What was known of each month at the end of each month of loading.

    One row per month (NULL where a date cannot be read) and load month in
    which rows for it arrived. Figures are running totals over all rows loaded
    so far; ``spend_share`` compares spend with that of the last load month.
    Both extracts are summed per month and load month before they meet, so
    the running totals cover a few rows per month.
    """
    zero = F.lit(0).cast("long")

    def summed(raw: DataFrame, spend: str, leads: Column, sales: Column) -> DataFrame:
        rows = raw.select(
            month_text(day_value(F.col("date"))).alias("month"),
            _utc_month(F.col("loaded_at")).alias("load_month"),
            null_as_zero(amount_value(F.col(spend))).alias("spend"),
            leads.alias("valid_leads"),
            sales.alias("sales"),
        )
        return rows.groupBy("month", "load_month").agg(
            F.count("*").alias("rows_known"), *[F.sum(c).alias(c) for c in ("spend", "valid_leads", "sales")]
        )

    web = summed(raw_web, "total_spend_eur", zero, valid_orders())
    leads = summed(raw_leads, "total_spend", valid_leads()["valid_leads"], count_value(F.col("total_pos_lite_deals")))
    figures = {"rows_known": "long", "spend": SPEND_TYPE, "valid_leads": "long", "sales": "long"}
    loads = web.unionByName(leads).groupBy("month", "load_month").agg(*[F.sum(c).alias(c) for c in figures])
    month = Window.partitionBy("month").orderBy("load_month")
    so_far = month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = loads.select("month", "load_month", *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in figures.items()])
    whole = month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return grown.withColumn("spend_share", guarded_ratio(F.col("spend"), F.last("spend").over(whole)))


# -- conversion over a sales cycle -----------------------------------------------------


def sales_cycle_conversion(daily_leads: DataFrame, latest_day: Column, days: int = 14) -> DataFrame:
    """Deals of the ``days`` after each day per valid lead of the ``days`` up to it.

    ``daily_leads`` holds daily leads totals. One row per campaign (NULL as
    one) and day with rows, all countries together. Windows run over calendar
    days, so days without rows take up their time and count as 0. Where the
    following days are not over by ``latest_day``, deals and rate are NULL.
    A campaign has one row per day, however many raw rows it has.
    """
    per_day = (
        daily_leads.where(F.col("date").isNotNull())
        .groupBy("campaign_id", "date")
        .agg(F.sum("valid_leads").alias("leads"), F.sum("total_pos_lite_deals").alias("deals"))
    )
    calendar = Window.partitionBy("campaign_id").orderBy(F.unix_date("date"))
    leads = F.sum("leads").over(calendar.rangeBetween(1 - days, 0))
    deals = F.coalesce(F.sum("deals").over(calendar.rangeBetween(1, days)), F.lit(0))
    closed = F.date_add("date", days) <= latest_day
    return per_day.select(
        "campaign_id",
        "date",
        leads.cast("long").alias(f"valid_leads_{days}d"),
        F.when(closed, deals).cast("long").alias(f"deals_next_{days}d"),
        F.when(closed, guarded_ratio(deals, leads)).alias("conversion_rate"),
    )

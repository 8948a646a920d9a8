"""Dependency-ordered builds of every stored table.

A build copies the three raw extracts untouched into the base layer,
stages channels, leads and then web orders (which read the staged leads
back from storage), then rebuilds the channel dimension and both facts
from the stored staging.

* A **full refresh** replaces every table in full, so no earlier date
  survives.
* An **incremental** build recopies the raw extracts from the current
  (later) extracts and replaces, in the staged funnels, every stored row of
  each date the new extract holds, keeping other dates; the dimension and
  both facts are then rebuilt from all of the stored staging.

Every step is safe to repeat: it reads only its inputs, never the table it
replaces, and replaces whole tables or whole dates. Each finished step is
appended to a build log in the warehouse, so a run that stopped part way
is resumed by running it again under the same ``run_id``: finished steps
are skipped and the interrupted one is redone from the start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.plans.marts import channel_dimension, daily_performance, monthly_performance
from funnelkit.plans.staging import stage_channels, stage_leads_funnel, stage_web_orders
from funnelkit.schemas import (
    CHANNEL_COLUMNS,
    CHANNEL_DIMENSION,
    DAILY_FACT,
    LEADS_COLUMNS,
    LOAD_TIME_COLUMN,
    MONTHLY_FACT,
    STAGED_CHANNELS,
    STAGED_LEADS,
    STAGED_WEB,
    WEB_COLUMNS,
)
from funnelkit.settings import DEFAULT_RULES, CleaningRules
from funnelkit.sources.readers import conform, read_untouched
from funnelkit.sources.storage import Warehouse

RAW_CHANNELS = "raw_channels"
RAW_LEADS = "raw_leads_funnel"
RAW_WEB = "raw_web_orders"
STG_CHANNELS = "stg_channels"
STG_LEADS = "stg_leads_funnel"
STG_WEB = "stg_web_orders"
DIM_CHANNELS = "dim_channels"
FACT_DAILY = "fct_performance_daily"
FACT_MONTHLY = "fct_performance_monthly"

ALL_TABLES = (
    RAW_CHANNELS,
    RAW_LEADS,
    RAW_WEB,
    STG_CHANNELS,
    STG_LEADS,
    STG_WEB,
    DIM_CHANNELS,
    FACT_DAILY,
    FACT_MONTHLY,
)

BUILD_LOG = "_build_log"


@dataclass(frozen=True)
class Extracts:
    """Locations of the current raw extracts (Parquet)."""

    channels: str
    leads_funnel: str
    web_orders: str


@dataclass(frozen=True)
class Step:
    """One table write of a build."""

    table: str
    run: Callable[[], None]


# The tables that each derived table is built from.
INPUTS = {
    STG_CHANNELS: (RAW_CHANNELS,),
    STG_LEADS: (RAW_LEADS,),
    STG_WEB: (RAW_WEB, STG_LEADS),
    DIM_CHANNELS: (STG_CHANNELS,),
    FACT_DAILY: (STG_WEB, STG_LEADS, DIM_CHANNELS),
    FACT_MONTHLY: (STG_WEB, STG_LEADS),
}


def with_inputs(tables: Iterable[str]) -> set[str]:
    """The tables and everything they are built from."""
    wanted: set[str] = set()
    for table in tables:
        wanted |= {table} | with_inputs(INPUTS.get(table, ()))
    return wanted


class FunnelBuild:
    """Builds the stored tables of one warehouse."""

    def __init__(self, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES):
        self.warehouse = warehouse
        self.rules = rules
        self.spark = warehouse.spark

    # -- reading stored tables -------------------------------------------------

    def staged_channels(self) -> DataFrame:
        return self.warehouse.read(STG_CHANNELS, STAGED_CHANNELS)

    def staged_leads(self) -> DataFrame:
        return self.warehouse.read(STG_LEADS, STAGED_LEADS)

    def staged_web(self) -> DataFrame:
        return self.warehouse.read(STG_WEB, STAGED_WEB)

    def dimension(self) -> DataFrame:
        return self.warehouse.read(DIM_CHANNELS, CHANNEL_DIMENSION)

    def daily(self) -> DataFrame:
        return self.warehouse.read(FACT_DAILY, DAILY_FACT)

    def monthly(self) -> DataFrame:
        return self.warehouse.read(FACT_MONTHLY, MONTHLY_FACT)

    def _raw(self, name: str, columns: Iterable[str], timestamp_columns=(LOAD_TIME_COLUMN,)) -> DataFrame:
        return conform(self.spark.read.parquet(self.warehouse.location(name)), columns, timestamp_columns)

    # -- steps -------------------------------------------------------------------

    def _copy(self, location: str, columns: Iterable[str], table: str) -> None:
        self.warehouse.write(read_untouched(self.spark, location, columns), table)

    def _stage_channels(self) -> None:
        raw = self._raw(RAW_CHANNELS, CHANNEL_COLUMNS, ())
        self.warehouse.write(stage_channels(raw), STG_CHANNELS)

    def _stage_leads(self, incremental: bool) -> None:
        staged = stage_leads_funnel(self._raw(RAW_LEADS, LEADS_COLUMNS), self.rules)
        if incremental:
            self.warehouse.replace_partitions(staged, STG_LEADS, "date")
        else:
            self.warehouse.write(staged, STG_LEADS, partition_by="date")

    def _stage_web(self, incremental: bool) -> None:
        staged = stage_web_orders(self._raw(RAW_WEB, WEB_COLUMNS), self.staged_leads(), self.rules)
        if incremental:
            self.warehouse.replace_partitions(staged, STG_WEB, "date")
        else:
            self.warehouse.write(staged, STG_WEB, partition_by="date")

    def _dimension(self) -> None:
        self.warehouse.write(channel_dimension(self.staged_channels()), DIM_CHANNELS)

    def _daily(self) -> None:
        fact = daily_performance(self.staged_web(), self.staged_leads(), self.dimension())
        self.warehouse.write(fact, FACT_DAILY, partition_by="date")

    def _monthly(self) -> None:
        fact = monthly_performance(self.staged_web(), self.staged_leads())
        self.warehouse.write(fact, FACT_MONTHLY, partition_by="month")

    def plan(self, extracts: Extracts, incremental: bool) -> list[Step]:
        """The ordered steps of a run: leads are staged before web orders,
        the dimension before the daily fact."""
        return [
            Step(RAW_CHANNELS, lambda: self._copy(extracts.channels, CHANNEL_COLUMNS, RAW_CHANNELS)),
            Step(
                RAW_LEADS,
                lambda: self._copy(extracts.leads_funnel, (*LEADS_COLUMNS, LOAD_TIME_COLUMN), RAW_LEADS),
            ),
            Step(
                RAW_WEB,
                lambda: self._copy(extracts.web_orders, (*WEB_COLUMNS, LOAD_TIME_COLUMN), RAW_WEB),
            ),
            Step(STG_CHANNELS, self._stage_channels),
            Step(STG_LEADS, lambda: self._stage_leads(incremental)),
            Step(STG_WEB, lambda: self._stage_web(incremental)),
            Step(DIM_CHANNELS, self._dimension),
            Step(FACT_DAILY, self._daily),
            Step(FACT_MONTHLY, self._monthly),
        ]

    # -- build log ---------------------------------------------------------------

    def finished_steps(self, run_id: str) -> set[str]:
        """Tables already written by run ``run_id``."""
        try:
            log = self.spark.read.parquet(self.warehouse.location(BUILD_LOG))
        except AnalysisException:
            return set()
        rows = log.where(F.col("run_id") == run_id).select("table_name").distinct().collect()
        return {row.table_name for row in rows}

    def record(self, run_id: str, table: str) -> None:
        entry = self.spark.createDataFrame(
            [(run_id, table)], "run_id string, table_name string"
        ).withColumn("finished_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.warehouse.location(BUILD_LOG))

    def execute(self, step: Step, run_id: str) -> None:
        step.run()
        self.record(run_id, step.table)

    def run(
        self,
        extracts: Extracts,
        incremental: bool = False,
        run_id: str | None = None,
        tables: Iterable[str] = ALL_TABLES,
    ) -> str:
        """Run (or resume) a build; returns its run id.

        Only ``tables`` and what they are built from are written, by default
        every table.

        Passing the ``run_id`` of a stopped run skips its finished steps
        and redoes the rest, so the tables end as after one uninterrupted
        run; a run that already finished changes nothing.
        """
        run_id = run_id or uuid.uuid4().hex
        due = with_inputs(tables) - self.finished_steps(run_id)
        for step in self.plan(extracts, incremental):
            if step.table in due:
                self.execute(step, run_id)
        return run_id

    def row_counts(self) -> DataFrame:
        """Row count of every stored table, as (table_name, row_count)."""
        counts = [(name, self.warehouse.row_count(name)) for name in ALL_TABLES]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

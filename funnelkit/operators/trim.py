"""Repeated outlier trimming with a configurable threshold.

Per group, values above ``factor`` times the mean of the values still kept
are removed, round after round, until a round removes nothing. Removing the
largest values only lowers the mean, so the kept values of every round are
exactly those at or below the last threshold. The rounds therefore run on a
histogram of (group, value, count): it is built in one aggregation, its
size is bounded by the number of distinct values rather than rows, and
each round is one aggregation over it for the groups still trimming.

The per-group state (one row per group) is cached round by round and
checkpointed every few rounds, so a round is a single job and a lost
executor replays at most a few rounds.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.settings import DEFAULT_RULES

# Rounds between checkpoints of the trimming state.
CHECKPOINT_EVERY = 8


def iterative_trim(
    df: DataFrame,
    group: str,
    value: str,
    factor: float = DEFAULT_RULES.mean_factor,
) -> DataFrame:
    """Trim ``value`` (a decimal column; NULLs left out) per ``group`` (NULL
    is one group).

    Returns per group: ``rounds`` (including the last, which removes
    nothing), ``final_mean`` (mean of the last round; NULL when a round
    kept no value), ``threshold`` (``factor`` x final mean), and the
    ``kept`` and ``removed`` value counts.
    """
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count("*").alias("_n"))
        .checkpoint(eager=True)
    )
    # Per group: the threshold of its last round (NULL keeps everything),
    # the count and mean that round kept, rounds done, and whether the
    # group has settled.
    state = (
        hist.groupBy(group)
        .agg(F.sum("_n").alias("_total"))
        .select(
            group,
            "_total",
            F.lit(None).cast("double").alias("_threshold"),
            F.lit(None).cast("long").alias("_kept"),
            F.lit(None).cast("double").alias("_mean"),
            F.lit(0).alias("_rounds"),
            F.lit(False).alias("_done"),
        )
        .checkpoint(eager=True)
    )
    previous = None
    for round_number in itertools.count(1):
        # One pass over the histogram joined to its group's state (constant
        # per group): the state is read once per round.
        rows = hist.join(
            state.withColumnRenamed(group, "_group"), F.col(group).eqNullSafe(F.col("_group"))
        )
        kept_now = ~F.col("_done") & (
            F.col("_threshold").isNull() | (F.col(value).cast("double") <= F.col("_threshold"))
        )
        joined = rows.groupBy(F.col("_group").alias(group)).agg(
            *[F.first(c).alias(c) for c in ("_total", "_threshold", "_kept", "_mean", "_rounds", "_done")],
            F.sum(F.when(kept_now, F.col("_n")).otherwise(F.lit(0))).alias("_count"),
            F.sum(F.when(kept_now, F.col(value).cast("decimal(38,6)") * F.col("_n"))).alias("_sum"),
        )
        count = F.col("_count").cast("long")
        mean = F.when(count > 0, F.col("_sum").cast("double") / count)
        # The previous round removed nothing, so it was the last one.
        settled = ~F.col("_done") & F.col("_kept").isNotNull() & (count == F.col("_kept"))
        # This round kept nothing: it removes nothing and is the last one.
        emptied = ~F.col("_done") & ~settled & (count == 0)
        going_on = ~F.col("_done") & ~settled & ~emptied
        state = joined.select(
            group,
            "_total",
            F.when(going_on, mean * F.lit(factor)).otherwise(F.col("_threshold")).alias("_threshold"),
            F.when(going_on, count).when(emptied, F.lit(0)).otherwise(F.col("_kept")).alias("_kept"),
            F.when(going_on | emptied, mean).otherwise(F.col("_mean")).alias("_mean"),
            F.when(going_on | emptied, F.col("_rounds") + 1).otherwise(F.col("_rounds")).alias("_rounds"),
            (F.col("_done") | settled | emptied).alias("_done"),
        )
        if round_number % CHECKPOINT_EVERY == 0:
            state = state.checkpoint(eager=True)
        else:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
        remaining = state.where(~F.col("_done")).count()
        if previous is not None:
            previous.unpersist()
        previous = state
        if remaining == 0:
            break

    result = state.select(
        group,
        F.col("_rounds").cast("int").alias("rounds"),
        F.col("_mean").alias("final_mean"),
        (F.col("_mean") * F.lit(factor)).alias("threshold"),
        F.col("_kept").cast("long").alias("kept"),
        (F.col("_total") - F.col("_kept")).cast("long").alias("removed"),
    ).checkpoint(eager=True)
    state.unpersist()
    return result

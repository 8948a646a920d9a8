"""Bounded-error estimates and per-group statistics.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries: each executor builds a fixed-size sketch per group and
only sketches are shuffled, so the cost per group does not grow with its
row count even for a group holding a third of the data. The regression is
a single pass of moment sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps a
# 5% error bound more than four standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1/10000 of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(
    df: DataFrame, group: str, value: str, name: str, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``group``."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_quantiles_per_group(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[tuple[str, float]],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact count ``n`` and approximate quantiles of non-NULL ``value``
    per ``group``; each quantile is a value observed in the group."""
    values = df.where(F.col(value).isNotNull()).withColumn(value, F.col(value).cast("double"))
    summary = values.groupBy(group).agg(
        F.count("*").cast("long").alias("n"),
        F.percentile_approx(value, [q for _, q in quantiles], accuracy).alias("_q"),
    )
    return summary.select(
        group,
        "n",
        *[F.col("_q")[i].cast("double").alias(name) for i, (name, _) in enumerate(quantiles)],
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "est_rows") -> DataFrame:
    """Keys carrying at least ``min_share`` of all rows, with their row counts.

    Rows are counted per key with partial aggregation, which already
    reduces every executor's rows to one count per key before the shuffle;
    the result is exact, so it is within any error bound, and no second pass
    is needed to verify sketch candidates. NULL keys are left out of the
    report but counted in the total.
    """
    total = df.select(F.count("*")).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name))
    return counts.where(F.col(name) >= total * F.lit(min_share)).select(
        key, F.col(name).cast("long").alias(name)
    )


def least_squares_per_group(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` per group.

    Only groups with at least two distinct ``x`` values are fitted. ``r2`` is
    1 - residual / total sum of squares, NULL when every ``y`` is equal.
    Computed from population moments in one aggregation.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    moments = df.groupBy(group).agg(
        F.count("*").cast("long").alias("n"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.avg(xd).alias("_xbar"),
        F.avg(yd).alias("_ybar"),
        F.var_pop(xd).alias("_sxx"),
        F.var_pop(yd).alias("_syy"),
        F.covar_pop(xd, yd).alias("_sxy"),
    )
    slope: Column = F.col("_sxy") / F.col("_sxx")
    return (
        moments.where(F.col("_xmin") < F.col("_xmax"))
        .select(
            group,
            "n",
            slope.alias("slope"),
            (F.col("_ybar") - slope * F.col("_xbar")).alias("intercept"),
            F.when(
                F.col("_syy") > 0,
                F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")),
            ).alias("r2"),
        )
    )

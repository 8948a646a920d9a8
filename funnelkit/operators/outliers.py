"""Outlier rules for the pre-aggregated funnel counts.

Staging knows two rules. The limit rule zeroes a count whose raw value
exceeds a fixed limit. The mean rule replaces a count above a multiple of its
whole-extract mean by the rounded mean, and can also be used just to flag
such rows. :func:`apply_rules` takes any other set of rules as data, with
means over the whole extract or per group.

The whole-extract means are one aggregation over the extract: every mean
comes out of the same pass with partial aggregation on each executor, and
the per-row rules read them as constants. No row is moved to one partition
to compute them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.aside import read_aside
from funnelkit.functions.numbers import count_value, measure_value, plain_count
from funnelkit.settings import DEFAULT_RULES


def column_means(df: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    """Whole-table mean of each column's numeric reading, as constants.

    The mean is taken over every row whose raw value is not NULL; junk
    text counts as 0 and negatives as they are. The sum is exact and is
    divided as a double. A column with no value has a NULL mean.

    All means come from one aggregation pass (partial sums on every
    executor, one small merge); the single row of results is then used as
    literals, so the per-row rules scan the table once more and no more.
    """
    columns = list(columns)
    if not columns:
        return {}
    row = df.agg(*[mean_value(F.col(name)).alias(name) for name in columns]).first()
    return {name: F.lit(row[name]).cast("double") for name in columns}


def above(col: Column, threshold: Column) -> Column:
    """Whether a raw count reads above the threshold; never where that is NULL.

    A count too large to be read (text that is there, without a value or a
    minus sign) exceeds any threshold. Plain numbers are compared as they
    are, and only other texts are read by their numeric prefix.
    """

    def odd_text_above(text: Column) -> Column:
        too_large = threshold.isNotNull() & text.isNotNull() & ~F.ltrim(text).startswith("-")
        return F.coalesce(measure_value(text).cast("double") > threshold, too_large)

    plain = plain_count(col)
    return F.when(plain.isNotNull(), plain > threshold).when(col.isNotNull(), read_aside(col, odd_text_above))


def replace_above(col: Column, threshold: Column, replacement: Column) -> Column:
    """``replacement`` where a raw count reads above the threshold, otherwise
    its leading-digit count. Equality keeps the value."""
    return F.when(above(col, threshold), replacement).otherwise(count_value(col)).cast("long")


def replace_above_mean(
    col: Column, mean: Column, factor: float = DEFAULT_RULES.mean_factor
) -> Column:
    """Mean rule: above ``factor`` x mean gives the mean, rounded half away
    from zero."""
    return replace_above(col, mean * F.lit(factor), F.round(mean).cast("long"))


def flag_above_mean(col: Column, mean: Column, factor: float = DEFAULT_RULES.mean_factor) -> Column:
    """1 where the mean rule would fire, else 0 (NULL raw gives 0)."""
    return F.when(above(col, mean * F.lit(factor)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def zero_above_limit(col: Column, limit: int = DEFAULT_RULES.count_limit) -> Column:
    """Limit rule: a raw value reading above ``limit`` gives 0, not the limit."""
    return replace_above(col, F.lit(limit), F.lit(0))


def apply_mean_rule(
    df: DataFrame, columns: Iterable[str], factor: float = DEFAULT_RULES.mean_factor
) -> DataFrame:
    """Replace each listed raw count column by its mean-rule value."""
    columns = list(columns)
    means = column_means(df, columns)
    return df.withColumns(
        {name: replace_above_mean(F.col(name), means[name], factor) for name in columns}
    )


def apply_limit_rule(
    df: DataFrame, columns: Iterable[str], limit: int = DEFAULT_RULES.count_limit
) -> DataFrame:
    """Replace each listed raw count column by its limit-rule value."""
    return df.withColumns({name: zero_above_limit(F.col(name), limit) for name in columns})


def add_mean_flags(
    df: DataFrame, columns: Iterable[str], factor: float = DEFAULT_RULES.mean_factor
) -> DataFrame:
    """Add ``is_outlier_<column>`` flags for the listed raw count columns."""
    columns = list(columns)
    means = column_means(df, columns)
    return df.withColumns(
        {f"is_outlier_{name}": flag_above_mean(F.col(name), means[name], factor) for name in columns}
    )


@dataclass(frozen=True)
class LimitRule:
    """Counts of ``column`` above ``limit`` become ``replacement``."""

    column: str
    limit: float
    replacement: int = 0


@dataclass(frozen=True)
class MeanRule:
    """Counts of ``column`` above ``factor`` times their mean become that mean,
    rounded half away from zero. The mean is taken over the rows with equal
    ``scope`` columns (NULL as a value), or over all rows."""

    column: str
    factor: float
    scope: tuple[str, ...] = ()


OutlierRule = LimitRule | MeanRule

#: Groups whose means are sent to every executor; more are joined by a shuffle.
BROADCAST_GROUPS = 100_000


def mean_value(col: Column) -> Column:
    """Mean of a raw count's numeric reading in an aggregation: exact sum,
    divided in double; NULL without any value."""
    total, n = F.sum(measure_value(col)), F.count(measure_value(col))
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def _with_group_means(df: DataFrame, scope: Sequence[str], columns: Iterable[str]) -> DataFrame:
    """Add ``_mean_<column>`` over the rows with equal ``scope`` columns."""
    means = df.groupBy(*[F.col(c).alias(f"_of_{c}") for c in scope]).agg(
        *[mean_value(F.col(c)).alias(f"_mean_{c}") for c in columns]
    )
    means = means.checkpoint(eager=True)
    if means.count() <= BROADCAST_GROUPS:
        means = F.broadcast(means)
    same = F.lit(True)
    for c in scope:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return df.join(means, same, "left").drop(*[f"_of_{c}" for c in scope])


def apply_rules(
    df: DataFrame, columns: Sequence[str], rules: Iterable[OutlierRule], fired: str = "rules_fired"
) -> DataFrame:
    """Clean the raw count ``columns`` under a set of rules.

    Every column has at most one rule; one without a rule gives its
    leading-digit count. ``fired`` counts the values of a row that a rule
    replaced. A rule for a column that is not among ``columns``, a second rule
    for a column and an unknown scope column are errors.
    """
    by_column: dict[str, OutlierRule] = {}
    for rule in rules:
        if rule.column not in columns:
            raise ValueError(f"outlier rule for unknown column {rule.column!r}; known: {list(columns)}")
        if rule.column in by_column:
            raise ValueError(f"more than one outlier rule for column {rule.column!r}")
        missing = set(getattr(rule, "scope", ())) - (set(df.columns) - set(columns))
        if missing:
            raise ValueError(f"outlier rule for {rule.column!r} has unknown scope columns {sorted(missing)}")
        by_column[rule.column] = rule

    scopes: dict[tuple[str, ...], list[str]] = {}
    for rule in by_column.values():
        if isinstance(rule, MeanRule):
            scopes.setdefault(rule.scope, []).append(rule.column)
    means = column_means(df, scopes.pop((), []))
    grouped = df
    for scope, names in scopes.items():
        grouped = _with_group_means(grouped, scope, names)

    values, hits = {}, F.lit(0)
    for name in columns:
        rule = by_column.get(name)
        if rule is None:
            values[name] = count_value(F.col(name))
            continue
        if isinstance(rule, LimitRule):
            threshold, replacement = F.lit(rule.limit), F.lit(rule.replacement)
        else:
            mean = means.get(name, F.col(f"_mean_{name}"))
            threshold, replacement = mean * F.lit(rule.factor), F.round(mean).cast("long")
        values[name] = replace_above(F.col(name), threshold, replacement)
        hits = hits + F.when(above(F.col(name), threshold), F.lit(1)).otherwise(F.lit(0))
    kept = [c for c in df.columns if c not in columns]
    return grouped.select(*kept, *[v.alias(n) for n, v in values.items()], hits.cast("int").alias(fired))

"""Text quality scored by a sparse ensemble of learned rules.

Every document is measured by a few statistics. Shallow decision trees
learn from labelled documents which thresholds matter; each path from a
tree's root to one of its nodes is a rule, a conjunction of thresholds. A
logistic regression with an L1 penalty (lasso) then weighs the rules and
drops most of them. What is left is compiled into one Spark column, so
scoring a corpus is a plain projection without Python.

Trees and weights are fitted by distributed jobs over all labelled rows.
Only the rules themselves reach the driver, and their number depends on the
settings alone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import stored, text_of, words_of

#: One threshold of a rule: a statistic, whether it must lie above, and the bound.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class EnsembleSettings:
    """How many rules are learned, and how readily they are dropped.

    trees, depth: at most ``trees * (2 ** (depth + 1) - 2)`` rules are weighed.
    penalty: strength of the L1 penalty; a larger one keeps fewer rules.
    """

    trees: int = 12
    depth: int = 3
    penalty: float = 0.002
    iterations: int = 60
    seed: int = 7


def _logit(share: float) -> float:
    return log(share / (1 - share))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0)).cast("double")


def statistics(text: Column) -> dict[str, Column]:
    """What a document is measured by; all are 0 for an empty text.

    Shares are of characters, words or lines, so that they do not depend on
    the length of a text.
    """
    words, lines = words_of(text), F.split(text, "\n")
    n_chars, n_words, n_lines = F.length(text), F.size(words), F.size(lines)

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "n_words": n_words.cast("double"),
        "word_chars": _share(F.length(F.regexp_replace(text, r"\s+", "")), n_words),
        "distinct_words": _share(F.size(F.array_distinct(words)), n_words),
        "upper_case": _share(count(r"\p{Lu}"), n_chars),
        "digits": _share(count(r"[0-9]"), n_chars),
        "symbols": _share(count(r"[#*$%&|<>{}\[\]\\^~=_@+/]"), n_chars),
        "exclamations": _share(count(r"[!?]"), n_chars),
        "sentence_ends": _share(count(r"[.!?](?=\s|\z)"), n_words),
        "distinct_lines": _share(F.size(F.array_distinct(lines)), n_lines),
        "line_words": _share(n_words, n_lines),
    }


def conjunction(rule: Sequence[Condition]) -> Column:
    """A rule as a condition over the columns of :func:`statistics`."""
    tests = [F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in rule]
    return reduce(lambda a, b: a & b, tests)


_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


def tree_paths(tree: str, names: Sequence[str]) -> list[tuple[Condition, ...]]:
    """All paths of a printed decision tree from its root to another node.

    Each line of the print is one branch, indented by its depth. Thresholds
    on the same statistic and side are merged into the narrower one.
    """
    paths, open_branches = [], []
    for indent, feature, sign, bound in _BRANCH.findall(tree):
        open_branches = [b for b in open_branches if b[0] < len(indent)]
        open_branches.append((len(indent), names[int(feature)], sign == ">", float(bound)))
        narrowest: dict[tuple[str, bool], float] = {}
        for _, name, above, value in open_branches:
            known = narrowest.get((name, above), value)
            narrowest[name, above] = max(known, value) if above else min(known, value)
        paths.append(tuple(sorted((name, above, value) for (name, above), value in narrowest.items())))
    return paths


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``intercept`` is the score's logit where none holds."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self) -> Column:
        """Probability of label 1, over the columns of :func:`statistics`."""
        logit = F.lit(self.intercept)
        for rule, weight in self.rules:
            logit = logit + F.when(conjunction(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def learned(measured: DataFrame, label: str, settings: EnsembleSettings = EnsembleSettings()) -> RuleEnsemble:
    """Learn an ensemble from rows with statistics and a ``label`` of 0 or 1.

    Rows with another or no label are left out. Without rows of both labels
    there is nothing to tell apart: the ensemble then has no rules and gives
    every text the smoothed share of label 1 (0.5 where there are no rows).
    """
    names = list(statistics(F.lit("")))
    rows = measured.where(F.col(label).isin(0, 1)).select(*names, F.col(label).cast("double").alias("_label"))
    counts = {r["_label"]: r["count"] for r in rows.groupBy("_label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleEnsemble(_logit((good + 1) / (good + bad + 2)))

    vectors = VectorAssembler(inputCols=names, outputCol="_values").transform(rows)
    forest = RandomForestClassifier(
        featuresCol="_values",
        labelCol="_label",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy="onethird",
        seed=settings.seed,
    ).fit(vectors)
    found = {path for tree in forest.trees for path in tree_paths(tree.toDebugString, names)}
    rules = sorted(found)
    if not rules:
        return RuleEnsemble(_logit(good / (good + bad)))

    held = rows.select("_label", *[conjunction(r).cast("double").alias(f"_rule{i}") for i, r in enumerate(rules)])
    marks = VectorAssembler(inputCols=held.columns[1:], outputCol="_rules").transform(held)
    weighed = LogisticRegression(
        featuresCol="_rules",
        labelCol="_label",
        elasticNetParam=1.0,
        regParam=settings.penalty,
        maxIter=settings.iterations,
    ).fit(marks.select("_label", "_rules"))
    weights = [float(w) for w in weighed.coefficients]
    return RuleEnsemble(float(weighed.intercept), tuple((r, w) for r, w in zip(rules, weights) if w))


def scored(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    label: str = "quality",
    settings: EnsembleSettings = EnsembleSettings(),
) -> DataFrame:
    """Score every document: id, held_out and score (0 to 1, higher is better).

    ``labels`` marks some documents by ``id_col`` with ``label`` 0 or 1. Rows
    for which ``held_out`` is true are never learned from; a null counts as
    true. Only the text enters a score. A null text counts as empty, and
    repeated documents are scored each; other columns are ignored.
    """
    text = text_of()
    measured = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(held_out, F.lit(True)).alias("held_out"),
            F.struct(*[value.alias(name) for name, value in statistics(text).items()]).alias("measures"),
        ),
        "text-statistics",
    )
    marks = labels.select(F.col(id_col).alias("id"), F.col(label).alias("_mark"))
    training = measured.where(~F.col("held_out")).join(marks, "id").select("measures.*", "_mark")
    ensemble = learned(stored(training, "quality-training"), "_mark", settings)
    return measured.select("id", "held_out", "measures.*").select("id", "held_out", ensemble.score().alias("score"))

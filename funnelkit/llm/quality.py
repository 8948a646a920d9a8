"""Quality rules for documents, tightened for hosts that mostly fail them.

Every document is measured by built-in functions. Failures are counted per
host, each host's failure rate is shrunk towards the rate that is usual
among hosts (a beta prior fitted to all hosts), and the verdict on the host
is joined back to its documents: on a host that mostly fails, a document
must pass the soft rules too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import stored, text_of, words_of

BLANKS = "\t\n\x0b\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A document always fails below ``min_words`` words or when more than
    ``max_repeat_percent`` percent of its words stand in repeated
    three-word windows. It fails softly with more than ``max_symbol_percent``
    symbols or ``max_dup_line_percent`` repeated lines per hundred words.
    A host is poor when its shrunk failure rate exceeds ``poor_host_rate``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 20
    max_dup_line_percent: int = 5
    poor_host_rate: float = 0.5


def measured(docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry`` of the document, else all) and its five
    measures.

    A null text counts as empty: all measures are 0. One row per input row.
    """
    row = F.struct(*(carry or ["*"])).alias("row")
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, BLANKS, " ")) != "")
    split = docs.select(row, text_of().alias("_text")).select(
        "row",
        words_of(text).alias("_words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")))
        .cast("long")
        .alias("n_symbols"),
        lines.alias("_lines"),
    )
    hashed = split.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    windows = hashed.withColumn(
        "_windows",
        F.transform(
            F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ),
    )
    # Equal windows are neighbours once sorted; texts without any skip this.
    ordered = windows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(
                F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
            ),
        ),
    )
    twice = F.filter(
        "_sorted",
        lambda x, i: (F.get("_sorted", i - 1)["h"] == x["h"]).eqNullSafe(True)
        | (F.get("_sorted", i + 1)["h"] == x["h"]).eqNullSafe(True),
    )
    # Each repeated window adds the words that the one before it left uncovered.
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda acc, at: F.struct(
            at.alias("last"),
            (acc["words"] + F.least(F.lit(3), at - acc["last"])).alias("words"),
        ),
        lambda acc: acc["words"],
    )
    return ordered.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed(rules: QualityRules) -> Column:
    return (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )


def soft_failed(rules: QualityRules) -> Column:
    return (100 * F.col("n_symbols") > rules.max_symbol_percent * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_words")
    )


def host_verdicts(measures: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and ``poor``.

    The prior is the beta distribution with the mean and variance of the
    hosts' own rates (weighted by documents). Where hosts do not differ more
    than chance explains, the prior outweighs any single host.
    """
    hosts = measures.groupBy(F.col(f"row.{host}").alias("host")).agg(
        F.count("*").alias("documents"),
        F.sum((base_failed(rules) | soft_failed(rules)).cast("long")).alias("failures"),
    ).checkpoint()
    rate = F.col("failures") / F.col("documents")
    total = hosts.agg(
        F.sum("documents").alias("n"),
        F.sum("failures").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("documents") * rate * rate).alias("squares"),
    ).first()
    n = total["n"] or 0
    mean = min(max(total["failed"] / n, 1e-6), 1 - 1e-6) if n else 0.5
    # Variance between hosts beyond what drawing that many documents gives.
    chance = mean * (1 - mean)
    between = (total["squares"] / n - mean * mean - chance * total["hosts"] / n) if n else 0.0
    strength = chance / max(between, 1e-6) - 1
    strength = max(strength, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select(
        "*", shrunk.alias("failure_rate"), (shrunk > rules.poor_host_rate).alias("poor")
    )


def judged(
    docs: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``row``, the five measures, ``base_failed``, ``host_failure_rate`` and
    ``kept`` for every document.

    ``row`` holds the document's columns (only ``carry`` where given, which
    must name ``host``), so their names cannot clash with the measures. Texts
    are read once: the measures are stored, and the hosts are judged from
    them. Documents without a host form a host of their own. Repeated rows
    are judged one by one; an empty table gives an empty result.
    """
    measures = stored(measured(docs, carry), "quality")
    hosts = host_verdicts(measures, host, rules).select("host", "failure_rate", "poor")
    return (
        measures.join(hosts, F.col(f"row.{host}").eqNullSafe(F.col("host")), "left")
        .withColumn("base_failed", base_failed(rules))
        .select(
            "row",
            *MEASURES,
            "base_failed",
            F.col("failure_rate").alias("host_failure_rate"),
            (~F.col("base_failed") & ~(F.coalesce("poor", F.lit(False)) & soft_failed(rules))).alias(
                "kept"
            ),
        )
    )


def kept_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judged(docs, host, rules).where("kept").select("row.*")

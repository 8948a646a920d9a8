"""Verdicts on page addresses, by host rules and by the words in them.

Names of hosts are written without blanks (``cheapflights``). They are split
into the most probable words (Viterbi search over word frequencies taken
from the pages' visible texts). A multinomial naive Bayes model over the words of
host and path, trained on the pages that the rules decide, then judges the
pages that no rule fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import share_package, stored

LONGEST_WORD = 20
#: What a page does not show: scripts, styles, comments, tags and entities.
HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1[^>]*>|\z)|<!--.*?(?:-->|\z)|<[^>]*>|&#?[a-z0-9]+;"
#: Words are counted under this many numbers, so that the model has a fixed size.
FEATURES = 1 << 16


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for a host, its subdomains and all paths that start so."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Where rules overlap, the longest decides.
RULES = (
    HostRule("allow", "org"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)


def parsed(pages: DataFrame, url: str = "url") -> DataFrame:
    """The pages as ``row``, with ``host`` (A-Z lower-cased) and ``path``.
    Both are empty for a null address and one without ``://``."""
    address = F.coalesce(F.col(url), F.lit(""))
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(address, shape, 1), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(address, shape, 2)
    return pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))


def _fitting(rules: tuple[HostRule, ...], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        found = F.when(fits & F.startswith("path", F.lit(rule.path)), F.lit(value(rule))).otherwise(found)
    return found


def word_frequencies(pages: DataFrame, html: str = "html") -> DataFrame:
    """``word`` and ``n`` over the visible texts of all pages."""
    shown = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), HIDDEN, " ")
    words = pages.select(F.explode(F.regexp_extract_all(F.lower(shown), F.lit("[a-z]{2,}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _best_split(name: str, words: list[tuple[int, int, float]], unknown: float) -> list[str]:
    """The most probable words of a name; letters in no word stand alone."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, score in words:
        ending.setdefault(end, []).append((start, score))
    best, come_from = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + unknown, end - 1)]
        options += [(best[start] + score, start) for start, score in ending.get(end, [])]
        score, start = max(options)
        best.append(score)
        come_from.append(start)
    out, end = [], len(name)
    while end:
        out.append(name[come_from[end] : end])
        end = come_from[end]
    return out[::-1]


def segmented(hosts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``host`` and its ``words``, for distinct hosts.

    Each name's substrings are joined to the word frequencies, so neither the
    dictionary nor the hosts must fit into one task.
    """
    total = frequencies.agg(F.sum("n")).first()[0] or 1
    unknown = -math.log(total) * 2
    names = hosts.select(
        "host", F.posexplode(F.regexp_extract_all("host", F.lit("[a-z]+|[^a-z.-]+"), F.lit(0))).alias("place", "name")
    )
    distinct = names.select("name").distinct()
    longest = F.least(F.length("name") - F.col("start"), F.lit(LONGEST_WORD))
    parts = (
        distinct.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
        .where(F.length("name") - F.col("start") >= 2)
        .select("name", "start", F.explode(F.sequence(F.lit(2), longest)).alias("size"))
        .withColumn("word", F.substring("name", F.col("start") + 1, F.col("size")))
    )
    known = (
        parts.join(frequencies, "word")
        .groupBy("name")
        .agg(
            F.collect_list(
                F.struct("start", (F.col("start") + F.col("size")).alias("end"), F.log(F.col("n") / total).alias("score"))
            ).alias("known")
        )
    )

    @F.pandas_udf("array<string>")
    def split(names_: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _best_split(name, [] if k is None else [(w["start"], w["end"], w["score"]) for w in k], unknown)
                for name, k in zip(names_, found, strict=True)
            ]
        )

    split_names = distinct.join(known, "name", "left").select("name", split("name", "known").alias("words"))
    return (
        names.join(split_names, "name")
        .groupBy("host")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("place", "words"))), lambda x: x["words"])).alias("words"))
    )


def judged(pages: DataFrame, rules: tuple[HostRule, ...] = RULES) -> DataFrame:
    """``row``, ``host``, ``path``, ``rule`` (null where none fits),
    ``block_score`` and ``verdict`` (``allow`` or ``block``) for every page.

    ``block_score`` is the log-odds of ``block``; the verdict follows it where
    no rule fits, and is ``allow`` at zero, for empty addresses and when the
    rules decide no page. Repeated rows are judged each.
    """
    share_package(pages.sparkSession)
    addresses = parsed(pages).select(
        "*", _fitting(rules, lambda r: r.name).alias("rule"), _fitting(rules, lambda r: r.verdict).alias("decided")
    )
    hosts = stored(
        segmented(addresses.select("host").distinct(), word_frequencies(pages)), "hosts"
    ).withColumnRenamed("host", "of")
    # A number in a path says little; that there is one may say something.
    path_words = F.regexp_extract_all(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), F.lit("[^/._-]+"), F.lit(0))
    words = F.concat(
        F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host:"), w)),
        F.transform(path_words, lambda w: F.concat(F.lit("path:"), w)),
    )
    featured = addresses.join(hosts, F.col("host") == F.col("of"), "left").withColumn(
        "features", F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int"))
    )
    labelled = featured.where("decided is not null")
    counts = labelled.select("decided", F.explode("features").alias("f")).groupBy("decided", "f").count().toPandas()
    classes = {r["decided"]: r["count"] for r in labelled.groupBy("decided").count().collect()}
    seen = {}
    for verdict in ("allow", "block"):
        own = counts[counts["decided"] == verdict]
        n = np.ones(FEATURES)
        n[own["f"].to_numpy(int)] += own["count"]
        seen[verdict] = np.log(n / n.sum())
    weights = seen["block"] - seen["allow"] if len(classes) == 2 else np.zeros(FEATURES)
    prior = math.log(classes["block"] / classes["allow"]) if len(classes) == 2 else 0.0

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for features in batches:
            yield pd.Series([prior + float(weights[f].sum()) if len(f) else 0.0 for f in features])

    blocked = F.when(F.col("block_score") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return featured.withColumn("block_score", score("features")).select(
        "row", "host", "path", "rule", "block_score", F.coalesce("decided", blocked).alias("verdict")
    )

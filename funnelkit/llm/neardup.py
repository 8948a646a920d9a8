"""Groups of near-duplicate texts, by weighted minwise hashing.

Texts are sets of word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws samples on which two texts agree as often as their
weighted Jaccard similarity says; texts that agree on a whole band of
samples become candidates, and candidates are verified on their shingles.

A crowded band is not expanded into all its pairs. Each text is compared
with the band's most central text first. Texts that the centres leave apart
are compared only with those that share one of their rarest shingles, which
similar texts must, and never within a group that already hangs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.bytesets import BASE, blocks, mixed, word_shingles
from funnelkit.llm.common import for_now, share_package, shuffles_cleared, stored, text_of
from funnelkit.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of samples: at a similarity of 0.8, 99.98 % of pairs share a band.
BANDS, ROWS = 16, 4
#: Counters for document frequencies. A shingle's share of the documents is
#: overstated by about (words per text / counters), whatever the corpus size.
COUNTERS = 1 << 16
#: Ratio between the bounds of neighbouring classes of total weight.
CLASS_STEP = 1.02
#: Bytes of text sampled together: their shingles stay in the processor's cache.
SAMPLED_BYTES = 1 << 18


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode() for t in texts]


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of a shingle by its counter: sqrt(1 + ln(documents / frequency)).

    The frequencies count all documents. Only the counters, a fixed number,
    reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        documents = 0
        for batch in batches:
            texts = _encoded(batch["text"])
            documents += len(texts)
            for a, b in blocks(texts, SAMPLED_BYTES):
                _, found, _ = word_shingles(texts[a:b], SHINGLE_WORDS)
                counts += np.bincount(found % COUNTERS, minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})
        yield pd.DataFrame({"counter": [-1], "n": [documents]})

    share_package(docs.sparkSession)
    sums = docs.select(text_of().alias("text")).mapInPandas(count, "counter long, n long")
    found = sums.groupBy("counter").agg(F.sum("n").alias("n")).toPandas().set_index("counter")["n"]
    documents = max(int(found.get(-1, 1)), 1)
    frequency = found.reindex(range(COUNTERS), fill_value=1).clip(1, documents).to_numpy()
    return np.sqrt(1 + np.log(documents / frequency)).astype(np.float32)


@cache
def _gamma_quantiles(bits: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the middle of each bin."""
    u = (np.arange(1 << bits) + 0.5) / (1 << bits)
    x = np.sqrt(2 * u) + u
    for _ in range(60):  # Newton steps on 1 - (1 + x) exp(-x) = u
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - u) / (x * np.exp(-x)), x / 4)
    return x.astype(np.float32)


@cache
def _log_quantiles(bits: int) -> np.ndarray:
    return np.log(_gamma_quantiles(bits))


def samples(shingles: np.ndarray, log_weights: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Sample ``k`` of each text: the least hash value over its shingles.

    A shingle draws r, c ~ Gamma(2, 1) and b ~ U(0, 1) from its own hash. Its
    weight w is quantized to ln y = r * (floor(ln w / r + b) - b), and its
    value is ln a = ln c - ln y - r. Equal values mean that the same shingle
    with the same quantized weight was drawn.
    """
    z = mixed(shingles + np.uint64((k + 1) * BASE % (1 << 64)))
    r = _gamma_quantiles(14)[z >> np.uint64(50)]
    b = ((z >> np.uint64(36)) & np.uint64(0x3FFF)).astype(np.float32) / np.float32(1 << 14)
    c = _log_quantiles(20)[(z >> np.uint64(8)) & np.uint64(0xFFFFF)]
    value = c - r * (np.floor(log_weights / r + b) - b) - r
    return np.minimum.reduceat(value, first)


def _band_hashes(texts: list[bytes], weights: np.ndarray) -> list[np.ndarray]:
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
    for a, b in blocks(texts, SAMPLED_BYTES):
        of, found, count = word_shingles(texts[a:b], SHINGLE_WORDS)
        if not len(of):
            continue
        log_weights = np.log(weights[found % COUNTERS] * count.astype(np.float32))
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        bands = np.zeros((len(first), BANDS), np.uint64)
        for k in range(BANDS * ROWS):
            drawn = samples(found, log_weights, first, k).view(np.uint32)
            band = bands[:, k // ROWS]
            band[:] = mixed(band * np.uint64(BASE) + drawn)
        for row, text in enumerate(of[first]):
            out[a + text] = bands[row].view(np.int64)
    return out


def similarities(left: list[bytes], right: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair, by counts and by TF-IDF."""
    n = len(left)
    out = np.zeros((n, 2))
    both = [t for pair in zip(left, right, strict=True) for t in pair]
    for a, b in blocks(both):
        a, b = a + a % 2, b + b % 2  # pairs stay together
        if a == b:
            continue
        of, found, count = word_shingles(both[a:b], SHINGLE_WORDS)
        pair = of // 2
        order = np.lexsort((of, found, pair))
        pair, found, count = pair[order], found[order], count[order].astype(float)
        common = np.flatnonzero((pair[1:] == pair[:-1]) & (found[1:] == found[:-1]))
        for measure, weight in enumerate((1.0, weights[found % COUNTERS].astype(float))):
            w = count * weight
            total = np.bincount(pair, w, minlength=(b - a) // 2)
            shared = np.bincount(
                pair[common], np.minimum(w[common], w[common + 1]), minlength=(b - a) // 2
            )
            out[a // 2 : b // 2, measure] = shared / np.maximum(total - shared, 1e-12)
    return out


def rare_keys(
    texts: list[bytes],
    weights: np.ndarray,
    lighter: bool,
    spread: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Keys (text, key) of which two similar texts share at least one.

    ``spread`` has the shingles that texts to be compared can share and the
    number of texts with each, by default those of ``texts``. All other
    shingles come first in the order and are no keys; these follow from rare
    to frequent. With a similarity of s or more, texts of total weights v <= w
    share a weight of s / (1 + s) * (v + w), so what either has before the first
    common shingle weighs no more than the rest. A key is a shingle in that
    reach, the measure and the class of v: a text has keys of its own class as
    the lighter one of a pair, and of every class that v can be in as the
    heavier one.
    """
    share = SIMILARITY / (1 + SIMILARITY)
    step = np.log(CLASS_STEP)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if spread is None:
        common, numbers = np.unique(word_shingles(texts, SHINGLE_WORDS)[1], return_counts=True)
    else:
        common, first = np.unique(spread[0], return_index=True)
        numbers = spread[1][first]
    for a, b in blocks(texts):
        of, found, count = word_shingles(texts[a:b], SHINGLE_WORDS)
        if not len(of) or not len(common):
            continue
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        number = np.where(common[at] == found, numbers[at], 0)
        order = np.lexsort((found, number, of))
        of, found, count, number = of[order], found[order], count[order].astype(float), number[order]
        rarity = weights[found % COUNTERS].astype(float)
        for measure, weight in enumerate((count, count * rarity)):
            totals = np.bincount(of, weight, minlength=b - a)
            before = np.cumsum(weight) - weight - (np.cumsum(totals) - totals)[of]
            total = totals[of]
            own = np.floor(np.log(total) / step + (0 if lighter else 1e-9)).astype(np.int64)
            for below in range(1 if lighter else int(-np.log(SIMILARITY) / step) + 2):
                least = total if lighter else np.maximum(CLASS_STEP ** (own - below), SIMILARITY * total)
                reached = (number > 0) & (before <= total - share * (least + total) + 1e-6 * total)
                salt = (2 * (own[reached] - below) + measure).astype(np.uint64)
                owners.append(a + of[reached])
                keys.append(mixed(found[reached] + mixed(salt)).view(np.int64))
    return np.concatenate(owners), np.concatenate(keys)


def _with_common(texts: DataFrame) -> DataFrame:
    """The texts that share shingles with another part, with these shingles
    (``common``) and the number of texts that have each (``spread``)."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = _encoded(batch.pop("text"))
            for a, b in blocks(encoded):
                of, found, _ = word_shingles(encoded[a:b], SHINGLE_WORDS)
                yield batch.iloc[a + of].assign(shingle=found.view(np.int64))

    number = F.xxhash64("node")
    shingles = texts.select(number.alias("number"), F.xxhash64("part").alias("of"), "away", "text").mapInPandas(
        expand, "number long, of long, away boolean, shingle long"
    )
    # Only texts of different parts are compared, and one of them is away.
    common = (
        shingles.groupBy("shingle")
        .agg(F.min("of").alias("least"), F.max("of").alias("most"), F.max("away").alias("any"), F.count("*").alias("n"))
        .where("least < most and any")
        .select("shingle", "n")
    )
    gathered = (
        shingles.select("number", "shingle")
        .join(common, "shingle")
        .groupBy("number")
        .agg(F.collect_list("shingle").alias("common"), F.collect_list("n").alias("spread"))
    )
    return texts.withColumn("number", number).join(gathered, "number").drop("number")


def _keyed(texts: DataFrame, weights: np.ndarray, lighter: bool) -> DataFrame:
    """``node``, ``part``, ``away`` and ``key`` for every key of every text."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = _encoded(batch["text"])
            for a, b in blocks(encoded):
                common = np.concatenate(batch["common"].iloc[a:b].to_list()).astype(np.int64).view(np.uint64)
                numbers = np.concatenate(batch["spread"].iloc[a:b].to_list())
                owner, key = rare_keys(encoded[a:b], weights, lighter, (common, numbers))
                yield batch[["node", "part", "away"]].iloc[a + owner].assign(key=key)

    return texts.select("node", "part", "away", "text", "common", "spread").mapInPandas(
        expand, "node binary, part binary, away boolean, key long"
    )


def _verified(pairs: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """The pairs (a, b) with ``by_count`` and ``by_weight`` similarity."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = similarities(_encoded(batch["text_a"]), _encoded(batch["text_b"]), weights)
            yield pd.DataFrame(
                {"a": batch["a"], "b": batch["b"], "by_count": found[:, 0], "by_weight": found[:, 1]}
            )

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.select("a", "b").distinct().join(first, "a").join(second, "b")
    return joined.mapInPandas(compare, "a binary, b binary, by_count double, by_weight double")


def _linked(docs: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Id and fingerprint of all documents, links between texts, and their
    components."""
    weights = shingle_weights(docs)

    @F.pandas_udf("array<long>")
    def band_hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            which, distinct = pd.factorize(texts)  # copies often stand together
            bands = _band_hashes(_encoded(distinct), weights)
            yield pd.Series([bands[i] for i in which])

    text = text_of()
    node = F.unhex(F.md5(text.cast("binary")))
    known = stored(
        docs.select(F.col(id_column).alias("id"), node.alias("node"), band_hashes(text).alias("bands")),
        "bands",
    )
    nodes = known.groupBy("node").agg(F.first("bands").alias("bands"))
    rows = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    crowded = rows.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    members = rows.join(crowded, ["band", "value"]).checkpoint()
    # A text that many others agree with in many bands is the most central.
    central = members.groupBy("node").agg(F.sum(F.log2("size")).alias("score"))
    centres = (
        members.join(central, "node")
        .groupBy("band", "value")
        .agg(F.max(F.struct("score", "node"))["node"].alias("centre"))
    )
    centred = members.join(centres, ["band", "value"]).select("band", "value", "node", "centre").checkpoint()
    candidates = (
        docs.select(node.alias("node"), text.alias("text"))
        .join(members.select("node").distinct(), "node", "left_semi")
        .dropDuplicates(["node"])
    )
    with for_now(candidates, "candidates") as texts:
        links = _links(centred, texts, weights)
    return known, links, components(links)


def _links(centred: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Pairs (a, b) of similar texts that connect every class."""
    ordered = (F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    stars = _verified(centred.where("node != centre").select(*ordered), texts, weights).checkpoint()
    close = F.greatest("by_count", "by_weight") >= SIMILARITY
    joined = components(stars.where(close).select("a", "b"))
    part = F.coalesce("component", "node").alias("part")
    parts = centred.join(joined, "node", "left").select("band", "value", "node", "centre", part)
    central_part = parts.where("node = centre").select("band", "value", F.col("part").alias("main"))
    # Each of these states is read several times. Without checkpoints the joins
    # behind it would be planned again for every use.
    placed = (
        parts.where("node != centre")
        .join(central_part, ["band", "value"])
        .select("band", "value", "node", "part", (F.col("part") != F.col("main")).alias("away"))
        .checkpoint()
    )
    # What already hangs together needs no further comparison.
    open_bands = placed.where("away").select("band", "value").distinct()
    unsettled = (
        placed.join(open_bands, ["band", "value"], "left_semi")
        .groupBy("node", "part")
        .agg(F.max("away").alias("away"))
        .checkpoint()
        .join(texts, "node")
    )
    with for_now(_with_common(unsettled), "unsettled") as comparable:
        heavier = _keyed(comparable, weights, lighter=False).select(
            "key", *[F.col(c).alias(f"{c}_") for c in ("node", "part", "away")]
        )
        rest = (
            _keyed(comparable, weights, lighter=True)
            .join(heavier, "key")
            .where((F.col("part") != F.col("part_")) & (F.col("away") | F.col("away_")))
        )
        others = _verified(
            rest.select(F.least("node", "node_").alias("a"), F.greatest("node", "node_").alias("b")),
            texts,
            weights,
        )
        return stars.union(others).where(close).select("a", "b").distinct().checkpoint()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id``, ``node`` (the text's fingerprint), ``class_id`` and ``links``
    for every document.

    ``class_id`` is the least id among the documents that are linked, directly
    or through others; texts are linked when either similarity reaches 0.8.
    ``links`` counts the other texts found similar to this one while building
    the classes. Equal texts always share a class, so null, empty and
    wordless texts are grouped with their equals only. Repeated rows are kept.
    """
    share_package(docs.sparkSession)
    with shuffles_cleared(docs.sparkSession):
        known, links, classes = _linked(docs, id_column)
    counted = (
        links.select(F.col("a").alias("node"))
        .union(links.select(F.col("b").alias("node")))
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )
    grouped = (
        known.select("id", "node")
        .join(classes, "node", "left")
        .join(counted, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = grouped.groupBy("component").agg(F.min("id").alias("class_id"))
    return grouped.join(least, "component").select(
        "id", "node", "class_id", F.coalesce("links", F.lit(0)).alias("links")
    )


def representatives(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One document of each group of near-duplicates: the one with the least
    id, with the columns it came with. Of repeated rows one stays."""
    found = near_duplicates(docs, id_column).where(F.col("id").eqNullSafe(F.col("class_id")))
    # A class without ids is kept by its fingerprint, and an id may be repeated.
    chosen = (
        found.groupBy(F.col("id").alias("kept_id"), F.col("node").alias("kept_node"))
        .agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    fingerprint = F.unhex(F.md5(text_of().cast("binary")))
    kept = (
        docs.select(F.struct("*").alias("row"), fingerprint.alias("node"))
        .withColumn("id", F.col("row")[id_column])
        .join(chosen, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("node") == F.col("kept_node")))
    )
    # Only repeated rows are shuffled once more.
    repeated = kept.where("copies > 1").dropDuplicates(["id", "node"])
    return kept.where("copies = 1").select("row.*").union(repeated.select("row.*"))

"""Removal of long byte strings that occur more than once in the corpus.

A string repeats when the suffixes that start with it are neighbours in
sorted order. Sorting all suffixes needs far too much memory, so it is done
blockwise:

1. Positions in a difference cover are sampled: wherever two copies of a
   long string lie, some sample falls on the same place in both. The samples
   are ranked by what follows them, and those with a rank of their own show
   that the strings around them are unique.
2. Only suffixes next to a shared rank are sorted, one bucket at a time. Ties
   as long as the string itself are told by 96-bit fingerprints of the string,
   so no comparison reads the texts. A bucket gets the fingerprints alone and
   answers with one bit for each, which its sender puts back in place.

Buckets are formed by fingerprint and grow in number with the corpus, so a
task's memory stays bounded. Equal texts are treated as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.bytesets import Prefixes, blocks
from funnelkit.llm.common import share_package, shuffles_cleared, stored, text_of

#: A difference cover: every residue is a difference of two of its members.
PERIOD = 273
COVER = np.array(
    [1, 2, 4, 8, 16, 32, 64, 128, 256, 239, 205, 137, 91, 182, 117, 234, 195], np.int64
)
#: Bytes of text whose suffixes share a bucket.
BUCKET_BYTES = 4 << 20
#: Places of suffixes that a task packs together.
TAKEN_PLACES = 1 << 20
#: Bytes of suspect texts that are worked on together; a longer text stands alone.
GROUP_BYTES = 1 << 20
ENTRIES = "bucket long, nodes binary, prints binary, owners binary, places binary"
FINGERPRINT = np.dtype([("high", "<u8"), ("low", "<u4")])


def _entries(found: Iterable[tuple], buckets: int) -> Iterator[pd.DataFrame]:
    """Pack (texts, fingerprints, owners, places) by bucket, some at a time."""
    nodes: list[np.ndarray] = []
    taken: list[tuple] = []
    texts = size = 0
    for node, prints, owners, places in found:
        if texts + len(node) > 1 << 16 or size >= TAKEN_PLACES:  # owners are numbered in two bytes
            yield _packed(np.concatenate(nodes), taken, buckets)
            nodes, taken, texts, size = [], [], 0, 0
        nodes.append(node)
        taken.append((prints, owners + texts, places))
        texts += len(node)
        size += len(prints)
    if size:
        yield _packed(np.concatenate(nodes), taken, buckets)


def _packed(nodes: np.ndarray, found: list[tuple], buckets: int) -> pd.DataFrame:
    """One row per bucket. Two places of a fingerprint go to its bucket, which
    is enough to tell all others that it repeats. Any further ones are known to
    repeat already and go to a bucket of their text, with a negative number, so
    that a frequent string does not gather in one task."""
    prints, owners, places = (np.concatenate(x) for x in zip(*found, strict=True))
    bucket = (prints % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(prints, kind="stable")
    ordered = prints[order]
    further = order[2:][ordered[2:] == ordered[:-2]]
    bucket[further] = ~(nodes[owners[further]] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    rows = []
    for at in np.split(order, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1) if len(order) else []:
        used, owner = np.unique(owners[at], return_inverse=True)
        rows.append(
            (nodes[used].tobytes(), prints[at].tobytes(), owner.astype("<u2").tobytes(), places[at].astype("<u4").tobytes())
        )
    packed = pd.DataFrame(rows, columns=["nodes", "prints", "owners", "places"])
    packed.insert(0, "bucket", bucket[np.append(True, bucket[1:] != bucket[:-1])] if len(order) else bucket)
    return packed


def _shared(prints: np.ndarray, nodes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the fingerprints lie that occur at more than one place."""
    order = np.argsort(prints)
    same = prints[order[1:]] == prints[order[:-1]]
    tied = np.zeros(len(order), bool)
    tied[1:] |= same
    tied[:-1] |= same
    order = order[tied]  # unique suffixes need no further look
    order = order[np.lexsort((places[order], nodes[order], prints[order]))]
    prints, nodes, places = prints[order], nodes[order], places[order]
    new = np.ones(len(order), bool)
    new[1:] = (nodes[1:] != nodes[:-1]) | (places[1:] != places[:-1]) | (prints[1:] != prints[:-1])
    order, prints = order[new], prints[new]
    same = prints[1:] == prints[:-1]
    shared = np.zeros(len(prints), bool)
    shared[1:] |= same
    shared[:-1] |= same
    return order[shared]


def repeated_places(entries: DataFrame) -> DataFrame:
    """``node`` and packed ``places`` whose fingerprint occurs at another place
    too. Sorts one bucket at a time; a text's own copies do not count."""

    def sort_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        nodes = np.concatenate(
            [
                np.frombuffer(n, "<u8")[np.frombuffer(o, "<u2")]
                for n, o in zip(bucket["nodes"], bucket["owners"], strict=True)
            ]
        )
        places = np.concatenate([np.frombuffer(x, "<u4") for x in bucket["places"]])
        if bucket["bucket"].iloc[0] >= 0:
            prints = np.concatenate([np.frombuffer(x, np.uint64) for x in bucket["prints"]])
            shared = _shared(prints, nodes, places)
            nodes, places = nodes[shared], places[shared]
        order = np.lexsort((places, nodes))
        nodes, places = nodes[order], places[order]
        first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])) if len(nodes) else []
        return pd.DataFrame(
            {
                "node": nodes[first].view(np.int64) if len(nodes) else np.zeros(0, np.int64),
                "places": [p.tobytes() for p in np.split(places, first[1:])] if len(nodes) else [],
            }
        )

    return entries.groupBy("bucket").applyInPandas(sort_bucket, "node long, places binary")


def _in_order(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal fingerprints side by side, and whether each
    but the first equals the one before it."""
    order = np.argsort(high, kind="stable")
    same, rest = high[order[1:]] == high[order[:-1]], low[order[1:]] == low[order[:-1]]
    if (same & ~rest).any():
        order = np.lexsort((low, high))
        same, rest = high[order[1:]] == high[order[:-1]], low[order[1:]] == low[order[:-1]]
    return order, same & rest


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


class Suffixes:
    """The suspect suffixes of some texts: places, fingerprints of the strings
    they start with, and buckets. Bucket -1 is for strings that two earlier
    suffixes start with: these two are enough to tell others that it repeats,
    so a frequent string does not gather in one task."""

    def __init__(self, data: bytes, suspect: bytes, length: int, buckets: int):
        self.text = np.frombuffer(data, np.uint8)
        marks = np.unpackbits(np.frombuffer(suspect, np.uint8), count=len(data))
        self.places = np.flatnonzero(marks)
        ends = self.places + length
        self.high = Prefixes(self.text).hashes(self.places, ends)
        self.low = (Prefixes(self.text, seed=2).hashes(self.places, ends) >> np.uint64(32)).astype(np.uint32)
        self.bucket = (self.high % np.uint64(buckets)).astype(np.int64)
        order, same = _in_order(self.high, self.low)
        self.bucket[order[2:][same[1:] & same[:-1]]] = -1
        self.order = np.argsort(self.bucket, kind="stable")
        self.buckets, self.sizes = np.unique(self.bucket, return_counts=True)

    def by_bucket(self) -> Iterator[tuple[int, bytes]]:
        """Each bucket's fingerprints."""
        prints = np.empty(len(self.order), FINGERPRINT)
        prints["high"], prints["low"] = self.high[self.order], self.low[self.order]
        for bucket, part in zip(self.buckets, np.split(prints, np.cumsum(self.sizes)[:-1])):
            if bucket >= 0:
                yield int(bucket), part.tobytes()

    def repeated(self, answers: dict[int, bytes]) -> np.ndarray:
        """The places of repeated strings, by the bits that buckets answered."""
        bits = [
            np.ones(size, np.uint8)
            if bucket < 0
            else np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=size)
            for bucket, size in zip(self.buckets.tolist(), self.sizes.tolist(), strict=True)
        ]
        return self.places[self.order[np.concatenate(bits) > 0]] if bits else self.places


def compared(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each fingerprint of a bucket, whether it occurs more than once."""
    prints = np.frombuffer(b"".join(bucket["prints"]), FINGERPRINT)
    order, same = _in_order(prints["high"].copy(), prints["low"].copy())
    shared = np.zeros(len(prints), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    sizes = bucket["prints"].str.len().to_numpy() // FINGERPRINT.itemsize
    bits = [np.packbits(part).tobytes() for part in np.split(shared, np.cumsum(sizes)[:-1])]
    return pd.DataFrame({"group": bucket["group"], "bucket": bucket["bucket"], "bits": bits})


def without_repeats(docs: DataFrame, id_column: str = "doc_id", length: int = 400) -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of
    every document, after removing each byte covered by a ``length``-byte
    string that also starts elsewhere.

    Texts are UTF-8 bytes and null is empty; strings never cross documents and
    are judged on the input. ``length`` is at least 300. Shorter documents
    lose nothing, and repeated rows are copies of each other.
    """
    if length < PERIOD + 27:
        raise ValueError(f"length must be at least {PERIOD + 27}")
    share_package(docs.sparkSession)
    follow = length + 1 - PERIOD  # every pair of copies shares a sample this long
    data = text_of().cast("binary")
    known = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.octet_length(data).cast("long").alias("n_bytes"),
            F.xxhash64(data).alias("node"),
            F.sha2(data, 256).alias("sha256"),
        ),
        "texts",
    )
    total = known.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = -(-total // BUCKET_BYTES) + 1

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _entries(samples_of(batches), buckets)

    def samples_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            batch = batch.drop_duplicates("node")
            nodes, texts = batch["node"].to_numpy("<i8").view("<u8"), list(batch["data"])
            for a, b in blocks(texts):
                sizes = np.array([len(t) for t in texts[a:b]])
                begins = np.append(0, np.cumsum(sizes)[:-1])
                counts = np.maximum(sizes - follow + 1, 0) // PERIOD + 1
                rows = np.repeat(np.arange(b - a), counts)
                period = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                place = (period[:, None] * PERIOD + COVER).ravel()
                owner = np.repeat(rows, len(COVER))
                fits = place + follow <= sizes[owner]
                place, owner = place[fits], owner[fits]
                at = begins[owner] + place
                whole = np.frombuffer(b"".join(texts[a:b]), np.uint8)
                yield nodes[a:b], Prefixes(whole).hashes(at, at + follow), owner, place

    sampled = docs.select(F.xxhash64(data).alias("node"), data.alias("data")).where(
        F.octet_length("data") >= length
    )
    ranked = repeated_places(sampled.mapInPandas(sample, ENTRIES))
    # One document stands for all with the same text.
    chosen = known.groupBy("sha256", "node").agg(F.min("id").alias("chosen"), F.count("*").alias("copies"))
    near_shared = (
        ranked.groupBy("node")
        .agg(F.collect_list("places").alias("samples"))
        .join(chosen, "node")
        .select("sha256", "chosen", "samples")
    )

    def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if taken and size + len(row.data) > GROUP_BYTES:
                    yield grouped(taken)
                    taken, size = [], 0
                taken.append(row)
                size += len(row.data)
        if taken:
            yield grouped(taken)

    def grouped(rows: list) -> pd.DataFrame:
        marks = []
        for row in rows:
            samples = np.concatenate([np.frombuffer(p, "<u4") for p in row.samples]).astype(np.int64)
            last = len(row.data) - length + 1
            starts = np.clip(samples + follow - length, 0, last)
            marks.append(_covered(starts, np.clip(samples + 1, 0, last), len(row.data)))
        return pd.DataFrame(
            {
                "texts": [[row.sha256 for row in rows]],
                "sizes": [[len(row.data) for row in rows]],
                "data": [b"".join(row.data for row in rows)],
                "suspect": [np.packbits(np.concatenate(marks)).tobytes()],
            }
        )

    with shuffles_cleared(docs.sparkSession):  # the samples are not needed again
        suspects = stored(
            docs.select(F.col(id_column).alias("id"), F.sha2(data, 256).alias("sha256"), data.alias("data"))
            .join(near_shared, "sha256")
            .where(F.col("id").eqNullSafe(F.col("chosen")))
            .select("sha256", "data", "samples")
            .mapInPandas(group, "texts array<string>, sizes array<long>, data binary, suspect binary")
            .withColumn("group", F.monotonically_increasing_id()),
            "suspects",
        )

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, text, suspect in batch.itertuples(index=False):
                rows = list(Suffixes(text, suspect, length, buckets).by_bucket())
                yield pd.DataFrame(rows, columns=["bucket", "prints"]).assign(group=number)

    answers = (
        suspects.select("group", "data", "suspect")
        .mapInPandas(spread, "bucket long, prints binary, group long")
        .groupBy("bucket")
        .applyInPandas(compared, "group long, bucket long, bits binary")
        .groupBy("group")
        .agg(F.collect_list("bucket").alias("buckets"), F.collect_list("bits").alias("bits"))
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                suffixes = Suffixes(row.data, row.suspect, length, buckets)
                places = suffixes.repeated(dict(zip(row.buckets, row.bits, strict=True)))
                gone = _covered(places, places + length, len(row.data))
                rows, begin = [], 0
                for text, size in zip(row.texts, row.sizes, strict=True):
                    own, data_ = gone[begin : begin + size], suffixes.text[begin : begin + size]
                    spans = int(own[0]) + int((own[1:] & ~own[:-1]).sum())
                    rows.append((text, int(own.sum()), spans, hashlib.sha256(data_[~own].tobytes()).hexdigest()))
                    begin += size
                yield pd.DataFrame(rows, columns=["sha256", "n_removed", "n_spans", "kept_sha256"])

    removed = (
        suspects.join(answers, "group")
        .select("texts", "sizes", "data", "suspect", "buckets", "bits")
        .mapInPandas(remove, "sha256 string, n_removed long, n_spans long, kept_sha256 string")
        .dropDuplicates(["sha256"])
    )
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return (
        known.join(chosen.select("sha256", "copies"), "sha256")
        .join(removed, "sha256", "left")
        .select(
            "id",
            "n_bytes",
            F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(copied, F.sha2(F.lit(b""), 256))
            .otherwise(F.coalesce("kept_sha256", "sha256"))
            .alias("kept_sha256"),
        )
    )

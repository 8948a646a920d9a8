"""Benchmark passages in documents, found although they were edited.

Benchmark items are cut into long segments, which tolerate scattered edits,
and into short ones that overlap, so that excerpts hold a whole one wherever
they begin, and so do the words left between replaced ones. By the q-gram lemma, a place that
matches a segment of m characters with at most k edits shares at least
m - q + 1 - k * q of its q-grams, and all of them lie within k diagonals.
Shared q-grams are counted in overlapping bands of diagonals; regions that
reach the bound are kept and verified by an alignment inside their band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.bytesets import WORD_BYTES, blocks
from funnelkit.llm.common import share_package, text_of

Q = 8
FILTER_BITS = 22
LEAK = "array<struct<item:long,start:int,end:int,edits:int>>"


@dataclass(frozen=True)
class EditRules:
    """Long segments have ``segment`` characters (a shorter item is one
    segment); up to ``edit_share`` of them may be edited. Short ones have
    ``excerpt`` characters and start every ``stride``, so every excerpt of
    ``excerpt + stride - 1`` characters holds one. Items below ``least``
    characters are matched by chance and are left out."""

    segment: int = 96
    excerpt: int = 36
    stride: int = 12
    edit_share: float = 0.08
    least: int = 24


def normalized(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits, one blank for anything between them,
    and the position in ``text`` of each byte kept."""
    data = WORD_BYTES[np.frombuffer(text, np.uint8)]
    keep = data != 0
    keep[1:] |= data[:-1] != 0
    at = np.flatnonzero(keep)
    data = data[at]
    data[data == 0] = 32
    return data, at


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes, as one integer each."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(data, Q).copy().view(np.uint64)[:, 0]


def _slots(grams_: np.ndarray) -> np.ndarray:
    return (grams_ * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


class Segments:
    """The segments of a block of benchmark items and their q-grams."""

    def __init__(self, items: list[tuple[int, str]], rules: EditRules):
        self.items: list[int] = []
        self.data: list[np.ndarray] = []
        for item, text in items:
            data, _ = normalized((text or "").encode())
            if len(data) < rules.least:
                continue
            places = set()
            for length, stride in ((rules.segment, rules.segment), (rules.excerpt, rules.stride)):
                last = max(len(data) - length, 0)
                places |= {(s, min(s + length, len(data))) for s in (*range(0, last, stride), last)}
            for start, end in sorted(places):
                self.items.append(item)
                self.data.append(data[start:end])
        size = np.array([len(d) for d in self.data], np.int64)
        self.edits = np.minimum((size * rules.edit_share).astype(np.int64), (size - Q) // Q)
        self.bound = size - Q + 1 - self.edits * Q
        found = [grams(d) for d in self.data]
        values = np.concatenate(found) if found else np.zeros(0, np.uint64)
        of = np.repeat(np.arange(len(found)), [len(g) for g in found])
        at = np.concatenate([np.arange(len(g)) for g in found]) if found else of
        order = np.argsort(values, kind="stable")
        self.grams, self.of, self.at = values[order], of[order], at[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[_slots(self.grams)] = True

    def regions(self, data: np.ndarray) -> np.ndarray:
        """(segment, least diagonal) of the bands that reach the bound."""
        found = grams(data)
        places = np.flatnonzero(self.filter[_slots(found)])
        low = np.searchsorted(self.grams, found[places], "left")
        n = np.searchsorted(self.grams, found[places], "right") - low
        places, low, n = places[n > 0], low[n > 0], n[n > 0]
        posting = np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        of, diagonal = self.of[posting], np.repeat(places, n) - self.at[posting]
        # Bands are 2 (k + 1) wide and start every k + 1, so k diagonals fit into one.
        step = self.edits[of] + 1
        band = (diagonal + (1 << 20)) // step
        keys = np.concatenate((of << 44 | band, of << 44 | (band - 1)))
        keys, shared = np.unique(keys, return_counts=True)
        of = keys >> 44
        full = shared >= self.bound[of]
        of, band = of[full], (keys & ((1 << 44) - 1))[full]
        return np.stack((of, band * (self.edits[of] + 1) - (1 << 20)), axis=1)


def aligned(segment: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the segment's best place in the region, or None
    beyond ``edits``. The region is the band's width longer than the segment,
    so a row of the table covers the band."""
    place = region.tobytes().find(segment.tobytes())
    if place >= 0:
        return 0, place, place + len(segment)
    n = len(region)
    cost, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    across = np.arange(n + 1)
    for byte in segment:
        # Cost and start in one number: least cost first, then the latest start.
        state = cost * (n + 1) + (n - start)
        new = state + (n + 1)
        new[1:] = np.minimum(new[1:], state[:-1] + (region != byte) * (n + 1))
        new = np.minimum.accumulate(new - across * (n + 1)) + across * (n + 1)
        cost, start = new // (n + 1), n - new % (n + 1)
    end = int(cost.argmin())
    return (int(cost[end]), int(start[end]), end) if cost[end] <= edits else None


def find_leaks(texts: list[bytes], segments: Segments) -> list[list[dict]]:
    """Verified passages per text: item, start and end in characters, edits."""
    out: list[list[dict]] = [[] for _ in texts]
    for a, b in blocks(texts):
        parts = [normalized(t + b" ") for t in texts[a:b]]
        ends = np.cumsum([len(p[0]) for p in parts])
        for segment, diagonal in segments.regions(np.concatenate([p[0] for p in parts])):
            needle, edits = segments.data[segment], int(segments.edits[segment])
            # A band over the border of two texts is looked up in both.
            low, high = max(diagonal - edits, 0), diagonal + len(needle) + 3 * edits + 2
            first = np.searchsorted(ends, low, "right")
            for i in range(first, min(np.searchsorted(ends, high, "right") + 1, len(parts))):
                data, at = parts[i]
                begin = int(ends[i]) - len(data)
                from_ = max(low - begin, 0)
                found = aligned(needle, data[from_ : max(high - begin, 0)], edits)
                if found is None:
                    continue
                cost, start, end = found
                text = texts[a + i]
                start, end = at[from_ + start], at[from_ + end - 1] + 1
                out[a + i].append(
                    {
                        "item": segments.items[segment],
                        "start": len(text[:start].decode(errors="ignore")),
                        "end": len(text[:end].decode(errors="ignore")),
                        "edits": cost,
                    }
                )
    return [_joined(found) for found in out]


def _joined(found: list[dict]) -> list[dict]:
    """Join the touching or overlapping passages of the same item."""
    out: list[dict] = []
    for f in sorted(found, key=lambda f: (f["item"], f["start"], f["end"])):
        if out and out[-1]["item"] == f["item"] and f["start"] <= out[-1]["end"] + 1:
            if f["end"] > out[-1]["end"]:
                out[-1]["end"] = f["end"]
                out[-1]["edits"] += f["edits"]
        else:
            out.append(dict(f))
    return out


def leaks(
    text: Column,
    benchmark: DataFrame,
    id_column: str = "item_id",
    rules: EditRules = EditRules(),
    block_bytes: int = 4 << 20,
) -> Column:
    """A column that lists the benchmark passages in ``text``.

    The benchmark is read in blocks of ``block_bytes``, each sent to the tasks
    once, so a benchmark of any size needs bounded memory. Items that are
    null or too short match nothing; a null text has no passages.
    """
    share_package(benchmark.sparkSession)
    columns, items, size = [F.array().cast(LEAK)], [], 0

    def finder(segments: Segments):
        @F.pandas_udf(LEAK)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(find_leaks([t.encode() for t in texts], segments))

        return found(text)

    for row in benchmark.select(id_column, "text").dropDuplicates().toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_bytes:
            columns.append(finder(Segments(items, rules)))
            items, size = [], 0
    if items:
        columns.append(finder(Segments(items, rules)))
    return F.concat(*columns)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per passage found: ``id``, ``item``, ``start``, ``end`` (in
    characters, end exclusive) and ``edits``. Clean documents give no row."""
    found = docs.select(F.col(id_column).alias("id"), leaks(text_of(), benchmark).alias("leaks"))
    return found.select("id", F.explode("leaks").alias("leak")).select("id", "leak.*")


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with the columns they came with."""
    return (
        docs.select(F.struct("*").alias("row"), leaks(text_of(), benchmark).alias("leaks"))
        .where(F.size("leaks") == 0)
        .select("row.*")
    )

"""Packing of tokenized documents into sequences of equal length.

Sources take turns by deficit round-robin. In each round every source's
credit grows by its target share of one sequence; the next slice of its
queue is served in the first round whose credit covers it, and what is left
is carried on. Because credit grows evenly, the round of a slice follows
from its position in the queue alone, so all rounds are computed at once,
on any number of tasks, and deficits carry over without a shared counter.
The served slices form one stream, which is cut into full sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import running_total, share_package, stored, text_of
from funnelkit.llm.tokens import word_tokenizer

#: Rounds whose slices are put in order together.
ROUNDS_PER_BLOCK = 1024


def tokenized(docs: DataFrame, tokenizer: str, end_id: int | None, carry: list[str]) -> DataFrame:
    """``row_id``, the columns ``carry``, ``doc_tokens`` and ``ids`` (packed
    little-endian integers) per document, stored once for all later steps."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokenizer(tokenizer)
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
        size = np.dtype(encoder.kind).itemsize
        for batch in batches:
            batch["_ids"] = [ids + end for ids in encoder.ids(batch.pop("_text"))]
            batch["_tokens"] = [len(i) // size for i in batch["_ids"]]
            yield batch

    share_package(docs.sparkSession)
    chosen = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)], text_of().alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    encoded = chosen.mapInPandas(encode, f"{schema}, _ids binary, _tokens long")
    return stored(
        encoded.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.struct(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)]).alias("row"),
            F.col("_tokens").alias("doc_tokens"),
            F.col("_ids").alias("ids"),
        ),
        "tokens",
    )


def served(tokens: DataFrame, window: int, slice_tokens: int, targets: Mapping[str, float] | None) -> DataFrame:
    """``row_id``, ``start``, ``length`` and ``at`` of every slice: where the
    slice starts in its document and in the stream of all sources."""
    spark = tokens.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lengths = tokens.select("row_id", "source", "doc_tokens").where("doc_tokens > 0")
    totals = lengths.groupBy(F.col("source").alias("of")).agg(F.sum("doc_tokens").alias("tokens"))
    if targets:
        named = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
        share = F.coalesce(named[F.col("of")], F.lit(min(targets.values())))
    else:
        everything = lengths.agg(F.sum("doc_tokens")).first()[0] or 1
        share = F.col("tokens") / F.lit(everything)
    credit = totals.select("of", (share * window).alias("credit"))
    queued = running_total(
        lengths.withColumn("_block", F.pmod(F.xxhash64("row_id"), F.lit(blocks))),
        F.col("doc_tokens"),
        "queued",
        ["source"],
        "_block",
        ["row_id"],
    )
    slices = (
        queued.join(credit, F.col("source").eqNullSafe(F.col("of")))
        .select(
            "row_id",
            "source",
            "queued",
            "doc_tokens",
            "credit",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(slice_tokens).cast("long"))).alias("start"),
        )
        .withColumn("length", F.least(F.lit(slice_tokens), F.col("doc_tokens") - F.col("start")))
        .withColumn("round", F.floor((F.col("queued") + F.col("start") + F.col("length")) / F.col("credit")))
        .withColumn("rounds", F.floor(F.col("round") / ROUNDS_PER_BLOCK))
    )
    order = ["round", "source", "queued", "start"]
    return running_total(slices, F.col("length"), "at", [], "rounds", order).select(
        "row_id", "start", "length", "at"
    )


def _pieces(slices, window: int) -> list[tuple[int, int, int]]:
    """(start, length, place in the stream) of a document's pieces: slices
    that follow each other are joined, then cut where sequences end."""
    joined: list[list[int]] = []
    for s in sorted(slices, key=lambda s: s["start"]):
        start, length, at = int(s["start"]), int(s["length"]), int(s["at"])
        if joined and joined[-1][2] + joined[-1][1] == at:
            joined[-1][1] += length
        else:
            joined.append([start, length, at])
    out = []
    for start, length, at in joined:
        while length:
            take = min(length, window - at % window)
            out.append((start, take, at))
            start, length, at = start + take, length - take, at + take
    return out


def packed(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    source: str = "source",
    window: int = 4096,
    slice_tokens: int = 1024,
    end_id: int | None = 2,
    targets: Mapping[str, float] | None = None,
) -> DataFrame:
    """One row per piece of a document: ``id``, ``start``, ``length``,
    ``ids``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``tokenizer`` is a file that every executor can read. Every token lies in
    exactly one piece, and every sequence but the last is full. ``targets``
    gives each source's share of a sequence; without it each source keeps its
    share of all tokens, so that all sources end together. A null text is an
    empty one (only its end token is packed), documents without a source form
    a source of their own, and repeated rows are packed each.
    """
    tokens = tokenized(docs, tokenizer, end_id, [id_column, source])
    sourced = tokens.withColumn("source", F.col("row")[source])
    plan = served(sourced, window, slice_tokens, targets).groupBy("row_id").agg(
        F.collect_list(F.struct("start", "length", "at")).alias("slices")
    )
    bytes_per_id = F.when(F.col("doc_tokens") > 0, F.octet_length("ids") / F.col("doc_tokens"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc in batch.itertuples(index=False):
                ids = np.frombuffer(doc.ids, f"<u{int(doc.width)}").astype("<u4")
                for start, length, at in _pieces(doc.slices, window):
                    piece = ids[start : start + length].tobytes()
                    rows.append(
                        (doc.id, start, length, piece, zlib.crc32(piece), doc.doc_tokens, *divmod(at, window))
                    )
            yield pd.DataFrame(
                rows,
                columns=["id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        tokens.join(plan, "row_id")
        .select(F.col("row")[id_column].alias("id"), "doc_tokens", "ids", "slices", bytes_per_id.alias("width"))
        .mapInPandas(
            cut,
            f"id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long,"
            " sequence_id long, offset long",
        )
    )

"""The corpus operators applied to the tables of a corpus folder.

Each function takes a session and the folder that holds ``documents.parquet``
(and ``pages.parquet``, ``benchmark.parquet``) and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import (
    decontaminate,
    licenses,
    neardup,
    packing,
    quality,
    ruleensemble,
    secrets,
    sharding,
    substrings,
    urls,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices per document, with word positions."""
    phrases = {i for i, t in enumerate(licenses.TEMPLATES[:4])}
    docs = table(spark, folder, "documents").select("doc_id", "text")
    base = F.filter("matches", lambda m: m["template"].isin(*phrases))
    places = F.flatten(F.transform(base, lambda m: m["places"]))
    return licenses.license_matches(docs).select(
        "row.doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        licenses.labels_of("matches", licenses.TEMPLATES, phrases).alias("base_labels"),
        licenses.labels_of("matches", licenses.TEMPLATES).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.near_duplicates(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "links"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat."""
    return substrings.without_repeats(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts together."""
    return sharding.sharded(table(spark, folder, "documents"), shards=16).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return urls.judged(table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "row.page_id", "host", "path", "rule", "verdict", "block_score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in documents, one row each."""
    found = decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "start", "end", "edits")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and where they stand."""
    found = secrets.scanned(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str):
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "row.doc_id",
        *[count(k) for k, *_ in secrets.SHAPES],
        F.sha2(secrets.listing("base").cast("binary"), 256).alias("base_sha256"),
        secrets.listing("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens that mix the sources evenly.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return (
        packing.packed(table(spark, folder, "documents"), path)
        .select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = table(spark, folder, "documents")
    return quality.judged(docs, carry=["doc_id", "source"]).select(
        "row.doc_id", *quality.MEASURES, "base_failed", "kept", "host_failure_rate"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document; a quarter of the ids is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return ruleensemble.scored(docs, labels, held_out).select(
        F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )

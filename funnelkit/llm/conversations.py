"""Repairs of chat logs that lost, repeated or mislabelled messages.

A sound conversation is an optional system message followed by pairs of a
user and an assistant message. Messages are checked for faults (blank, said
before, cut off), and the cheapest edits that make a conversation sound are
found by dynamic programming over a grammar that all conversations share
(:mod:`funnelkit.llm.grammar`).

A conversation may hold a large part of all messages. Faults are found, and
messages put in order, by aggregations, a range partitioning and joins that
spread it over many tasks; what one task gathers of a conversation is one
letter per message, the size of the audit it returns. Rewriting follows the
order of a conversation and therefore streams through one task, a batch at
a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from funnelkit.llm.common import share_package, stored
from funnelkit.llm.grammar import BLANK, DUPLICATE, SOUND, TRUNCATED, Grammar, disjoint
from funnelkit.operators.keys import number_rows

if TYPE_CHECKING:
    import pandas as pd

#: ASCII white space, which does not count as content.
SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: Messages whose marks are joined in one step.
RUN = 1024


@dataclass(frozen=True)
class GrammarSettings:
    """Bounds of the shared grammar. They limit how much work is shared;
    every conversation gets its exact result whatever they are."""

    rules: int = 256
    rounds: int = 8


def messages(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows as messages (id, turn, role, text), a null role or text as one blank."""
    return rows.select(
        F.col(id_col).alias("id"),
        "turn",
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
    )


def _in_order(*more: str) -> list[Column]:
    """Order of messages: by turn (null first), then role, then text digest."""
    return [F.col(c).asc_nulls_first() for c in ("id", *more, "turn", "role", "digest")]


def marked(said: DataFrame) -> DataFrame:
    """The roles and marks of each conversation, one letter per message.

    Equal messages of one turn are counted before anything is shuffled, so
    that many copies are one row.
    """
    content = F.rtrim(F.col("text"), F.lit(SPACES))
    turns = said.groupBy(
        "id",
        "turn",
        "role",
        F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        (content == "").alias("blank"),
        (~F.substring(content, -1, 1).isin(*SENTENCE_ENDS)).alias("truncated"),
    ).agg(F.count("*").cast("int").alias("copies"))
    turns = stored(turns, "conversation-turns")

    # Only messages found in several turns can be repeats of an earlier turn.
    known = turns.groupBy("id", "role", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"), F.count("*").alias("turns")
    )
    known = known.where(F.col("turns") > 1).select(*[F.col(c).alias(f"_{c}") for c in ("id", "role", "digest", "first")])
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    repeats = F.col("_first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first.turn"))

    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*SOUND[:3]), initial).otherwise(F.lit(SOUND[3]))
    first = F.when(F.col("truncated"), F.translate(role, SOUND, TRUNCATED)).otherwise(role)
    marks = (
        F.when(F.col("blank"), F.repeat(F.lit(BLANK), F.col("copies")))
        .when(repeats, F.repeat(F.lit(DUPLICATE), F.col("copies")))
        .otherwise(F.concat(first, F.repeat(F.lit(DUPLICATE), F.col("copies") - 1)))
    )
    letters = turns.join(known, same, "left").select(
        "id", "turn", "role", "digest", F.repeat(role, F.col("copies")).alias("roles"), marks.alias("marks")
    )

    def joined(rows: DataFrame, order: str, *keys: Column | str) -> DataFrame:
        runs = F.array_sort(F.collect_list(F.struct(order, "roles", "marks")))
        return rows.groupBy(*keys).agg(
            F.min(order).alias(order),
            *[F.array_join(runs.getField(c), "").alias(c) for c in ("roles", "marks")],
        )

    numbered = number_rows(letters, _in_order(), "place").select("id", "place", "roles", "marks")
    runs = joined(numbered, "place", "id", F.floor(F.col("place") / RUN).alias("run"))
    return joined(runs, "place", "id").drop("place")


def learned(marks: DataFrame, settings: GrammarSettings = GrammarSettings()) -> Grammar:
    """The Re-Pair grammar of all conversations' ``marks``.

    Each round counts neighbouring pairs over the distinct mark strings and
    turns the most frequent ones into symbols. Only the counts of the most
    frequent pairs reach the driver.
    """
    lines = stored(marks.groupBy("marks").agg(F.count("*").alias("n")), "conversation-marks")
    grammar = Grammar()
    for _ in range(settings.rounds):

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import pandas as pd

            for batch in batches:
                counts = grammar.pair_counts(zip(batch["marks"], batch["n"]))
                yield pd.DataFrame(list(counts.items()), columns=["pair", "n"])

        pairs = lines.mapInPandas(counted, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        frequent = pairs.where(F.col("n") > 1).orderBy(F.desc("n"), "pair").limit(settings.rules).collect()
        chosen = list(disjoint(row["pair"] for row in frequent))[: settings.rules - len(grammar.rules)]
        if not chosen:
            break
        for pair in chosen:
            grammar.add(pair)
    return grammar


def planned(
    rows: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    settings: GrammarSettings = GrammarSettings(),
) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Returns id, gaps (turn numbers missing between the first and the last),
    the number of blank, duplicate and truncated messages (each message
    counts for the first of these), illegal (neighbours whose roles may not
    follow each other), cost and audit. The audit names the edit of each
    message in order: Keep, Rerole, Delete, and Insert where one is missing.
    Among the cheapest edits it is the least as text.

    Messages are ordered by turn, null first, then by role and a digest of the
    text. A null role or text counts as one blank. ``ids`` may list
    conversations to report even if ``rows`` has none of their messages; they
    get zeros and an empty audit. Other columns are ignored.
    """
    spark = rows.sparkSession
    share_package(spark)
    said = messages(rows, id_col)
    marks = stored(marked(said), "conversation-letters")
    grammar = learned(marks, settings)

    def repaired_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {marks: grammar.cheapest(marks) for marks in set(batch["marks"])}
            batch["cost"] = [found[m][0] for m in batch["marks"]]
            batch["audit"] = [found[m][1] for m in batch["marks"]]
            yield batch

    layout = StructType([*marks.schema.fields, StructField("cost", LongType()), StructField("audit", StringType())])
    legal = F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))

    def count(pattern: str) -> Column:
        return F.regexp_count("marks", F.lit(pattern)).cast("long")

    plans = marks.mapInPandas(repaired_marks, layout).select(
        "id",
        count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"),
        count(f"[{TRUNCATED}]").alias("truncated"),
        (F.length("roles") - 1 - legal).cast("long").alias("illegal"),
        "cost",
        "audit",
    )
    turn = F.col("turn")
    gaps = said.groupBy("id").agg((F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)).alias("gaps"))
    everyone = gaps.select("id") if ids is None else ids.select(F.col(id_col).alias("id")).unionByName(gaps.select("id"))
    result = everyone.distinct().withColumnRenamed("id", id_col)
    for part in (gaps, plans):
        result = result.join(part, F.col(id_col).eqNullSafe(F.col("id")), "left").drop("id")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return result.select(
        id_col,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
    )


def repaired(rows: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The messages of all conversations after the edits of ``plans``.

    Returns id, place (0, 1, ...), role, text and checksum: the SHA-256 of the
    conversation up to this message, written as ``role:text`` lines joined by
    line feeds. A conversation of which nothing is left has no rows.
    """
    spark = rows.sparkSession
    share_package(spark)
    said = messages(rows, id_col).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    edits = plans.select(F.col(id_col).alias("id"), "audit")
    # The edits of a conversation come right before its messages.
    stream = (
        said.withColumns({"message": F.lit(True), "audit": F.lit(None).cast("string")})
        .unionByName(edits.withColumn("message", F.lit(False)), allowMissingColumns=True)
        .repartition("id")
        .sortWithinPartitions(*_in_order("message"))
        .select("id", "message", "role", "text", "audit")
    )
    layout = StructType(
        [
            StructField(id_col, rows.schema[id_col].dataType),
            StructField("place", LongType()),
            *[StructField(c, StringType()) for c in ("role", "text", "checksum")],
        ]
    )

    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        audit, at, place, last, checksum = "", 0, 0, "", sha256()
        for batch in batches:
            out = []

            def put(id_, role: str, text: str) -> None:
                nonlocal place, last
                checksum.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                out.append((id_, place, role, text, checksum.hexdigest()))
                place, last = place + 1, role[:1]

            def insert(id_) -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    put(id_, "assistant" if last == "u" else "user", "")
                    at += 1

            for id_, message, role, text, edits in batch.itertuples(index=False, name=None):
                if not message:
                    audit, at, place, last, checksum = edits, 0, 0, "", sha256()
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(id_, role if edit == "K" else "assistant" if last == "u" else "user", text)
                insert(id_)
            yield pd.DataFrame(out, columns=layout.names)

    return stream.mapInPandas(rewritten, layout)

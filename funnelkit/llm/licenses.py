"""License statements in texts, found by an exact set-similarity join.

A text is cut into overlapping blocks of words. A block matches a license
template when it contains at least a given share of the template's distinct
words. Words are ordered by how rare they are in the whole corpus, so that
three filters leave few pairs to verify, without losing any match:

* prefix: a matching block holds one of the template's rarest words;
* length: it holds enough template words at all;
* position: after the first common word, enough words follow in both.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import stored, text_of

#: What stands between words, once A-Z are lower-cased.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A license statement. A ``phrase`` must stand word for word; of any
    other statement a block may miss some words."""

    label: str
    text: str
    phrase: bool = False


#: Phrases that name a license, then notices that licenses ask to be included.
TEMPLATES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
    Template("lgpl", "gnu lesser general public license", phrase=True),
    Template("agpl", "gnu affero general public license", phrase=True),
    Template("mpl", "mozilla public license", phrase=True),
    Template("bsd", "bsd license", phrase=True),
    Template("cc-by", "licensed under a creative commons attribution international license"),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms"
        " of the gnu general public license as published by the free software foundation",
    ),
    Template(
        "apache",
        "licensed under the apache license version you may not use this file except in"
        " compliance with the license",
    ),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are"
        " permitted provided that the following conditions are met",
    ),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


def ascii_lower(text: Column) -> Column:
    """Lower-case the text; letters beyond A-Z never become ASCII letters.

    Two capitals would (the dotted I and the Kelvin sign), so texts that hold
    one take the slower way."""
    return F.when(
        F.contains(text, F.lit("\u0130")) | F.contains(text, F.lit("\u212a")),
        F.translate(text, ascii_uppercase, ascii_lowercase),
    ).otherwise(F.lower(text))


def _words() -> Column:
    return F.split(ascii_lower(text_of()), BREAK)


def word_ranks(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Rank of each template word by its count in all texts, rarest first.

    Only the templates' own words are counted: no other word can be common
    to a block and a template.
    """
    listed = docs.select(F.explode(_words()).alias("word")).where(
        F.col("word").isin(*sorted(vocabulary))
    )
    counts = {r["word"]: r["count"] for r in listed.groupBy("word").count().collect()}
    ordered = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    return {w: rank for rank, w in enumerate(ordered)}


def license_matches(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """``row`` (the document's columns but the text), ``n_words`` and
    ``matches`` per document.

    ``matches`` lists, for each block and template that match, the template's
    number, the share of its words in the block and, for phrases, the word
    positions ``places`` where it stands word for word. A phrase that stands
    nowhere is no match. Every input row gives one row; null and empty texts
    have no words and no matches.
    """
    words = {i: list(dict.fromkeys(t.text.split())) for i, t in enumerate(templates)}
    ranks = word_ranks(docs, {w for ws in words.values() for w in ws})
    needed = {
        i: len(ws) if templates[i].phrase else -int(-threshold * len(ws) // 1)
        for i, ws in words.items()
    }
    index = []
    for i, ws in words.items():
        ordered = sorted(ws, key=ranks.get)
        for at, word in enumerate(ordered[: len(ws) - needed[i] + 1], 1):
            index.append((word, at, i, templates[i].text, ordered, needed[i], templates[i].phrase))
    spark = docs.sparkSession
    prefixes = spark.createDataFrame(
        index,
        "word string, at int, template int, text string, ordered array<string>, need int,"
        " phrase boolean",
    )
    rare = sorted({row[0] for row in index})
    # A text of up to ``step`` words lies whole in the block that starts before it.
    step = max(len(t.text.split()) for t in templates)
    rare_places = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(*rare), i)), lambda i: i.isNotNull()
    )
    first = F.transform(rare_places, lambda i: F.floor(i / step).cast("int"))
    blocks = F.when(
        F.exists("words", lambda w: w.isin(*rare)),
        F.array_distinct(
            F.flatten(F.transform(first, lambda b: F.array(b, F.greatest(b - 1, F.lit(0)))))
        ),
    ).otherwise(F.array().cast("array<int>"))
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(*[F.col("row")[c].alias(c) for c in others]) if others else F.struct(F.lit(0))
    # Only blocks with a rare template word are kept; storing them fixes the row ids.
    marked = stored(
        docs.select(F.struct("*").alias("row"), F.array_remove(_words(), "").alias("words"))
        .withColumn("_blocks", blocks)
        .select(
            F.monotonically_increasing_id().alias("id"),
            row.alias("row"),
            F.size("words").cast("long").alias("n_words"),
            F.transform(
                "_blocks",
                lambda b: F.struct(
                    (b * step).alias("start"), F.slice("words", b * step + 1, 2 * step).alias("words")
                ),
            ).alias("blocks"),
        ),
        "licenses",
    )
    rank_of = F.create_map(*[F.lit(x) for w, r in ranks.items() for x in (w, r)])
    known = F.filter(F.array_distinct("block.words"), lambda w: w.isin(*ranks))
    tokens = (
        marked.select("id", F.explode("blocks").alias("block"))
        .withColumn(
            "tokens",
            F.transform(
                F.sort_array(F.transform(known, lambda w: F.struct(rank_of[w], w.alias("w")))),
                lambda x: x["w"],
            ),
        )
        .select("id", "block", "tokens", F.posexplode("tokens").alias("before", "word"))
    )
    follow = F.least(F.size("ordered") - F.col("at"), F.size("tokens") - F.col("before") - 1)
    candidates = (
        # The index has one row per prefix word of the given templates.
        tokens.join(F.broadcast(prefixes), "word")
        .where((F.size("tokens") >= F.col("need")) & (1 + follow >= F.col("need")))
        .dropDuplicates(["id", "block", "template"])
    )
    length = F.size(F.split("text", " "))
    places = F.filter(
        F.sequence(F.lit(0), F.lit(step - 1)),
        lambda i: F.array_join(F.slice("block.words", i + 1, length), " ") == F.col("text"),
    )
    verified = (
        candidates.withColumn("common", F.size(F.array_intersect("tokens", "ordered")))
        .where(F.col("common") >= F.col("need"))
        .withColumn("places", F.when(F.col("phrase"), places).otherwise(F.array().cast("array<int>")))
        .where(~F.col("phrase") | (F.size("places") > 0))
        .groupBy("id")
        .agg(
            F.collect_list(
                F.struct(
                    "template",
                    (F.col("common") / F.size("ordered")).alias("containment"),
                    F.transform("places", lambda p: (p + F.col("block.start")).cast("long")).alias(
                        "places"
                    ),
                )
            ).alias("matches")
        )
    )
    return marked.join(verified, "id", "left").select(
        "row",
        "n_words",
        F.coalesce("matches", F.array().cast(verified.schema["matches"].dataType)).alias("matches"),
    )


def labels_of(matches: str, templates: tuple[Template, ...], only: set[int] | None = None) -> Column:
    """Distinct labels of the matches, sorted and comma-joined."""
    names = F.array(*[F.lit(t.label) for t in templates])
    chosen = F.col(matches)
    if only is not None:
        chosen = F.filter(chosen, lambda m: m["template"].isin(*only))
    return F.array_join(
        F.array_sort(F.array_distinct(F.transform(chosen, lambda m: F.get(names, m["template"])))),
        ",",
    )

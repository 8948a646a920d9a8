"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes (assigned passwords and tokens, access keys, long hexadecimal
strings) are found by pattern. Other candidate strings are judged by their
entropy: a window slides over the string, character counts are kept up to
date as one character enters and one leaves, and the string is reported
when some window is more random than its character class allows. Strings on
the allow list are never reported for their entropy.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import text_of

#: Kind, pattern, group that must be long enough, and its least length.
SHAPES = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Runs are maximal either way, so the length can stand in the pattern.
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
)
KINDS = ("assign", "access", "hex", "entropy")

#: Characters that keys and tokens are written in.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
#: Whole runs of them that are long enough for one window.
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}+"
#: Pairs of letters that words of European languages hardly ever have, though
#: nearly every random string of 20 letters has one.
UNLIKELY_PAIRS = (
    "q[^u]|j[^aeiouy]|[cfghj-mpqs-z]j|v[b-df-hjkmnpqstvwxz]|x[bdfgjknqrvwxz]|z[cdfjnqrx]"
    "|[b-dfghjkmpqstvwxz]x|[bdfghjklmpqtvwxyz]q|[cjkmpqwx]v|w[cgjpqvxz]|c[bdfgjpvwx]"
    "|f[cdqxz]|g[cqxz]|h[qxz]|k[cqxz]|m[gkqxz]|p[dgqvxz]|[bdgjpqvwxy]z|[bjqvx]k|[bfjqvxz]h"
    "|uw|yy|yh|yu|yk|iy|uy|bw|pw|mw|bg|bh"
)
#: Words, capitalized ones among them, with short numbers or signs between.
#: Pairs of capitals count only where all letters are, as names hold acronyms.
ORDINARY_WORDS = (
    rf"^(?!.*(?=[a-z]{{2}})(?:{UNLIKELY_PAIRS}))(?!(?=[^a-z]*$).*(?=[A-Z]{{2}})(?i:{UNLIKELY_PAIRS}))"
    r"(?:(?:As|At|By|Id|If|In|Is|Of|On|Or|To)(?![a-z])|[A-Z]*+[a-z]{2,}+|[A-Z]{3,}+|[^A-Za-z]{1,8}+(?![^A-Za-z]))++$"
)


@dataclass(frozen=True)
class EntropyRules:
    """Bits per character that a window of ``window`` characters may have.

    ``limits`` maps a character class, given as a pattern for the whole
    string, to its limit; the first class that fits counts. The limits are
    what all but one in 200 random strings of the class's characters exceed
    with a single window. Strings that match a pattern in ``allowed`` are
    suppressed.
    """

    window: int = 20
    limits: tuple[tuple[str, float], ...] = (
        (r"^[0-9a-fA-F-]+$", 2.84),
        (r"^([a-z+/=_-]+|[A-Z+/=_-]+)$", 3.14),
        (r"^[A-Z2-7=]+$", 3.27),  # base32
        (r"^([a-z0-9+/=_-]+|[A-Z0-9+/=_-]+)$", 3.34),
        (r"^[A-Za-z+/=_-]+$", 3.52),
        (r"", 3.58),
    )
    allowed: tuple[str, ...] = field(
        default=(
            r"^[0-9/_=+-]+$",  # dates, phone numbers, numeric ids, rulers
            r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
            r"(?i)example|sample|placeholder|xxxx",
            r"^[A-Za-z0-9]++(?:[-_/](?:[A-Za-z]++|[0-9]{1,4}+)){2,}+$",  # slugs and paths
            ORDINARY_WORDS,
        )
    )


SPAN = "struct<start:int,kind:int,end:int,text:string>"
#: Outputs gathered at a time, so that long texts take time in proportion.
RUN = 512


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _collected(items: Column, state: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold over ``items``, collecting spans.

    ``step(state, item)`` gives ``state`` and ``out``, a span or null. Appending
    to an array copies it, so spans are appended to short arrays, and those to
    the array of all.
    """

    def next_item(acc: Column, item: Column) -> Column:
        return _with(
            step(acc["state"], item),
            lambda r: F.struct(
                r["state"].alias("state"),
                F.when(r["out"].isNull(), acc["spans"]).otherwise(F.array_append(acc["spans"], r["out"])).alias("spans"),
            ),
        )

    def next_run(acc: Column, run: Column) -> Column:
        start = F.struct(acc["state"].alias("state"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return _with(
            F.aggregate(run, start, next_item),
            lambda r: F.struct(r["state"].alias("state"), F.array_append(acc["spans"], r["spans"]).alias("spans")),
        )

    def folded(items: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / RUN).cast("int"))
        runs = F.transform(places, lambda i: F.slice(items, i * RUN + 1, F.lit(RUN)))
        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{SPAN}>>").alias("spans"))
        return F.aggregate(runs, start, next_run, lambda acc: F.flatten(acc["spans"]))

    return _with(items, folded)


def _span(start: Column, kind: int, end: Column, text: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), text.alias("text"))


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, text), ends exclusive.

    Splitting the text at the pattern gives what lies between the matches, so
    the lengths of both add up to positions in code points.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    judged = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        found.alias("found"),
        F.transform(judged, F.length).alias("size"),
    )

    def step(at: Column, piece: Column) -> Column:
        start = at + piece["gap"]
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        return F.struct(
            end.alias("state"),
            F.when(piece["size"] >= least, _span(start, kind, end, piece["found"])).alias("out"),
        )

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.regexp_like(text, regex), _collected(pieces, F.lit(0), step)).otherwise(none)


def _apart(base: Column, candidates: Column) -> Column:
    """The candidates that touch no base span.

    Candidates do not overlap each other. In order of their starts, one is
    kept if no earlier base span reaches into it, and none starts within it
    before the next candidate comes up.
    """
    last = 2**31 - 1
    kind = KINDS.index("entropy")
    after_all = F.array(_span(F.lit(last), kind, F.lit(last), F.lit("")))

    def step(state: Column, span: Column) -> Column:
        candidate, waiting = span["kind"] == kind, state["waiting"]
        return F.struct(
            F.struct(
                F.when(candidate, state["reach"]).otherwise(F.greatest(state["reach"], span["end"])).alias("reach"),
                F.when(candidate, F.when(span["start"] >= state["reach"], span))
                .otherwise(F.when(waiting["end"] <= span["start"], waiting))
                .alias("waiting"),
            ).alias("state"),
            F.when(candidate, waiting).alias("out"),
        )

    start = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(SPAN).alias("waiting"))
    return _collected(F.concat(F.sort_array(F.concat(base, candidates)), after_all), start, step)


def window_entropy(string: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters.

    With counts c of the characters in a window of w, the entropy is
    log2(w) - sum(c * log2(c)) / w. One character enters and one leaves per
    step, so only two terms of the sum change. Shorter strings give null.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    unreached = 1e9

    def slide(codes: Column) -> Column:
        # Code 0 stands for the characters before the string.
        moves = F.transform(
            codes,
            lambda c, i: F.struct(
                i.alias("at"),
                c.alias("enters"),
                F.coalesce(F.get(codes, i - window), F.lit(0)).alias("leaves"),
            ),
        )

        def step(acc: Column, move: Column) -> Column:
            enters, leaves = move["enters"], move["leaves"]
            old = F.get(acc["counts"], leaves)
            new = F.get(acc["counts"], enters) - (enters == leaves).cast("int")
            change = F.get(terms, new + 1) - F.get(terms, new)
            change += F.when(leaves > 0, F.get(terms, old - 1) - F.get(terms, old)).otherwise(0.0)
            return F.struct(
                F.transform(
                    acc["counts"],
                    lambda n, i: F.when(i == 0, F.lit(0)).otherwise(
                        n + (i == enters).cast("int") - (i == leaves).cast("int")
                    ),
                ).alias("counts"),
                (acc["sum"] + change).alias("sum"),
                F.when(move["at"] >= window - 1, F.least(acc["least"], acc["sum"] + change))
                .otherwise(acc["least"])
                .alias("least"),
            )

        return F.aggregate(
            moves,
            F.struct(
                F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                F.lit(0.0).alias("sum"),
                F.lit(unreached).alias("least"),
            ),
            step,
            lambda acc: F.when(
                acc["least"] < unreached, math.log2(window) - acc["least"] / window
            ),
        )

    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.get(F.transform(F.array(codes), slide), F.lit(0))


def _too_random(string: Column, rules: EntropyRules) -> Column:
    limit = F.lit(float("inf"))
    for pattern, bits in reversed(rules.limits):
        limit = F.when(F.regexp_like(string, F.lit(pattern)), F.lit(bits)).otherwise(limit)
    listed = F.lit(False)
    for pattern in rules.allowed:
        listed = listed | F.regexp_like(string, F.lit(pattern))
    return F.when(listed, F.lit(False)).otherwise(window_entropy(string, rules.window) > limit)


def scanned(docs: DataFrame, rules: EntropyRules = EntropyRules()) -> DataFrame:
    """``row`` (the document as it came), ``base`` and ``spans`` per document.

    Both are arrays of (start, kind, end) in code points, sorted by start and
    then in the order of ``KINDS``; ``base`` holds the known shapes only, and
    ``spans`` adds the random strings that touch none of them. A null or
    empty text has no spans, and every input row gives one row.
    """
    text = F.col("_text")
    shapes = F.concat(*[_spans(text, k, p, g, n) for k, (_, p, g, n) in enumerate(SHAPES)])
    candidates = _spans(text, KINDS.index("entropy"), CANDIDATE, 0, rules.window)
    found = docs.select(F.struct("*").alias("row"), text_of().alias("_text")).select(
        "row", "_text", F.sort_array(shapes).alias("base"), candidates.alias("_candidates")
    )
    apart = F.when(F.size("_candidates") > 0, _apart(F.col("base"), F.col("_candidates"))).otherwise(F.col("_candidates"))
    random = F.filter(apart, lambda s: _too_random(s["text"], rules))

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "kind", "end")]))

    return found.select(
        "row", places(F.col("base")).alias("base"), places(F.sort_array(F.concat("base", random))).alias("spans")
    )


def listing(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
        ),
        ",",
    )


def redacted(
    docs: DataFrame, mark: str = "[secret]", rules: EntropyRules = EntropyRules()
) -> DataFrame:
    """All documents, with ``mark`` in place of every secret in the text.

    Overlapping secrets are covered by one mark. Documents without secrets
    stay as they were, null texts included. Where the documents have a
    column ``n_chars``, it follows the new text.
    """
    text = F.col("row.text")
    clean = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= acc["at"],
                F.concat(
                    acc["text"],
                    F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                    F.lit(mark),
                ),
            )
            .otherwise(acc["text"])
            .alias("text"),
        ),
        lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    marked = scanned(docs, rules).withColumn(
        "_clean", F.when(F.size("spans") > 0, clean).otherwise(text)
    )
    new = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        length = F.length("_clean").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars"))
    return marked.select(
        *[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    )

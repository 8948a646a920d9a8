"""Label normalization for hand-keyed channel and campaign text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal rewrites applied once each, in this order, before trimming and
# lower-casing: space before a hyphen, space after a hyphen, a double space,
# and the one known synonym (matched case-sensitively).
LABEL_REWRITES = (
    (" -", "-"),
    ("- ", "-"),
    ("  ", " "),
    ("demand gen", "demandgen"),
)


def normalize_label(col: Column) -> Column:
    """Make spelling variants of one label compare equal.

    Each rewrite is a single left-to-right pass, so three spaces become two.
    Then leading and trailing spaces are removed and the text is lower-cased.
    NULL stays NULL.
    """
    out = col
    for search, replacement in LABEL_REWRITES:
        out = F.replace(out, F.lit(search), F.lit(replacement))
    return F.lower(F.trim(out))

"""Canonical campaign ids.

Spreadsheet round trips turn ids such as ``4100013`` into ``4100013.0``,
``4100013.000`` or ``4.100013E+6``. The canonical form writes the exact
value in plain digits, so all spellings of one campaign join together,
while text that is not such a damaged number is left exactly as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.aside import read_aside
from funnelkit.functions.numbers import NUMBER_PATTERN

# Largest canonical form: as many digits as a decimal(38,10) can hold.
MAX_INTEGER_DIGITS = 28
MAX_FRACTION_DIGITS = 10
MAX_EXPONENT = 1_000_000_000
# Texts of up to this length without a minus sign have at most 10 fraction digits.
SHORT_TEXT = MAX_FRACTION_DIGITS + 1

_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"


def canonical_id(col: Column) -> Column:
    """Repair an id damaged into a decimal or scientific notation.

    Applies when the whole text is a number holding a ``.`` or an ``e+`` /
    ``E+``: the result is its exact value with no exponent, no ``+``, no
    trailing fractional zeros and no trailing point. A value that needs more
    than 28 integer or 10 fraction digits, and every other text, is kept
    unchanged. NULL stays NULL.

    Short texts go through a decimal that holds them exactly. Longer ones, and
    those with a minus sign, are rebuilt from their digits and decimal exponent.
    Neither passes through a double.
    """
    # The cheap test comes first, so plain ids never reach the pattern.
    damaged = (col.contains(".") | col.contains("e+") | col.contains("E+")) & col.rlike(
        "^" + NUMBER_PATTERN + r"\z"
    )
    short = F.when((F.length(col) <= SHORT_TEXT) & ~col.contains("-"), col.try_cast("decimal(38,10)"))
    return (
        F.when(~damaged | damaged.isNull(), col)
        .when(short.isNotNull(), F.rtrim(F.rtrim(short.cast("string"), F.lit("0")), F.lit(".")))
        .otherwise(read_aside(col, _plain_digits))
    )


def _plain_digits(text: Column) -> Column:
    """A number's text without exponent, rebuilt from its digits; the text
    itself where that takes more digits than allowed."""
    groups = ("sign", "integer", "fraction", "exponent")
    parts = [F.regexp_extract(text, _PARTS, i).alias(name) for i, name in enumerate(groups, 1)]
    return read_aside(F.struct(text.alias("text"), *parts), _measured)


def _measured(parts: Column) -> Column:
    digits = F.concat(parts["integer"], parts["fraction"])
    leading_zeros = F.length(F.regexp_extract(digits, r"^(0*)", 1))
    exponent = F.when(parts["exponent"] == "", F.lit(0)).otherwise(parts["exponent"].try_cast("int"))
    # An exponent beyond any text's length leaves no value of 28 digits.
    exponent = F.when(exponent.between(-MAX_EXPONENT, MAX_EXPONENT), exponent)
    number = F.struct(
        parts["text"].alias("text"),
        F.when(parts["sign"] == "-", F.lit("-")).otherwise(F.lit("")).alias("sign"),
        F.regexp_extract(digits, r"^0*([0-9]*?)0*$", 1).alias("significant"),
        # Position of the decimal point counted from the first significant digit.
        (F.length(parts["integer"]) + exponent - leading_zeros).alias("point"),
    )
    return read_aside(number, _written)


def _written(number: Column) -> Column:
    significant, point = number["significant"], number["point"]
    n_significant = F.length(significant)

    def zeros(n: Column) -> Column:
        return F.repeat(F.lit("0"), F.least(F.greatest(n, F.lit(0)), F.lit(64)))

    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), zeros(-point), significant))
        .when(point >= n_significant, F.concat(significant, zeros(point - n_significant)))
        .otherwise(
            F.concat(
                significant.substr(F.lit(1), point),
                F.lit("."),
                significant.substr(point + 1, n_significant),
            )
        )
    )
    too_long = (point > MAX_INTEGER_DIGITS) | (n_significant - point > MAX_FRACTION_DIGITS)
    return (
        F.when(significant == "", F.lit("0"))
        .when(point.isNull() | too_long, number["text"])
        .otherwise(F.concat(number["sign"], plain))
    )

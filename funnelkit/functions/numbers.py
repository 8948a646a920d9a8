"""Readers for counts and amounts stored as free text, and a guarded ratio.

All of them are plain Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.aside import read_aside

# A decimal number: optional sign; digits with an optional point and
# digits, or a point and digits; an optional exponent with digits.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

LONG_MAX = 9223372036854775807

AMOUNT_TYPE = "decimal(20,6)"


def plain_count(col: Column) -> Column:
    """A count written as a plain number, as nearly all are; NULL for any
    other text. It is both what :func:`count_value` and what
    :func:`measure_value` read, at a fraction of their cost."""
    return F.when(_starts_with_digit(col), col.try_cast("long"))


def count_value(col: Column) -> Column:
    """Read a count by its leading digits.

    A text whose first character is a digit gives the integer written by its
    leading run of digits (clamped to the largest long); anything else,
    NULL, blanks and signs included, gives 0. Never NULL, never negative.
    """

    def leading(text: Column) -> Column:
        return F.coalesce(F.regexp_extract(text, r"^[0-9]+", 0).try_cast("long"), F.lit(LONG_MAX))

    odd = F.when(_starts_with_digit(col), read_aside(col, leading))
    return F.coalesce(plain_count(col), odd, F.lit(0)).cast("long")


def _starts_with_digit(col: Column) -> Column:
    return F.substring(col, 1, 1).between("0", "9")


def _ends_with_digit(col: Column) -> Column:
    return F.substring(col, -1, 1).between("0", "9")


def number_prefix(col: Column) -> Column:
    """The longest leading number of a text after leading spaces, or ''."""
    return F.regexp_extract(col, r"^ *(" + NUMBER_PATTERN + ")", 1)


def amount_value(col: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Read a money amount by its numeric prefix.

    NULL stays NULL; a text without a leading number gives 0; the prefix is
    rounded half up to six decimals. Negatives are kept. A value too large
    for the target type fails the job instead of silently becoming 0.
    """

    def by_prefix(text: Column) -> Column:
        prefix = number_prefix(text)
        return F.when(prefix == "", F.lit(0)).otherwise(
            F.coalesce(
                prefix.try_cast(data_type),
                F.raise_error(F.concat(F.lit(f"amount does not fit {data_type}: "), text)).cast(data_type),
            )
        )

    # A text that starts and ends with a digit and parses whole (the usual
    # case) is its own numeric prefix.
    whole = F.when(_starts_with_digit(col) & _ends_with_digit(col), col.try_cast(data_type))
    return F.coalesce(whole, F.when(col.isNotNull(), read_aside(col, by_prefix))).cast(data_type)


def measure_value(col: Column) -> Column:
    """The numeric prefix of a count text, as used by the outlier tests.

    Same reading as :func:`amount_value` (six decimals, 0 for junk, NULL for
    NULL) but in a wider type, so an absurdly large count is compared
    rather than failing the job.
    """

    def by_prefix(text: Column) -> Column:
        prefix = number_prefix(text)
        return F.when(prefix == "", F.lit(0)).otherwise(prefix.try_cast("decimal(38,6)"))

    odd = F.when(col.isNotNull(), read_aside(col, by_prefix))
    return F.when(plain_count(col).isNotNull(), plain_count(col).cast("decimal(38,6)")).otherwise(odd)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double when the denominator is > 0.

    A NULL, zero or negative denominator gives 0; a NULL numerator over a
    positive denominator gives NULL.
    """
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(F.lit(0.0))


def null_as_zero(col: Column) -> Column:
    """Treat a missing measure as 0."""
    return F.coalesce(col, F.lit(0))

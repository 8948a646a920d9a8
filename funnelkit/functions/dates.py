"""Calendar days from the loaders' date texts, and reporting months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.aside import read_aside

# YYYY-MM-DD, optionally followed by 'T' or one space and hh:mm, hh:mm:ss or
# hh:mm:ss.fraction, optionally followed by 'Z' or an offset +hh:mm / -hh:mm.
DAY_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?"
    r"(?:Z|([+-])([0-9]{2}):([0-9]{2}))?)?\z"
)

SECONDS_PER_DAY = 86400


def day_value(col: Column) -> Column:
    """The UTC calendar day of an ISO date or datetime text, else NULL.

    Only a real calendar day in ``YYYY-MM-DD`` form is accepted, with an
    optional time and offset. A time without an offset is taken as UTC, so
    the result does not depend on the session time zone:
    ``2024-01-31T23:30:00-02:00`` is 2024-02-01. Every other text (``31/01/2024``,
    ``2024-1-5``, ``2024-02-30``, ``unknown``, empty) gives NULL.
    """
    # A bare YYYY-MM-DD (the usual case) needs no pattern, time or offset.
    dashes = (F.substring(col, 5, 1) == "-") & (F.substring(col, 8, 1) == "-")
    bare = (F.length(col) == 10) & dashes & F.substring(col, -1, 1).between("0", "9")
    return F.when(bare, col.try_cast("date")).when(col.isNotNull(), read_aside(col, _utc_day)).cast("date")


def _utc_day(text: Column) -> Column:
    names = ("hour", "minute", "second", "offset_sign", "offset_hour", "offset_minute")
    parts = [F.regexp_extract(text, DAY_PATTERN, i).alias(name) for i, name in enumerate(names, 2)]
    day = F.regexp_extract(text, DAY_PATTERN, 1).try_cast("date").alias("day")
    return F.when(text.rlike(DAY_PATTERN), read_aside(F.struct(day, *parts), _shifted_day))


def _shifted_day(parts: Column) -> Column:
    def number(name: str) -> Column:
        return F.when(parts[name] == "", F.lit(0)).otherwise(parts[name].cast("int"))

    hour, minute, second = number("hour"), number("minute"), number("second")
    offset_hour, offset_minute = number("offset_hour"), number("offset_minute")
    sign = F.when(parts["offset_sign"] == "-", F.lit(-1)).otherwise(F.lit(1))
    utc_seconds = hour * 3600 + minute * 60 + second - (offset_hour * 3600 + offset_minute * 60) * sign
    valid_clock = (hour < 24) & (minute < 60) & (second < 60) & (offset_hour < 24) & (offset_minute < 60)
    shift = F.floor(utc_seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(valid_clock, F.date_add(parts["day"], shift))


def month_text(day: Column) -> Column:
    """A day's reporting month as ``YYYY-MM``; NULL stays NULL."""
    return F.date_format(day, "yyyy-MM")


def week_start(day: Column) -> Column:
    """The Monday on or before a day."""
    # dayofweek counts Sunday as 1, so (dayofweek + 5) mod 7 is days since Monday.
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))

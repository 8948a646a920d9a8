"""Filling missing labels, dates and countries.

``channel_5`` blanks are filled from their channel group, and web rows
without a readable date or a country borrow them from the campaign's
staged leads. Both are aggregations keyed by campaign, so they partition
by campaign and never gather a table in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.settings import DEFAULT_RULES, CleaningRules


def fill_from_group_max(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill a NULL or empty value with the greatest value of its group.

    Groups are equal ``keys``, NULL keys forming their own group. Empty
    text counts as a value and NULL does not, so a group whose only values
    are empty keeps empty and an all-NULL group stays NULL. Non-empty values
    never change. The window is partitioned by the group keys.
    """
    group = Window.partitionBy(*keys)
    value = F.col(column)
    return df.withColumn(
        column, F.coalesce(F.nullif(value, F.lit("")), F.max(value).over(group))
    )


def campaign_defaults(staged_leads: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per campaign, the latest staged leads day and the greatest country.

    The NULL campaign forms one row. Without any dated row the day is
    ``rules.default_date``; without any country, ``rules.default_country``.
    The two can come from different rows. Countries are compared as stored.
    """
    return staged_leads.groupBy("campaign_id").agg(
        F.coalesce(F.max("date"), F.lit(rules.default_date).cast("date")).alias("inferred_date"),
        F.coalesce(F.max("country_code"), F.lit(rules.default_country)).alias(
            "inferred_country_code"
        ),
    )


def impute_date_country(
    df: DataFrame,
    defaults: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    raw_date: str = "date",
    raw_country: str = "country_code",
) -> DataFrame:
    """Attach a never-NULL ``date`` and ``country_code`` to rows keyed by
    canonical ``campaign_id``.

    ``raw_date`` must already hold the parsed day (NULL when unreadable)
    and ``raw_country`` the raw country text. A NULL day takes the
    campaign's inferred day, then the default; a country that is NULL or
    blank after trimming takes the campaign's inferred country, then the
    default. A NULL campaign never matches.

    Only rows that lack a day or a country meet the defaults; the others, which
    are nearly all, are passed on without a shuffle. The plain equi-join lets
    adaptive execution broadcast the defaults when they are measured small and
    otherwise split a hot campaign over several tasks.
    """
    country = F.nullif(F.trim(F.col(raw_country)), F.lit(""))
    complete = F.col(raw_date).isNotNull() & country.isNotNull()
    names = [*dict.fromkeys([*df.columns, "date", "country_code"])]
    as_it_is = df.where(complete).withColumns({"date": F.col(raw_date), "country_code": country})
    joined = df.where(~complete).join(defaults, on="campaign_id", how="left")
    filled = joined.withColumns(
        {
            "date": F.coalesce(
                F.col(raw_date), F.col("inferred_date"), F.lit(rules.default_date).cast("date")
            ),
            "country_code": F.coalesce(
                country, F.col("inferred_country_code"), F.lit(rules.default_country)
            ),
        }
    )
    return as_it_is.select(*names).unionByName(filled.select(*names))

"""Scans of the raw extracts.

Extracts arrive with every business column as free text and a load time.
Column names are matched in any case; a missing required column fails the
read at once instead of producing a table of NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.schemas import LOAD_TIME_COLUMN


class MissingColumnsError(ValueError):
    """A source lacks columns that the jobs need."""


def match_columns(df: DataFrame, required: Iterable[str]) -> dict[str, str]:
    """Map each required lower-case name to the source's own spelling."""
    by_lower = {name.lower(): name for name in df.columns}
    required = list(required)
    missing = [name for name in required if name.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(
            f"source is missing required columns {missing}; it has {df.columns}"
        )
    return {name: by_lower[name.lower()] for name in required}


def conform(
    df: DataFrame,
    columns: Iterable[str],
    timestamp_columns: Iterable[str] = (LOAD_TIME_COLUMN,),
) -> DataFrame:
    """Project a source onto its declared layout.

    Required columns come out under their lower-case names, business
    columns as nullable strings and load times as timestamps. Extra source
    columns are dropped, so the projection prunes the scan.
    """
    timestamp_columns = [c for c in timestamp_columns]
    names = list(columns) + [c for c in timestamp_columns if c not in columns]
    resolved = match_columns(df, names)
    return df.select(
        *[
            F.col(resolved[name]).cast("timestamp" if name in timestamp_columns else "string").alias(name)
            for name in names
        ]
    )


def read_source(
    spark: SparkSession,
    location: str,
    columns: Iterable[str],
    timestamp_columns: Iterable[str] = (LOAD_TIME_COLUMN,),
) -> DataFrame:
    """Scan a Parquet extract and conform it to the declared columns."""
    return conform(spark.read.parquet(location), columns, timestamp_columns)


def read_untouched(spark: SparkSession, location: str, columns: Iterable[str]) -> DataFrame:
    """Scan a Parquet extract as it is, after checking required columns.

    Every row, column and value is kept, extra columns included; this is
    the input of the raw snapshot.
    """
    df = spark.read.parquet(location)
    match_columns(df, columns)
    return df


# Stands for an unquoted empty field while parsing; a control character that
# never occurs in extract text, so only such fields become NULL.
UNQUOTED_EMPTY = "\u0000"


def read_csv_extract(
    spark: SparkSession,
    location: str,
    columns: Iterable[str],
    timestamp_columns: Iterable[str] = (LOAD_TIME_COLUMN,),
    multi_line: bool = True,
) -> DataFrame:
    """Bulk-load an extract delivered as CSV files with a header line.

    Every value is read as text, blanks at the edges included. An unquoted
    empty field is NULL and a quoted empty field is the empty string, so
    the distinction the loader made survives. Load times are ISO text and
become timestamps.

    Files whose headers differ from each other fail the load. With
    ``multi_line`` off, values may not hold line breaks and large files are
    split over tasks.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(location)
    )
    return conform(raw, columns, timestamp_columns)

"""Streaming scans of extract files as they land."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from funnelkit.schemas import LOAD_TIME_COLUMN
from funnelkit.sources.readers import conform


def read_stream(
    spark: SparkSession,
    folder: str,
    columns: Iterable[str],
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    conform_columns: bool = True,
    recursive: bool = False,
) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, optionally only those
    whose names match ``file_pattern`` (a glob such as ``web_orders*``).
    With ``recursive`` the files may sit in subfolders, one per delivery.

    The schema is taken from the files already present and checked for the
    required ``columns``. With ``conform_columns`` the rows come out in the
    declared layout (business columns as strings, load time as timestamp);
    without it they keep every column as delivered.
    """
    batch_reader = spark.read
    reader = spark.readStream
    if file_pattern:
        batch_reader = batch_reader.option("pathGlobFilter", file_pattern)
        reader = reader.option("pathGlobFilter", file_pattern)
    if recursive:
        batch_reader = batch_reader.option("recursiveFileLookup", True)
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.schema(batch_reader.parquet(folder).schema).parquet(folder)
    checked = conform(stream, columns, (LOAD_TIME_COLUMN,))
    return checked if conform_columns else stream

"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.sources.storage import shared_dir

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = r"\s+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: what follows reads files that every executor can
    reach, so a lost executor costs a re-read and values such as row ids
    stay what they were.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{purpose}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for the time of a ``with`` block only.

    The folder is removed at its end, so what was derived from the rows must
    be stored or checkpointed by then.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{purpose}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_cleared(spark: SparkSession) -> Iterator[None]:
    """Within the block, remove a query's shuffle files as soon as it is done.

    Otherwise they stay until the driver collects its garbage, which a series
    of large queries on small plans may not bring about for a long time.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session has it.

    Enough where workers see the same folders; elsewhere install the package
    on the executors or pass it with ``--py-files``.
    """
    home = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), home])


def text_of(name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def running_total(
    df: DataFrame,
    value: Column,
    name: str,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the group.

    Rows are ordered by ``block``, then ``order``. Only one sum per block
    meets the others of its group; the rows themselves are added up block by
    block, so a hot group is spread over as many tasks as it has blocks.
    """
    keys = [*group, block]
    valued = df.withColumn("_value", value)
    sums = valued.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(k).alias(f"_at_{k}") for k in keys],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    match = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col(f"_at_{k}"))
        match = same if match is None else match & same
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        valued.join(offsets, match)
        .withColumn(
            name,
            (F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0))).cast("long"),
        )
        .drop("_value", "_before", *[f"_at_{k}" for k in keys])
    )

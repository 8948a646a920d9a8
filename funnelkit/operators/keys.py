"""Surrogate keys numbered 1..N in a global order, without one-partition
windows.

Rows are range-partitioned on the order, numbered inside each partition,
and shifted by the number of rows in all earlier partitions. Only one
count per partition reaches the join that applies the offsets, so the
work stays spread over the cluster however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (a total order gives stable keys).

    The range-partitioned rows are checkpointed to the shared checkpoint
    folder so that the partition each row lives in is fixed before it is
    counted; a lost executor then re-reads the checkpoint instead of
    re-sampling the range boundaries.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(partitions, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = placed.withColumn(
        "_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    # One row per partition: the rows before it, over all earlier partitions.
    offsets = (
        placed.groupBy("_part")
        .agg(F.count("*").alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        within.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_row") + F.col("_offset")).cast("long"))
        .drop("_part", "_row", "_offset")
    )

"""Stored tables of the build: raw copies, staging, dimension and facts.

A :class:`Warehouse` is a folder of Parquet tables under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). Tables are replaced
either in full or by whole values of a partition column, which is how the
staged funnels take in later extracts. Both kinds of write are safe to
repeat: running the same write again after a stop leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
WAREHOUSE_DIR_CONF = "spark.sql.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. A local session may leave it unset:
    a folder inside the SQL warehouse is then used and registered as the
    checkpoint folder. On a cluster that folder could be one machine's own,
    so an unset one is an error there.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
        folder = spark.conf.get(WAREHOUSE_DIR_CONF).rstrip("/") + "/funnelkit-checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class Warehouse:
    """A folder of Parquet tables written by the build jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """A new, empty warehouse in the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/funnelkit/{purpose}-{uuid.uuid4().hex}")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.location(name)).schema
        except AnalysisException:
            return False
        return True

    def write(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Replace a table in full.

        With ``partition_by`` the table is laid out by that column; rows are
        first rebalanced on it, so each value lands in few, well-sized files
        and a large value is split over several tasks.
        """
        writer = df
        if partition_by:
            writer = df.hint("rebalance", partition_by)
        out = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            out = out.partitionBy(partition_by)
        out.parquet(self.location(name))

    def replace_partitions(self, df: DataFrame, name: str, key: str) -> None:
        """Replace every stored row whose ``key`` occurs in ``df``.

        Rows of other key values are kept; a NULL key is one value and is
        replaced like any other. All rows of ``df`` are added, so nothing is
        deduplicated. Writing the same rows again gives the same table.
        """
        (
            df.hint("rebalance", key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .parquet(self.location(name))
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a stored table back in its declared column order and types."""
        return self.spark.read.schema(schema).parquet(self.location(name)).select(*schema.names)

    def row_count(self, name: str) -> int:
        """Rows of a stored table; one written without any rows has 0."""
        try:
            return self.spark.read.parquet(self.location(name)).count()
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return 0
            raise

"""Shared Spark session and test-table locations."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: Path) -> str:
    """Tables with NULLs, repeated rows and repeated keys, when present."""
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows tables next to the scale folders")
    return str(folder)


@pytest.fixture(scope="session")
def narrow(spark, small, tmp_path_factory) -> str:
    """The smallest extracts cut to one month of days, plus every row whose
    date is missing or unreadable, so builds write few date partitions
    while keeping the odd rows; later extracts are kept whole."""
    from pyspark.sql import functions as F

    folder = tmp_path_factory.mktemp("narrow")
    for name in ("leads_funnel", "web_orders"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        day = F.regexp_extract(F.col("date"), r"^([0-9]{4}-[0-9]{2})", 1)
        df.where((day == "2024-12") | (day == "") | F.col("date").isNull()).write.parquet(
            str(folder / f"{name}.parquet")
        )
    for name in ("channels", "leads_funnel_refresh", "web_orders_refresh"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("funnelkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", str(warehouse))
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()

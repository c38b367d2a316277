"""Spark session and sample data paths for tests."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from electorate.session import build_session

# Tests run thousands of tiny jobs, where the optimising JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def local_session() -> SparkSession:
    """Build a small local session with a half-hour UTC offset and DST to expose time zone bugs."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)

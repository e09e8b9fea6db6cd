"""Spark session and dataset configuration for tests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from wattloom.session import build_session


def create_local_session() -> SparkSession:
    """Create a local Spark session that uses all available cores."""
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # Thousands of compiled plans would fill the JVM's default code cache and disable the JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )


def get_dataset_dir() -> str:
    """Return the path of the `TEST_DATA_SET` dataset (sf0.01 by default) under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.01")
    )

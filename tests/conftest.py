"""Shared fixtures."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.environment import get_dataset_dir, create_local_session
from tests.sample import DatasetBuilder
from wattloom.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_dataset_dir()


@pytest.fixture
def sample(spark: SparkSession, tmp_path: Path) -> DatasetBuilder:
    return DatasetBuilder(spark, tmp_path / "landing")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

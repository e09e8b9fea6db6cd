"""Load the manually maintained dimension files into a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wattloom.functions.logic import explode_literals
from wattloom.quality.checks import CheckResult, run_suite
from wattloom.quality.suites import dimension_suite
from wattloom.session import run_concurrently
from wattloom.sources.dimensions import read_dimension
from wattloom.storage.scratch import materialize
from wattloom.storage.warehouse import DIMENSION_TABLES, Warehouse
from wattloom.vocabulary import FUEL_GROUPS


def read_dimensions(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Read and materialize the three dimension CSV files, so that parse errors are raised here."""
    dimension_dfs = run_concurrently(
        spark,
        *(
            partial(materialize, read_dimension(spark, csv_dir, name))
            for name in DIMENSION_TABLES
        ),
    )
    return dict(zip(DIMENSION_TABLES, dimension_dfs, strict=True))


def load_dimensions(warehouse: Warehouse, csv_dir: str) -> list[CheckResult]:
    """Overwrite the dimension tables with the CSV files in `csv_dir` and return their quality check results.

    A parse error leaves the tables unchanged. A file with duplicate keys is stored, but blocks publication
    until it is fixed.
    """
    tables = read_dimensions(warehouse.spark, csv_dir)
    results, *_ = run_concurrently(
        warehouse.spark,
        partial(run_suite, warehouse, "dimensions", dimension_suite(), tables),
        *(partial(warehouse[name].replace, df) for name, df in tables.items()),
    )
    return results


def get_authority_fuel_groups(warehouse: Warehouse) -> DataFrame:
    """Return every combination of authority and fuel group in use, joined to its retirement record, if any."""
    join_key = ["ba_code", "fuel_group"]
    code_counts_df = (
        warehouse["fuel_types"]
        .read()
        .groupBy("fuel_group")
        .agg(count("*").alias("n_fuel_codes"))
    )
    return (
        warehouse["authorities"]
        .read()
        .withColumn("fuel_group", explode_literals(FUEL_GROUPS))
        .join(code_counts_df, "fuel_group")
        .join(warehouse["fuel_retirements"].read(), join_key, "left")
    )

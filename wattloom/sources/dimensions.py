"""Read and write manually maintained dimension CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.dataset import INPUT_SCHEMAS

# Standard CSV with a header. An unquoted empty field is null and a quoted one is an empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark applies `nullValue` to quoted fields too, so the marker must be a string that never appears in the data.
UNUSED_NULL_MARKER = "\0"


def read_dimension(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<directory>/<name>.csv` with its declared schema, failing on a header or type mismatch."""
    reader = spark.read.options(
        **CSV_DIALECT,
        nullValue=UNUSED_NULL_MARKER,
        mode="FAILFAST",
        enforceSchema="false",
    )
    return reader.schema(INPUT_SCHEMAS[name]).csv(f"{directory}/{name}.csv")


def export_dimension(df: DataFrame, directory: str, name: str) -> None:
    """Write a dimension as editable CSV that round-trips exactly through `read_dimension`."""
    df.write.options(**CSV_DIALECT).csv(f"{directory}/{name}.csv")

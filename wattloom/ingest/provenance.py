"""Provenance checks that use each row's `load_source` to determine whether data is real.

Provenance is tracked per row because a later load could overwrite a warehouse-level flag.
Unrecognised sources are treated as untrusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from wattloom.functions.logic import first_matching_label
from wattloom.outcome import WarehouseStateError
from wattloom.sources.dataset import DELIVERY_ORDER
from wattloom.vocabulary import BULK, FIXTURES, READING_KEY, REAL_SOURCES

# Provenance labels under which each action is allowed.
ALLOWED_PROVENANCE = {
    "load_real": ("real", "empty"),
    "load_fixtures": ("fixtures", "empty"),
    "publish": ("real",),
}

# Source types are bit flags so they can be aggregated across rows with `bit_or`.
_REAL, _FIXTURES, _UNKNOWN = 1, 2, 4


def _classify_source() -> Column:
    source = col("load_source")
    return (
        when(source.isin(*REAL_SOURCES), _REAL)
        .when(source == FIXTURES, _FIXTURES)
        .otherwise(_UNKNOWN)
    )


def _provenance_label(source_mask: Column) -> Column:
    return first_matching_label(
        {
            "empty": source_mask.isNull(),
            "unknown": source_mask >= _UNKNOWN,
            "real": source_mask == _REAL,
            "fixtures": source_mask == _FIXTURES,
        },
        "mixed",
    )


def classify_provenance(sources_df: DataFrame) -> str:
    """Classify a dataset by its `load_source` values as "empty", "unknown", "real", "fixtures" or "mixed".

    Every load runs this over the full history. Real rows only need an existence check, and the filter for
    the remaining rows is pushed down so Parquet can skip row groups that contain only real data.
    """
    is_real = col("load_source").isin(*REAL_SOURCES)
    real_bit = 0 if sources_df.filter(is_real).isEmpty() else _REAL
    other_sources_df = sources_df.filter(~is_real | isnull("load_source"))
    source_mask = coalesce(bit_or(_classify_source()), lit(0)) + real_bit
    return other_sources_df.agg(_provenance_label(nullif(source_mask, lit(0)))).first()[
        0
    ]


def require_allowed_provenance(sources_df: DataFrame, action: str) -> None:
    """Raise `WarehouseStateError` unless `ALLOWED_PROVENANCE` permits `action` for the data's provenance."""
    provenance = classify_provenance(sources_df)
    if provenance not in ALLOWED_PROVENANCE[action]:
        raise WarehouseStateError(
            f"'{action}' needs a store that is {' or '.join(ALLOWED_PROVENANCE[action])}, not {provenance}"
        )


def classify_provenance_by_scope(
    load_log_df: DataFrame, authorities_df: DataFrame
) -> DataFrame:
    """Return provenance labels and allowed actions for the whole load log and for each respondent in either input.

    `verdict` covers only the latest readings; `verdict_ever` also includes superseded ones.
    """
    reading_sources_df = load_log_df.groupBy(*READING_KEY).agg(
        max_by("load_source", struct(*DELIVERY_ORDER)).alias("load_source"),
        bit_or(_classify_source()).alias("kinds_ever"),
    )
    source_flags_df = reading_sources_df.select(
        "respondent",
        _classify_source().alias("kinds"),
        "kinds_ever",
        (col("load_source") == BULK).alias("is_provisional"),
    ).unionByName(
        authorities_df.selectExpr("ba_code AS respondent"), allowMissingColumns=True
    )
    scope_columns = expr("stack(2, 'respondent', respondent, 'store', '*')").alias(
        "scope", "member"
    )
    store_placeholder_df = load_log_df.sparkSession.sql(
        "SELECT 'store' AS scope, '*' AS member"
    )
    return (
        source_flags_df.select("*", scope_columns)
        .unionByName(store_placeholder_df, allowMissingColumns=True)
        .groupBy("scope", col("member").alias("respondent"))
        .agg(
            _provenance_label(bit_or("kinds")).alias("verdict"),
            _provenance_label(bit_or("kinds_ever")).alias("verdict_ever"),
            count("kinds").alias("n_rows"),
            count_if("is_provisional").alias("n_provisional"),
        )
        .withColumns(
            {
                f"may_{action}": col("verdict").isin(*allowed)
                for action, allowed in ALLOWED_PROVENANCE.items()
            }
        )
    )

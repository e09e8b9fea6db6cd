"""Impute demand for hours with missing or invalid values.

Log demand is modeled as the authority's weekday or weekend level, plus its typical shape at that local
hour, plus a slowly drifting anomaly such as weather effects. Level and shape are fitted on all
observed hours; the anomaly is interpolated from nearby observed hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, ln, percentile_approx

from wattloom.functions.clock import to_epoch_hour, is_weekend
from wattloom.functions.logic import explode_literals, first_matching_label
from wattloom.models.flags import EXTREME_MWH
from wattloom.operators.lookup import join_lookup
from wattloom.storage.scratch import materialize
from wattloom.storage.table import TableSpec
from wattloom.vocabulary import HOUR_KEY

ESTIMATES_LAYOUT = TableSpec(
    "ba_code string, period_utc timestamp_ntz, reason string, reported_mwh double, estimate_mwh double",
    HOUR_KEY,
)

BAD, HIDDEN = "bad", "hidden"
# One in this many valid hours is held out from training and also imputed, to measure the model's error.
HOLDOUT_INTERVAL = 50
# Values further than this from the expected value, on a natural log scale, are excluded as outliers.
OUTLIER_THRESHOLD = 0.4
# Distances in hours at which anomalies are looked up for inverse distance weighting.
NEIGHBOUR_DISTANCES = (1, 2, 3, 6, 12, 24)
# Weight of the zero-anomaly prior, which dominates when few nearby hours are observed.
PRIOR_WEIGHT = 0.02

_LEVEL_KEY = ["ba_code", "is_weekend"]
_SHAPE_KEY = ["ba_code", "local_hour"]


def _label_hours(demand_df: DataFrame) -> DataFrame:
    is_invalid = expr(f"(demand_mwh > 0 AND demand_mwh <= {EXTREME_MWH}) IS NOT TRUE")
    epoch_hour = to_epoch_hour("period_utc")
    return demand_df.select(
        *HOUR_KEY,
        epoch_hour.alias("hour"),
        "local_hour",
        is_weekend("local_date").alias("is_weekend"),
        first_matching_label(
            {BAD: is_invalid, HIDDEN: epoch_hour % HOLDOUT_INTERVAL == 0}
        ).alias("reason"),
        col("demand_mwh").alias("reported_mwh"),
    )


def _with_baseline_demand(hours_df: DataFrame) -> DataFrame:
    """Add baseline log demand as `usual`, dropping authorities that have no observed hours."""
    observed_df = hours_df.filter("reason IS NULL").withColumn(
        "known", ln("reported_mwh")
    )
    levels_df = (
        observed_df.groupBy("ba_code")
        .agg(
            *(
                expr(f"avg(known) FILTER (WHERE is_weekend = {flag}) AS on_{flag}")
                for flag in ("true", "false")
            )
        )
        .selectExpr(
            "ba_code",
            "stack(2, true, coalesce(on_true, on_false), false, coalesce(on_false, on_true)) AS (is_weekend, level)",
        )
    )
    offsets_df = join_lookup(observed_df, levels_df, _LEVEL_KEY).selectExpr(
        *_SHAPE_KEY, "known - level AS offset"
    )
    initial_shapes_df = offsets_df.groupBy(*_SHAPE_KEY).agg(
        avg("offset").alias("rough")
    )
    shapes_df = (
        offsets_df.join(initial_shapes_df, _SHAPE_KEY)
        .filter(f"abs(offset - rough) <= {OUTLIER_THRESHOLD}")
        .groupBy(*_SHAPE_KEY)
        .agg(avg("offset").alias("shape"))
    )
    return (
        join_lookup(hours_df, levels_df, _LEVEL_KEY)
        .join(shapes_df, _SHAPE_KEY, "left")
        .selectExpr(*hours_df.columns, "level + coalesce(shape, 0) AS usual")
    )


def estimate_demand(demand_df: DataFrame) -> DataFrame:
    """Impute `estimate_mwh`, to the nearest kWh, for invalid and holdout hours. Both are excluded from training."""
    hours_df = materialize(_with_baseline_demand(materialize(_label_hours(demand_df))))
    anomalies_df = (
        hours_df.filter("reason IS NULL")
        .selectExpr("ba_code", "hour", "ln(reported_mwh) - usual AS anomaly")
        .filter(f"abs(anomaly) <= {OUTLIER_THRESHOLD}")
    )
    hour_offsets = [
        sign * distance for distance in NEIGHBOUR_DISTANCES for sign in (-1, 1)
    ]
    weight_sql = "if(anomaly IS NULL, 0, 1 / abs(shift))"
    return (
        hours_df.filter("reason IS NOT NULL")
        .withColumn("shift", explode_literals(hour_offsets))
        .withColumn("hour", col("hour") + col("shift"))
        .join(anomalies_df, ["ba_code", "hour"], "left")
        .groupBy(*HOUR_KEY, "reason", "reported_mwh", "usual")
        .agg(
            expr(
                f"sum({weight_sql} * coalesce(anomaly, 0)) / (sum({weight_sql}) + {PRIOR_WEIGHT}) AS drift"
            )
        )
        .selectExpr(
            *HOUR_KEY,
            "reason",
            "reported_mwh",
            "round(exp(usual + drift), 3) AS estimate_mwh",
        )
    )


def compute_holdout_error(estimates_df: DataFrame) -> float | None:
    """Return the approximate median absolute relative error on the holdout hours."""
    error = F.abs(col("estimate_mwh") / col("reported_mwh") - 1)
    return (
        estimates_df.filter(col("reason") == HIDDEN)
        .agg(percentile_approx(error, 0.5))
        .first()[0]
    )

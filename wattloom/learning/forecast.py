"""Day-ahead forecasting of hourly demand.

All authorities share one linear model. It predicts the log ratio of demand to the same hour of the previous
day, which does not depend on an authority's size, so a new authority can be forecast from its second day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hour, unix_date

from wattloom.functions.balance import is_clean
from wattloom.functions.clock import day_of, is_weekend
from wattloom.operators.series import with_bounded_window
from wattloom.vocabulary import HOUR_KEY

DAYS_PER_WEEK = 7
# Natural log ratios beyond this magnitude are outliers. Clipping them limits their influence on the fit.
MAX_LOG_RATIO = 0.2
RIDGE_PENALTY = 0.002

FEATURES = (
    "weekend_step",
    "prior_weekend_step",
    "weekend_excess",
    "prior_step",
    "excess",
    "step_a_week_ago",
)


def _lag_columns(same_hour: WindowSpec) -> dict[str, Column]:
    past_week = same_hour.rangeBetween(-DAYS_PER_WEEK, -1)
    return {
        **{
            f"{name}_{lag}": F.max(name).over(same_hour.rangeBetween(-lag, -lag))
            for name, lag_days in (
                ("demand_mwh", (1, 2, DAYS_PER_WEEK, DAYS_PER_WEEK + 1)),
                ("weekend", (1, 2)),
            )
            for lag in lag_days
        },
        "week_mwh": avg("demand_mwh").over(past_week),
        "week_weekend": avg("weekend").over(past_week),
    }


def _clipped_log_ratio_sql(denominator: str, numerator: str) -> str:
    return f"least(greatest(coalesce(ln({numerator} / {denominator}), 0), -{MAX_LOG_RATIO}), {MAX_LOG_RATIO})"


def build_forecast_features(demand_df: DataFrame) -> DataFrame:
    """Build the `step` label and `FEATURES` for each valid hour with a valid `baseline_mwh` one day earlier.

    The features use only the calendar and the same hour of earlier days.
    """
    valid_df = demand_df.filter(is_clean() & (col("demand_mwh") > 0)).select(
        *HOUR_KEY,
        "demand_mwh",
        hour("period_utc").alias("utc_hour"),
        unix_date(day_of("period_utc")).alias("day"),
        is_weekend("local_date").cast("double").alias("weekend"),
    )
    return (
        with_bounded_window(
            valid_df,
            ["ba_code", "utc_hour"],
            "day",
            _lag_columns,
            before=DAYS_PER_WEEK + 1,
        )
        .filter("demand_mwh_1 IS NOT NULL")
        .selectExpr(
            *HOUR_KEY,
            "demand_mwh",
            "demand_mwh_1 AS baseline_mwh",
            f"{_clipped_log_ratio_sql('demand_mwh_1', 'demand_mwh')} AS step",
            "weekend - weekend_1 AS weekend_step",
            "coalesce(weekend_1 - weekend_2, 0) AS prior_weekend_step",
            "weekend_1 - week_weekend AS weekend_excess",
            f"{_clipped_log_ratio_sql('demand_mwh_2', 'demand_mwh_1')} AS prior_step",
            f"{_clipped_log_ratio_sql('week_mwh', 'demand_mwh_1')} AS excess",
            f"{_clipped_log_ratio_sql(f'demand_mwh_{DAYS_PER_WEEK + 1}', f'demand_mwh_{DAYS_PER_WEEK}')} AS step_a_week_ago",
        )
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit the model in one pass over the training data and save it to a new directory."""
    # An all-zero row lets the model fit without any history, in which case it predicts the previous day's demand.
    zero_row_df = train_df.sparkSession.sql(
        "SELECT " + ", ".join(f"0D AS {name}" for name in ("step", *FEATURES))
    )
    regression = LinearRegression(
        labelCol="step",
        predictionCol="predicted_step",
        solver="normal",
        fitIntercept=False,
        regParam=RIDGE_PENALTY,
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    )
    pipeline.fit(train_df.select("step", *FEATURES).unionByName(zero_row_df)).save(
        model_path
    )


def forecast(features_df: DataFrame, model_path: str) -> DataFrame:
    """Forecast demand with the saved model, rounded to the nearest kilowatt-hour."""
    predictions_df = PipelineModel.load(model_path).transform(features_df)
    return predictions_df.selectExpr(
        *HOUR_KEY,
        "demand_mwh",
        "baseline_mwh",
        "round(baseline_mwh * exp(predicted_step), 3) AS forecast_mwh",
    )


def compute_mean_errors(forecasts_df: DataFrame) -> Row:
    """Return the mean absolute relative error of the `forecast` and of the previous-day `baseline`."""
    error_exprs = (
        f"avg(abs({name}_mwh - demand_mwh) / demand_mwh) AS {name}"
        for name in ("forecast", "baseline")
    )
    return forecasts_df.selectExpr(*error_exprs).first()

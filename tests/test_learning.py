import math
import random
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import reference_sigma_clip
from tests.helpers import collect_by_key, create_df, rows
from tests.sample import DatasetBuilder, at
from wattloom.functions.clock import moment
from wattloom.learning import jobs, shapes
from wattloom.learning.bands import BIN_RESOLUTION, MAX_CLIP_ITERATIONS, tolerance_bands
from wattloom.learning.imputation import estimate_demand
from wattloom.models.lineage import TableRegistry
from wattloom.storage.scratch import materialize

DAYS = 21
PEAK_HOURS = {"dawn": 5, "noon": 11, "dusk": 17, "night": 23}


@pytest.mark.parametrize("resolution", [BIN_RESOLUTION, 2])
def test_tolerance_bands_match_reference_sigma_clipping_at_any_resolution(
    spark, resolution
):
    rng = random.Random(5)
    residuals = {
        "heavy tails": [
            rng.gauss(0.01, 0.02) * rng.choice([1] * 9 + [20]) for _ in range(2000)
        ],
        "never settles": [0.0] * 50
        + [30.0**power for power in range(MAX_CLIP_ITERATIONS + 5)],
        "all equal": [0.1] * 7,
        "single": [-0.3],
    }
    df = create_df(
        spark,
        "ba_code string, residual double",
        *((code, x) for code in residuals for x in residuals[code]),
    )
    actual = {code: stats for code, *stats in rows(tolerance_bands(df, resolution))}
    assert actual == {
        code: pytest.approx(reference_sigma_clip(values), rel=1e-9)
        for code, values in residuals.items()
    }
    assert actual["never settles"][2] == MAX_CLIP_ITERATIONS


@pytest.fixture(scope="module")
def demand(spark, tmp_path_factory):
    """Demand for four authorities of different scale and peak hour, with weekend dips, noise, anomalies and gaps."""
    sample = DatasetBuilder(spark, tmp_path_factory.mktemp("learning"))
    rng = random.Random(6)
    for exponent, (code, peak_hour) in enumerate(PEAK_HOURS.items(), start=1):
        sample.authority(code)
        for hour in range(24 * DAYS):
            seasonality = 1 + 0.25 * math.cos((hour - peak_hour) * math.pi / 12)
            mwh = (
                5**exponent
                * 40
                * seasonality
                * (0.9 if at(hour).weekday() >= 5 else 1)
                * rng.gauss(1, 0.005)
            )
            if hour not in range(200, 230):
                sample.demand(
                    at(hour),
                    {30: mwh * 4, 60: 0, 90: None, 120: -mwh}.get(hour, mwh),
                    code,
                )
    sample.authority("never good")
    sample.demand(at(0), 600_000, "never good")
    return materialize(TableRegistry(sample.land())["demand_hours"])


def test_days_cluster_by_shape_regardless_of_partitioning(demand, warehouse):
    clusters = rows(jobs.run_day_shape_clustering(warehouse, demand))
    authority_clusters = {(code, cluster) for code, _, cluster, _ in clusters}
    assert (
        len(authority_clusters)
        == len({cluster for _, cluster in authority_clusters})
        == 4
    )
    assert len(clusters) == 4 * (DAYS - 6)

    vectors = np.array([shape for *_, shape in rows(shapes.day_shapes(demand))])
    labels = np.array([cluster for _, _, cluster, _ in clusters])
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert [distance for *_, distance in clusters] == pytest.approx(
        np.linalg.norm(vectors - centroids[labels], axis=1)
    )
    stored = collect_by_key(
        warehouse.table("learned/day_shapes", shapes.MEAN_SHAPES_LAYOUT).read(),
        "cluster_id",
        "mean_shape",
    )
    assert np.array(list(stored.values())) == pytest.approx(centroids)

    repartitioned_clusters = rows(
        jobs.run_day_shape_clustering(warehouse, demand.repartition(7))
    )
    assert [row[:3] for row in repartitioned_clusters] == [row[:3] for row in clusters]


@pytest.mark.parametrize("n_days", range(5))
def test_small_input_produces_one_cluster_per_day(demand, warehouse, n_days):
    subset_df = demand.filter(
        col("ba_code").isin(list(PEAK_HOURS)[:n_days])
        & (col("period_utc") < moment(at(24)))
    )
    actual = rows(
        jobs.run_day_shape_clustering(warehouse, subset_df), "cluster_id", "distance"
    )
    assert actual == [(cluster, 0) for cluster in range(n_days)]


def test_forecast_outperforms_previous_day_baseline_without_target_leakage(
    demand, warehouse
):
    test_start = at(24 * (DAYS - 7))
    last_day = at(24 * (DAYS - 1))
    forecasts = rows(jobs.run_demand_forecast(warehouse, demand, test_start))
    actual, baseline, forecast = np.array([row[2:] for row in forecasts]).T
    errors = {"forecast_mean": np.mean(abs(forecast / actual - 1))}
    errors["forecast_baseline_mean"] = np.mean(abs(baseline / actual - 1))
    assert len(forecasts) == 4 * 24 * 7
    assert errors["forecast_mean"] < 0.5 * errors["forecast_baseline_mean"]
    assert dict(rows(jobs.get_errors_table(warehouse).read())) == pytest.approx(errors)

    perturbed_mwh = col("demand_mwh") * when(
        col("period_utc") >= moment(last_day), 2
    ).otherwise(1)
    perturbed_rows = rows(
        jobs.run_demand_forecast(
            warehouse, demand.withColumn("demand_mwh", perturbed_mwh), test_start
        )
    )
    assert [row[4] for row in perturbed_rows] == list(forecast)


def test_forecast_falls_back_to_baseline_without_training_data(demand, warehouse):
    for *_, baseline, forecast in rows(
        jobs.run_demand_forecast(warehouse, demand, at(0))
    ):
        assert forecast == pytest.approx(baseline, abs=0.001)


def test_imputation_outperforms_previous_hour_baseline_without_target_leakage(
    demand, warehouse
):
    def is_holdout(period):
        return (period - datetime(1970, 1, 1)) % timedelta(hours=50) == timedelta(0)

    estimates = rows(jobs.run_demand_imputation(warehouse, demand))
    reported = {
        (code, period): mwh
        for code, period, mwh in rows(demand, "ba_code", "period_utc", "demand_mwh")
    }
    invalid = {(code, at(hour)) for code in PEAK_HOURS for hour in (60, 90, 120)}
    holdout = {
        key for key in reported if is_holdout(key[1]) and key[0] in PEAK_HOURS
    } - invalid
    assert {row[:2]: row[2] for row in estimates} == dict.fromkeys(
        invalid, "bad"
    ) | dict.fromkeys(holdout, "hidden")
    assert all(0 < row[4] < math.inf for row in estimates)

    error = median(
        abs(estimate / mwh - 1)
        for *_, reason, mwh, estimate in estimates
        if reason == "hidden"
    )
    baseline = {
        (code, period): reported.get((code, period - timedelta(hours=1)))
        for code, period in holdout
    }
    assert error < 0.5 * median(
        abs(mwh / reported[key] - 1) for key, mwh in baseline.items() if mwh
    )
    assert dict(rows(jobs.get_errors_table(warehouse).read())) == {
        "imputation_median": pytest.approx(error, rel=0.25)
    }

    is_estimated = col("period_utc").isin(
        *map(moment, {period for _, period in holdout | invalid})
    )
    perturbed_df = demand.withColumn(
        "demand_mwh", col("demand_mwh") * when(is_estimated, 1.5).otherwise(1)
    )
    assert [row[4] for row in rows(estimate_demand(perturbed_df))] == [
        row[4] for row in estimates
    ]

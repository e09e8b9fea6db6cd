import random
from itertools import pairwise
from statistics import median

import numpy as np
import pytest

from tests.helpers import collect_by_key, create_df, rows
from wattloom.operators.latest import latest_per_key
from wattloom.operators.quantiles import exact_quantiles
from wattloom.operators.series import GAP_BLOCK_TICKS, find_gaps, trailing_median


def test_latest_per_key_returns_entire_latest_row(spark):
    records = [
        ("a", 1, 9, 5.0, "x"),
        ("a", 2, 1, 6.0, "y"),
        ("a", 2, 2, None, "z"),
        *[("b", 1, 1, 7.0, None)] * 3,
    ]
    df = create_df(
        spark, "key string, load int, position int, value double, note string", *records
    ).repartition(3)
    assert rows(latest_per_key(df, ["key"], ["load", "position"])) == [
        ("a", 2, 2, None, "z"),
        ("b", 1, 1, 7.0, None),
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "wide": [
            (rng.choice((-1, 1)) * 10 ** rng.uniform(-9, 9), rng.randint(1, 4))
            for _ in range(300)
        ],
        "narrow": [
            (1000 + rng.randrange(40) / 100, rng.randint(1, 50)) for _ in range(300)
        ],
        "around zero": [(-0.0, 1), (0.0, 2), (-1e-12, 1), (1e-12, 1), (None, 7)],
        "single": [(3.0, 1)],
    }
    counts = [(key, value, n) for key, values in groups.items() for value, n in values]
    df = create_df(
        spark, "key string, x double, n bigint", *counts, ("only nulls", None, 2)
    )
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "greatest": 1.0}
    actual = collect_by_key(
        exact_quantiles(df, ["key"], "x", "n", probabilities), "key", *probabilities
    )
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expanded_values = [
            value for value, n in values if value is not None for _ in range(n)
        ]
        assert actual[key] == pytest.approx(
            np.quantile(expanded_values, list(probabilities.values())), rel=1e-9, abs=0
        )


@pytest.mark.parametrize(("oldest", "newest"), [(5, 0), (7, 1)])
def test_trailing_median_matches_brute_force_across_blocks(spark, oldest, newest):
    rng = random.Random(2)
    series = [
        (key, tick, float(rng.randint(-9, 9)))
        for key in "ab"
        for tick in rng.sample(range(-70, 70), 60)
    ]
    expected = []
    for key, tick, _ in series:
        window = [
            value
            for row_key, row_tick, value in series
            if row_key == key and newest <= tick - row_tick <= oldest
        ]
        expected.append((key, tick, len(window), median(window) if window else None))
    df = create_df(spark, "key string, tick bigint, value double", *series)
    result_df = trailing_median(df, ["key"], "tick", "value", oldest, newest)
    assert rows(result_df, "key", "tick", "window_size", "window_median") == sorted(
        expected
    )


def test_finds_gaps_within_and_between_blocks(spark):
    block_size = GAP_BLOCK_TICKS
    ticks = [
        -3,
        -1,
        0,
        1,
        5,
        block_size - 1,
        block_size,
        block_size + 2,
        5 * block_size,
        6 * block_size + 1,
    ]
    df = create_df(
        spark,
        "key string, tick bigint",
        *(("a", tick) for tick in ticks * 2),
        ("lone", 3)
    )
    expected = [
        ("a", prev_tick + 1, tick - 1)
        for prev_tick, tick in pairwise(ticks)
        if tick > prev_tick + 1
    ]
    assert rows(find_gaps(df, ["key"], "tick")) == expected

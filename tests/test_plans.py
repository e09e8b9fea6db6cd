from datetime import date, datetime

from tests.helpers import collect_by_key, rows
from tests.sample import at
from wattloom.plans.queries import reprocess_windows

RUN_TIME = datetime(2025, 12, 2, 8)


def test_late_fuel_data_extends_reprocess_window_up_to_max_lookback(sample):
    for code, fuel_hour in {
        "prompt": 0,
        "lagging": -50,
        "dead": -400,
        "fuelless": None,
    }.items():
        sample.authority(code)
        for hour in (-400, -96, -50, 0):
            sample.demand(at(hour), 100, code)
        if fuel_hour is not None:
            sample.fuels(at(fuel_hour), {"NG": 100}, code)
    sample.authority("new")
    sample.demand(at(-900), 100, "new", loaded=datetime(2026, 3, 17))
    assert collect_by_key(
        sample.query(reprocess_windows),
        "ba_code",
        "reprocess_from",
        "n_hours_to_rebuild",
    ) == {
        "prompt": (at(-96), 2),
        "fuelless": (at(-96), 2),
        "lagging": (at(-50 - 96), 3),
        "dead": (at(-14 * 24 - 96), 4),
        "new": (None, 1),
    }

"""Default timestamps for the named queries, which callers can override.

Jobs take their run time as an argument, so every nightly run is reproducible.
"""

from datetime import datetime

# The nightly run whose responses and files have landed but are not loaded yet.
RUN_TIME = datetime(2026, 3, 18, 8)

# Readings ingested at or after this timestamp belong to the latest load.
LATEST_LOAD_START = datetime(2026, 3, 17)

# First hour of the historical data to reprocess.
REPLAY_SINCE = datetime(2026, 2, 1)

# The upcoming run that requests are planned for, and the start of its replay.
PLANNED_RUN_TIME = datetime(2026, 4, 2, 8)
PLANNED_REPLAY_SINCE = datetime(2026, 1, 15)

# Forecast models are trained on the hours before this timestamp and tested on the rest.
FORECAST_TEST_START = datetime(2026, 3, 11)

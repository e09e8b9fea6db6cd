"""Codes and key columns shared across the library."""

# The publisher's two feeds.
REGION_ROUTE = "region_data"
FUEL_ROUTE = "fuel_mix"
ROUTES = (REGION_ROUTE, FUEL_ROUTE)

# Source of a stored reading. Bulk rows are provisional; fixtures are test data.
API = "api"
BULK = "bulk"
FIXTURES = "fixtures"
REAL_SOURCES = (API, BULK)

# Load type of a request.
INCREMENTAL = "incremental"
BACKFILL = "backfill"
REPLAY = "replay"

# Validation status of a response, page or file that passed every check.
OK = "ok"

# The only accepted unit of measurement.
UNITS = "megawatthours"

# Maps the region feed's series codes to metric names.
METRIC_NAMES = {"D": "demand", "NG": "net_generation", "TI": "total_interchange"}

# Groups and categories of the fuel dimension. VRE is variable renewable energy.
FUEL_GROUPS = (
    "coal",
    "natural_gas",
    "oil",
    "nuclear",
    "hydro",
    "solar",
    "wind",
    "geothermal",
    "storage",
    "other",
)
VRE_GROUPS = ("solar", "wind")
FUEL_CATEGORIES = ("fossil", "nuclear", "renewable", "storage", "other")

# A route/respondent pair identifies one respondent's feed; a window is the time range of one request for that pair.
ROUTE_RESPONDENT_KEY = ["route_key", "respondent"]
WINDOW_KEY = [*ROUTE_RESPONDENT_KEY, "window_start", "window_end"]

# `period_utc` comes first because sorting is fastest when the leading column has high cardinality.
READING_KEY = ["period_utc", "respondent", "series_code", "route_key"]
# The same columns in output order.
READING_LABEL_COLUMNS = [*ROUTE_RESPONDENT_KEY, "period_utc", "series_code"]

HOUR_KEY = ["ba_code", "period_utc"]
DAY_KEY = ["ba_code", "local_date"]

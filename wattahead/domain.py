"""Electricity market constants: regions, signals, feature names and models."""

from datetime import timedelta

from wattahead.functions.names import diff_name, regional_name

REGIONS = ("NSW", "QLD", "SA", "VIC")
# The anchor region's readings define each market's time range.
ANCHOR_REGION = "NSW"
# Default region whose forecast error is used for model selection.
MODEL_SELECTION_REGION = "SA"

# Period types in the electricity feed: observed values and the market operator's forecast.
ACTUAL = "Actual"
FORECAST = "Forecast"

MARKET_SIGNALS = ("price", "scheduled_generation")
OUTLOOK_SIGNALS = ("price_forecast", "scheduled_generation_forecast")
WEATHER_SIGNALS = (
    "temperature",
    "rain_prob",
    "wind_speed",
    "wind_direction",
    "cloud_cover",
    "pressure",
)
SIGNALS = MARKET_SIGNALS + WEATHER_SIGNALS + OUTLOOK_SIGNALS
# Per-region columns of the feature table: each signal and its hourly difference.
MEASURES = SIGNALS + tuple(diff_name(signal) for signal in SIGNALS)

CALENDAR_FIELDS = (
    "year",
    "month",
    "day",
    "dayofweek",
    "dayofyear",
    "is_quarter_end",
    "hour",
)

TARGETS = tuple(regional_name("price", region) for region in REGIONS)
MEASURED_FEATURES = tuple(
    regional_name(measure, region)
    for measure in MEASURES
    if measure != "price"
    for region in REGIONS
)
FEATURES = MEASURED_FEATURES + CALENDAR_FIELDS

# Neural network inputs. Order matters: convolutional and recurrent layers read them as a sequence.
NETWORK_INPUTS = (
    "d_price_nsw",
    "d_price_qld",
    "d_price_sa",
    "d_price_vic",
    "d_temperature_qld",
    "d_wind_speed_qld",
    "d_wind_direction_qld",
    "d_pressure_qld",
    "d_temperature_vic",
    "d_wind_speed_vic",
    "d_wind_direction_vic",
    "d_temperature_sa",
    "d_wind_speed_sa",
    "d_wind_direction_sa",
    "scheduled_generation_nsw",
    "scheduled_generation_qld",
    "scheduled_generation_sa",
    "scheduled_generation_vic",
    "temperature_nsw",
    "wind_speed_nsw",
    "wind_direction_nsw",
    "temperature_qld",
    "wind_speed_qld",
    "wind_direction_qld",
    "temperature_vic",
    "wind_speed_vic",
    "wind_direction_vic",
    "temperature_sa",
    "wind_speed_sa",
    "wind_direction_sa",
    "cloud_cover_sa",
    "d_temperature_nsw",
    "d_wind_speed_nsw",
    "d_wind_direction_nsw",
    "dayofweek",
    "hour",
)

HORIZONS = tuple(range(1, 25))

# Candidate models. Ties are broken in favour of the model listed first.
MODEL_NAMES = ("linear", "forest", "gru", "conv", "conv_single", "dense")
# Number of features selected for each model family, ranked by correlation.
LINEAR_FEATURE_COUNT = 19
FOREST_FEATURE_COUNT = 21

# Price threshold, in dollars per MWh, above which an hour counts as a spike.
SPIKE_PRICE = 300
# A reading is late when it arrives more than this long after its event time.
LATE_AFTER = timedelta(hours=1)
# The history service truncates responses at this many rows.
RESPONSE_ROW_CAP = 10_000

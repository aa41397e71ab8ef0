"""Column names shared by the meter panel and every job built on it."""

KEY = ["building_id", "ts"]

# Weather observed at the building's site for the metered hour.
WEATHER = ["temp_c", "wind_ms", "humidity_pct", "precip_mm", "sunshine_hr"]

# Usage followed by the weather measures.
MEASURES = ["kwh"] + WEATHER

# Equipment flags, constant per building.
FLAGS = ["has_nonelectric_cooling", "has_solar"]

PANEL_COLUMNS = KEY + ["location"] + MEASURES + FLAGS + ["received_at"]

# Calendar, lag, rolling and comfort features used by the surge classifiers.
CALENDAR_FEATURES = ["year", "month", "day", "hour", "dow", "hour_sin", "hour_cos", "is_weekend"]
LAG_FEATURES = ["temp_lag1", "temp_lag24"]
ROLLING_FEATURES = ["temp_ma3", "temp_ma24", "wind_ma24", "sunshine_ma24", "precip_ma24"]
COMFORT_FEATURES = ["apparent_temp", "discomfort_index"]

# The 19 inputs of the final surge classifier.
CLASSIFIER_FEATURES = [
    "temp_c", "wind_ms", "humidity_pct", "precip_mm",
    "month", "day", "dow", "hour_sin", "hour_cos", "is_weekend",
    "temp_lag1", "temp_lag24",
    "temp_ma3", "temp_ma24", "wind_ma24", "sunshine_ma24", "precip_ma24",
    "apparent_temp", "discomfort_index",
]

# The feature-selection base set: the classifier inputs without sunshine_ma24.
SELECTION_FEATURES = [c for c in CLASSIFIER_FEATURES if c != "sunshine_ma24"]

# Block features of the three-hour models.
THREE_HOUR_FEATURES = WEATHER + ["month", "day", "dow", "hour_sin", "hour_cos", "is_weekend"]

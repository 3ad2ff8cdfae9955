"""Declared schemas.  Nothing in stratus infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload field under ``daily`` -> raw table column, in raw table order.  The
# 16 stored measures; ``wind_direction_10m_dominant`` is fetched but not kept.
MEASURE_FIELDS = [
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_mean", "temp_mean"),
    ("temperature_2m_min", "temp_min"),
    ("apparent_temperature_max", "apparent_temp_max"),
    ("apparent_temperature_mean", "apparent_temp_mean"),
    ("apparent_temperature_min", "apparent_temp_min"),
    ("precipitation_sum", "precipitation_sum"),
    ("rain_sum", "rain_sum"),
    ("precipitation_hours", "precipitation_hours"),
    ("precipitation_probability_max", "precipitation_probability_max"),
    ("precipitation_probability_mean", "precipitation_probability_mean"),
    ("precipitation_probability_min", "precipitation_probability_min"),
    ("weather_code", "weather_code"),
    ("wind_speed_10m_max", "wind_speed_10m_max"),
    ("uv_index_max", "uv_index_max"),
    ("uv_index_clear_sky_max", "uv_index_clear_sky_max"),
]

# Daily variables requested from the weather service, in request order.
DAILY_VARIABLES = [
    "temperature_2m_max", "temperature_2m_mean", "temperature_2m_min",
    "apparent_temperature_max", "apparent_temperature_mean", "apparent_temperature_min",
    "precipitation_sum", "rain_sum", "precipitation_hours",
    "precipitation_probability_max", "precipitation_probability_mean",
    "precipitation_probability_min", "weather_code", "wind_speed_10m_max",
    "wind_direction_10m_dominant", "uv_index_max", "uv_index_clear_sky_max",
]

RAW_COLUMNS = [
    "latitude", "longitude", "date",
    "temp_max", "temp_mean", "temp_min",
    "apparent_temp_max", "apparent_temp_mean", "apparent_temp_min",
    "precipitation_sum", "rain_sum", "precipitation_hours",
    "precipitation_probability_max", "precipitation_probability_mean",
    "precipitation_probability_min",
    "weather_code", "wind_speed_10m_max", "uv_index_max", "uv_index_clear_sky_max",
    "city",
]

RAW_KEY = ["latitude", "longitude", "date", "city"]

# The 15 double measures of the raw table (every measure but weather_code).
RAW_DOUBLE_MEASURES = [c for c in RAW_COLUMNS[3:-1] if c != "weather_code"]

RAW_SCHEMA = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
     T.StructField("date", T.DateType())]
    + [T.StructField(c, T.StringType() if c == "weather_code" else T.DoubleType())
       for c in RAW_COLUMNS[3:-1]]
    + [T.StructField("city", T.StringType())]
)

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
])

FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TREND_HISTORY_SCHEMA = T.StructType([
    T.StructField("snapshot_key", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("avg_apparent_temp", T.DoubleType()),
    T.StructField("ma_3m_temp", T.DoubleType()),
    T.StructField("ma_3m_apparent_temp", T.DoubleType()),
    T.StructField("month_date", T.DateType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

# Decoded response body.  Measures are read as doubles except the integer
# weather code; ``time`` stays text until it is unnested.
DAILY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.ArrayType(T.LongType() if name == "weather_code" else T.DoubleType()))
       for name in DAILY_VARIABLES]
)

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()),
    T.StructField("utc_offset_seconds", T.LongType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("daily_units", T.MapType(T.StringType(), T.StringType())),
    T.StructField("daily", DAILY_SCHEMA),
])

TABLE_SCHEMAS = {
    "locations": LOCATIONS_SCHEMA,
    "fetches": FETCHES_SCHEMA,
    "observations": RAW_SCHEMA,
    "trend_history": TREND_HISTORY_SCHEMA,
}

"""Table schemas and fixed vocabularies.

Every read uses one of these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

# The eight pollutant concentrations (ug/m3), in the provider's order.
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# The daily long-form report leaves out o3; every other report keeps all eight.
DAILY_POLLUTANTS = ["co", "no", "no2", "so2", "pm2_5", "pm10", "nh3"]

# Air-quality index labels for the values 1 to 5; anything else is EMPTY.
AQI_LABELS = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
AQI_EMPTY = "EMPTY"

# Default start of history for a site with no cursor: 2020-12-01 00:00 UTC.
DEFAULT_START_EPOCH = 1606780800

# High-water mark of an empty fact table: 2020-11-27 00:00 UTC.
EMPTY_MARK_EPOCH = 1606435200

# Value substituted for a null part of the surrogate key before hashing.
KEY_NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"

_POLLUTANT_FIELDS = [T.StructField(p, T.DoubleType()) for p in POLLUTANTS]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("lon", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("aqi", T.StringType()),
        *_POLLUTANT_FIELDS,
        T.StructField("time", T.StringType()),
    ]
)

# Landed file contents: the raw columns without the load stamp.
LANDED_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "loaded_at"])

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("last_ingested_at", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("accepted_values", T.ArrayType(T.LongType())),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("measurementid", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("measurement_time", T.TimestampType()),
        T.StructField("aqi", T.LongType()),
        T.StructField("aqi_category", T.StringType()),
        *_POLLUTANT_FIELDS,
    ]
)

STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

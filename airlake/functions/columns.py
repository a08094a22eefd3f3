"""Column expressions used across the pipeline.

All calendar arithmetic works on epoch seconds, so day, hour and month
boundaries are UTC whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.schemas import AQI_EMPTY, AQI_LABELS, KEY_NULL_SENTINEL

# Landed file names are readings_<location>_<window_start>-<window_end>.parquet;
# the location may itself hold '_' or '-'.

# Epoch seconds that timestamp_seconds can represent (years 1 to 9999).
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _landed_name_ok(name: Column) -> Column:
    return name.startswith("readings_") & name.endswith(".parquet") & name.contains("_")


def _after_last_underscore(name: Column) -> Column:
    return F.substring_index(name, "_", -1)


def file_location(source_file: Column | str) -> Column:
    """Site name from a landed file name: the text between 'readings_' and the
    last '_'.  Null when the name is not a landed file name.

    Plain substring arithmetic instead of a regular expression: this runs on
    every raw row."""
    name = _col(source_file)
    tail = _after_last_underscore(name)
    n = F.length(name) - F.length(tail) - F.lit(10)
    loc = F.substring(name, F.lit(10), n)
    return F.when(_landed_name_ok(name) & (n > 0), loc)


def file_window_start(source_file: Column | str) -> Column:
    """Start of the fetch window: the integer between the last '_' and the '-' after it."""
    name = _col(source_file)
    start = F.substring_index(_after_last_underscore(name), "-", 1)
    return F.when(_landed_name_ok(name), start.try_cast("bigint"))


def file_ingest_end(source_file: Column | str) -> Column:
    """End of the fetch window (the batch): the integer after the last '-' before '.parquet'."""
    name = _col(source_file)
    stem = F.substring(name, F.lit(1), F.length(name) - F.lit(8))
    return F.when(_landed_name_ok(name), F.substring_index(stem, "-", -1).try_cast("bigint"))


def integer_text(text: Column | str) -> Column:
    """Text holding an integer as a bigint, null otherwise."""
    return _col(text).try_cast("bigint")


def number_text(text: Column | str) -> Column:
    """Text holding a decimal number as a double, null otherwise: 'None', 'NaN',
    'Infinity' and type suffixes as in '1.5f' aren't numbers here."""
    value = _col(text)
    return F.when(value.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), value.try_cast("double"))


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Epoch seconds as a timestamp; null when outside the representable range."""
    e = _col(epoch)
    return F.when(e.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(e))


def epoch_date(epoch: Column | str) -> Column:
    """UTC calendar date of epoch seconds; null when outside the representable range."""
    e = _col(epoch)
    return F.when(e.between(_MIN_EPOCH, _MAX_EPOCH), F.date_from_unix_date(F.floor(e / 86400).cast("int")))


def epoch_hour(epoch: Column | str) -> Column:
    """UTC hour of day (0 to 23) of epoch seconds."""
    return (F.pmod(_col(epoch), F.lit(86400)) / 3600).cast("int")


def ts_epoch(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp."""
    return F.unix_seconds(_col(ts))


def ts_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return epoch_date(ts_epoch(ts))


def ts_hour(ts: Column | str) -> Column:
    """UTC hour of day of a timestamp."""
    return epoch_hour(ts_epoch(ts))


def ts_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(ts_date(ts), "month")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values joined by '-', nulls written as a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(KEY_NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def aqi_label(aqi: Column | str) -> Column:
    """Label of an air-quality index value; EMPTY for anything but 1 to 5."""
    a = _col(aqi)
    expr = F
    for value, label in AQI_LABELS.items():
        expr = expr.when(a == value, F.lit(label))
    return expr.otherwise(F.lit(AQI_EMPTY))


def trimmed(name: Column | str) -> Column:
    """Name without surrounding white space."""
    return F.regexp_replace(_col(name), r"^\s+|\s+$", "")


def renamed(name: Column | str, names: Mapping[str, str]) -> Column:
    """The new name of a site that has one, else its own; all renames apply at once."""
    pairs = [F.lit(text) for pair in names.items() for text in pair]
    return F.coalesce(F.create_map(*pairs)[_col(name)], _col(name)) if pairs else _col(name)

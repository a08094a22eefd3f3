"""Column expressions shared by the jobs: name parsing, keys, casts, labels, UTC calendar."""

from airlake.functions.columns import (
    aqi_label,
    epoch_date,
    epoch_hour,
    epoch_to_timestamp,
    file_ingest_end,
    file_location,
    file_window_start,
    integer_text,
    number_text,
    renamed,
    surrogate_key,
    trimmed,
    ts_date,
    ts_epoch,
    ts_hour,
    ts_month,
)

__all__ = [
    "aqi_label",
    "epoch_date",
    "epoch_hour",
    "epoch_to_timestamp",
    "file_ingest_end",
    "file_location",
    "file_window_start",
    "integer_text",
    "number_text",
    "renamed",
    "surrogate_key",
    "trimmed",
    "ts_date",
    "ts_epoch",
    "ts_hour",
    "ts_month",
]

"""airlake: a Spark-native pipeline for hourly air-quality readings.

The package ingests provider responses, lands and appends them to a raw
table, stages and deduplicates the readings, upserts them into a
day-partitioned fact table (in batch or with Structured Streaming), runs
declared data-quality checks and builds the daily, monthly and
year-over-year reports.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the cluster scales it.
"""

from airlake.schemas import POLLUTANTS, DAILY_POLLUTANTS

__all__ = ["POLLUTANTS", "DAILY_POLLUTANTS"]

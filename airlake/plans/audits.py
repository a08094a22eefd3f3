"""Audit and time-series jobs over the tables of a folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import audits, series, staging
from airlake.operators.profiles import DEFAULT_LIMITS
from airlake.sources.tables import locations, raw_readings


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_readings(raw_readings(spark, folder), keep_day=True)


def raw_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: loads, rows, distinct readings and window violations."""
    return audits.raw_batch_audit(raw_readings(spark, folder))


def raw_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings delivered more than once, and whether the copies disagree."""
    return audits.raw_duplicates(raw_readings(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, readings that arrived after newer ones were loaded."""
    return audits.late_arrivals(raw_readings(spark, folder))


def location_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per location: span, volume, days, coordinate variants, catalog membership."""
    return audits.location_summary(_staged(spark, folder), locations(spark, folder))


def coordinate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Reported coordinates against the catalog's, per site and variant."""
    return audits.coordinate_drift(_staged(spark, folder), locations(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness grade of each location's newest reading."""
    return audits.source_freshness(_staged(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing hourly readings per location."""
    return series.reading_gaps(_staged(spark, folder))


def gap_interpolation(spark: SparkSession, folder: str, max_gap: int = 3) -> DataFrame:
    """Short gaps filled by linear interpolation of hourly means."""
    return series.gap_interpolation(_staged(spark, folder), max_gap)


def rolling_24h_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour means of pm2_5 and no2 at every reading."""
    return series.rolling_24h_avg(_staged(spark, folder))


def threshold_alerts(
    spark: SparkSession, folder: str, limits: Mapping[str, float] = DEFAULT_LIMITS
) -> DataFrame:
    """One alert per episode of readings above a pollutant's limit."""
    return series.threshold_alerts(_staged(spark, folder), limits)


def anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from the site's usual level for that hour of day."""
    return series.anomaly_flags(_staged(spark, folder))

"""Report jobs over the staged readings of a tables folder.

Each job stages the raw table (see `airlake.operators.staging`) and applies
one report operator.  On a deployment with a stored fact table, pass the
fact table to the operators directly instead; it holds the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from airlake.functions import file_location, integer_text
from airlake.operators import daily, neighbours, profiles, staging, trends, yoy
from airlake.plans.store import replace_table
from airlake.schemas import DAILY_POLLUTANTS, POLLUTANTS
from airlake.session import run_dir
from airlake.sources.catalog import location_catalog
from airlake.sources.tables import locations, raw_readings


def staged_readings(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_readings(raw_readings(spark, folder))


def stage_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All landed readings, cleaned: one row per raw key, keyed, cast and labelled."""
    return staged_readings(spark, folder)


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per site, coordinate texts and time, newest batch first; values uncast."""
    return staging.dedup_readings(raw_readings(spark, folder))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that cannot be keyed because a coordinate or the time is missing."""
    return staging.null_key_rows(raw_readings(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes the quarantine (raw rows failing a validation rule, with reasons)
    and returns it.  Staging itself is unaffected by the quarantine."""
    out = out_dir or run_dir(spark, "quarantine")
    q = staging.quarantine_bad_rows(raw_readings(spark, folder))
    return replace_table(q, f"{out}/quarantine")


def sample_per_location(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Development sample: the first n staged readings of every location."""
    return staging.sample_per_location(staged_readings(spark, folder), n)


def daily_avg_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of all eight pollutants per location, one wide row per location-day."""
    return daily.daily_avg_wide(staged_readings(spark, folder))


def daily_pollution(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replaces the stored daily report (seven pollutants, long form) and returns it."""
    out = out_dir or run_dir(spark, "daily_pollution")
    report = daily.daily_pollution(staged_readings(spark, folder))
    return replace_table(report, f"{out}/daily_pollution")


def daily_pollution_all(
    spark: SparkSession, folder: str, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Daily averages in long form for a chosen pollutant list, all eight by default."""
    return daily.daily_pollution_all(staged_readings(spark, folder), pollutants)


def daily_slice(
    spark: SparkSession,
    folder: str,
    locations: Sequence[str] | None = None,
    pollutants: Sequence[str] = DAILY_POLLUTANTS,
    date_from: dt.date | str = "2024-01-01",
    date_to: dt.date | str = "2024-12-31",
) -> DataFrame:
    """Dashboard query: daily averages for chosen locations, pollutants and dates.

    The location and date conditions only touch the raw key (site and time),
    so they are applied to the raw rows before deduplication: every version
    of a kept key survives the filter, and nothing outside the slice is
    deduplicated or averaged.
    """
    raw = raw_readings(spark, folder)
    lo = int(dt.datetime.combine(dt.date.fromisoformat(str(date_from)), dt.time(), dt.timezone.utc).timestamp())
    hi = int(dt.datetime.combine(dt.date.fromisoformat(str(date_to)), dt.time(), dt.timezone.utc).timestamp()) + 86400
    t = integer_text("time")
    cond = (t >= lo) & (t < hi)
    if locations is not None:
        cond = cond & file_location("source_file").isin(list(locations))
    staged = staging.stage_readings(raw.where(cond))
    reported = [p for p in DAILY_POLLUTANTS if p in set(pollutants)] or DAILY_POLLUTANTS
    long = daily.daily_pollution(staged, reported)
    return daily.daily_slice(long, locations, pollutants, date_from, date_to)


def daily_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Daily minimum and maximum of each pollutant per location."""
    return daily.daily_min_max(staged_readings(spark, folder))


def daily_worst_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Worst index category each location reached on each day."""
    return daily.daily_worst_aqi(staged_readings(spark, folder))


def network_daily_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide daily level of each pollutant, every location weighted equally."""
    return daily.network_daily_avg(daily.daily_pollution_all(staged_readings(spark, folder)))


def location_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Locations ranked each day by fine-particulate average."""
    return daily.location_daily_rank(daily.daily_avg_wide(staged_readings(spark, folder)))


def top_polluted_days(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k worst location-days for fine particulates in each month."""
    return daily.top_polluted_days(daily.daily_avg_wide(staged_readings(spark, folder)), k)


def latest_full_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, the year-over-year anchor day and the rows on it and a year before."""
    return yoy.latest_full_day(staged_readings(spark, folder))


def yoy_pct_change(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replaces the stored year-over-year table (change relative to the current
    value on each location's latest full day) and returns it."""
    out = out_dir or run_dir(spark, "yoy_pct_change")
    report = yoy.yoy_pct_change(staged_readings(spark, folder))
    return replace_table(report, f"{out}/pct_change_from_prev_year")


def yoy_change_vs_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change on the latest full day, relative to the earlier value."""
    return yoy.yoy_change_vs_previous(staged_readings(spark, folder))


def daily_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Every location-day's change against the same date a year earlier."""
    return yoy.daily_yoy_change(staged_readings(spark, folder))


def monthly_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean of each pollutant per location, over individual readings."""
    return profiles.monthly_avg(staged_readings(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical level of each pollutant by UTC hour of day at each location."""
    return profiles.hourly_profile(staged_readings(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical level of each pollutant by weekday at each location."""
    return profiles.weekday_profile(staged_readings(spark, folder))


def aqi_category_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per index category, location and month, with shares."""
    return profiles.aqi_category_hours(staged_readings(spark, folder))


def exceedance_hours(
    spark: SparkSession, folder: str, limits: Mapping[str, float] = profiles.DEFAULT_LIMITS
) -> DataFrame:
    """Readings above a limit per pollutant, location and month."""
    return profiles.exceedance_hours(staged_readings(spark, folder), limits)


def pollutant_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pollutant pair at each location."""
    return profiles.pollutant_correlation(staged_readings(spark, folder))


def daily_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile per location, month and pollutant."""
    return profiles.daily_quantiles_approx(staged_readings(spark, folder))


def hourly_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged reading as one row per pollutant value."""
    return profiles.hourly_long(staged_readings(spark, folder))


def distinct_readings_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reading keys per location and day, from raw rows."""
    return profiles.distinct_readings_approx(raw_readings(spark, folder))


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Hours covered per location-day and whether the day is complete."""
    return profiles.day_completeness(staged_readings(spark, folder))


def report_restatements(spark: SparkSession, folder: str, lag: int = 7) -> DataFrame:
    """Daily averages as first reported, `lag` days after the date's start, beside today's values."""
    return trends.report_restatements(raw_readings(spark, folder), lag)


def pollution_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Long-term change of each pollutant per location and year, free of the seasons."""
    # The averages are compared with each other, so they are written once.
    return trends.pollution_trend(replace_table(monthly_avg(spark, folder), f"{run_dir(spark, 'trend')}/monthly_avg"))


def neighbour_comparison(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each site's monthly averages beside those of its k nearest sites, to find sensors that drift."""
    # The averages are used several times, so they are written once.
    monthly = replace_table(monthly_avg(spark, folder), f"{run_dir(spark, 'neighbours')}/monthly_avg")
    return neighbours.neighbour_comparison(monthly, location_catalog(locations(spark, folder)), k)

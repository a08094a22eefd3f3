"""Daily reports: averages per location-day, wide and long, and the views built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions import aqi_label, ts_date
from airlake.operators.reshape import long_stats
from airlake.schemas import DAILY_POLLUTANTS, POLLUTANTS

DAILY_ID = ["date", "location"]


def daily_avg_wide(staged: DataFrame, with_readings: bool = False) -> DataFrame:
    """Mean of each pollutant per UTC date and location (null-time rows form a
    null-date group).  `readings` (rows per group) is added on request."""
    aggs = [F.avg(p).alias(f"daily_{p}_avg") for p in POLLUTANTS]
    if with_readings:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    return staged.groupBy(ts_date("measurement_time").alias("date"), "location").agg(*aggs)


def wide_to_long(wide: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Daily wide rows to (date, location, pollutant, daily_avg), null averages dropped."""
    renamed = wide.select(*DAILY_ID, *[F.col(f"daily_{p}_avg").alias(p) for p in pollutants])
    return renamed.unpivot(DAILY_ID, list(pollutants), "pollutant", "daily_avg").where(
        F.col("daily_avg").isNotNull()
    )


def daily_pollution(staged: DataFrame, pollutants: Sequence[str] = DAILY_POLLUTANTS) -> DataFrame:
    """Daily average per location and pollutant in long form; seven pollutants by default."""
    aggs = [F.avg(p).alias(f"daily_{p}_avg") for p in pollutants]
    wide = staged.groupBy(ts_date("measurement_time").alias("date"), "location").agg(*aggs)
    return wide_to_long(wide, pollutants)


def daily_pollution_all(staged: DataFrame, pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """As `daily_pollution` with all eight pollutants by default."""
    return daily_pollution(staged, pollutants)


def daily_slice(
    daily: DataFrame,
    locations: Sequence[str] | None = None,
    pollutants: Sequence[str] = DAILY_POLLUTANTS,
    date_from: dt.date | str = "2024-01-01",
    date_to: dt.date | str = "2024-12-31",
) -> DataFrame:
    """Dashboard filter over long daily rows: chosen locations (all when None),
    pollutants and an inclusive date range; null dates never match."""
    cond = F.col("pollutant").isin(list(pollutants)) & F.col("date").between(
        F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    )
    if locations is not None:
        cond = cond & F.col("location").isin(list(locations))
    return daily.where(cond)


def daily_min_max(staged: DataFrame) -> DataFrame:
    """Daily minimum, maximum and non-null count per location and pollutant."""
    timed = staged.where(F.col("measurement_time").isNotNull())
    stats = {"min_value": F.min, "max_value": F.max, "n": F.count}
    out = long_stats(timed, [ts_date("measurement_time").alias("date"), F.col("location")], POLLUTANTS, stats)
    return out.select("date", "location", "pollutant", "min_value", "max_value", "n")


def daily_worst_aqi(staged: DataFrame) -> DataFrame:
    """Worst valid index (1 to 5) per location-day, its label, and the day's row count."""
    timed = staged.where(F.col("measurement_time").isNotNull())
    valid = F.when(F.col("aqi").between(1, 5), F.col("aqi"))
    out = timed.groupBy(ts_date("measurement_time").alias("date"), "location").agg(
        F.max(valid).alias("worst_aqi"), F.count(F.lit(1)).alias("readings")
    )
    return out.select(
        "date", "location", "worst_aqi", aqi_label("worst_aqi").alias("worst_category"), "readings"
    )


def network_daily_avg(daily_long: DataFrame) -> DataFrame:
    """Network level per date and pollutant: the mean of the locations' daily
    averages, so every location counts once whatever its reading rate."""
    return (
        daily_long.where(F.col("date").isNotNull())
        .groupBy("date", "pollutant")
        .agg(F.avg("daily_avg").alias("avg"), F.count(F.lit(1)).alias("locations"))
    )


def location_daily_rank(wide: DataFrame) -> DataFrame:
    """Per date, ranks locations by fine-particulate average (ties share a rank)."""
    rows = wide.where(F.col("date").isNotNull() & F.col("daily_pm2_5_avg").isNotNull())
    by_day = Window.partitionBy("date")
    ranked = Window.partitionBy("date").orderBy(F.col("daily_pm2_5_avg").desc())
    return rows.select(
        "date",
        "location",
        "daily_pm2_5_avg",
        F.rank().over(ranked).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_day).alias("locations"),
    )


def top_polluted_days(wide: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k location-days with the highest fine-particulate average,
    ties broken by location then date.  The rank filter runs as a group limit
    before the shuffle, so each task sends at most k rows per month."""
    rows = wide.where(F.col("date").isNotNull() & F.col("daily_pm2_5_avg").isNotNull()).withColumn(
        "month", F.trunc("date", "month")
    )
    w = Window.partitionBy("month").orderBy(
        F.col("daily_pm2_5_avg").desc(), F.col("location").asc(), F.col("date").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "location", "date", "daily_pm2_5_avg")
    )

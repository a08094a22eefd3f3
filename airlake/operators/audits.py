"""Audits of the raw table and of site coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions import (
    file_ingest_end,
    file_location,
    file_window_start,
    integer_text,
    trimmed,
    ts_date,
    ts_epoch,
)
from airlake.schemas import POLLUTANTS
from airlake.sources.catalog import usable_cursor


def raw_batch_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: loads, rows, distinct reading keys, unparsable times,
    rows outside the file's window, and the time range."""
    t = integer_text("time")
    rows = raw.select(
        "source_file",
        file_window_start("source_file").alias("window_start"),
        file_ingest_end("source_file").alias("ingest_end"),
        "loaded_at",
        F.struct("lon", "lat", "time").alias("_reading"),
        t.alias("_t"),
    )
    outside = (F.col("_t") < F.col("window_start")) | (F.col("_t") > F.col("ingest_end"))
    out = rows.groupBy("source_file", "window_start", "ingest_end").agg(
        F.count_distinct("loaded_at").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_reading").alias("distinct_readings"),
        F.count_if(F.col("_t").isNull()).alias("bad_time"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("outside_window"),
        F.min("_t").alias("min_time"),
        F.max("_t").alias("max_time"),
    )
    return out.select(
        "source_file",
        file_location("source_file").alias("location"),
        "window_start",
        "ingest_end",
        "loads",
        "rows",
        "distinct_readings",
        "bad_time",
        "outside_window",
        "min_time",
        "max_time",
    )


def raw_duplicates(raw: DataFrame) -> DataFrame:
    """Raw reading keys delivered more than once: copies, batches, files, and
    whether the copies disagree on the index or any pollutant (nulls equal).

    Duplicated keys are found first with a plain count per key (a hash
    aggregate with map-side combining); only the rows of those keys go
    through the distinct counts and the version comparison."""
    keyed = raw.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("time").isNotNull())
    keyed = keyed.withColumn("location", file_location("source_file"))
    key = ["location", "lon", "lat", "time"]
    repeated = (
        keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = keyed.join(repeated.select(*key), [keyed[c].eqNullSafe(repeated[c]) for c in key], "left_semi")
    values = F.struct("aqi", *POLLUTANTS)
    out = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(file_ingest_end("source_file")).alias("batches"),
        F.count_distinct("source_file").alias("files"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return out.select(
        "location", "lon", "lat", "time", "copies", "batches", "files",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per location, rows loaded after rows with a later reading time had already
    been loaded: how many, in how many files, and how far behind at most.

    The running maximum is taken over load events (one row per location and
    load time), not over readings, so the window holds one row per load.  Tasks
    keep these events in memory and let the readings pass by unsorted."""
    t = integer_text("time")
    rows = raw.where(t.isNotNull()).select(
        file_location("source_file").alias("location"), "source_file", "loaded_at", t.alias("t")
    )
    loads = rows.groupBy("location", "loaded_at").agg(F.max("t").alias("_load_max"))
    before = Window.partitionBy("location").orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    loads = loads.withColumn("_prev_max", F.max("_load_max").over(before)).drop("_load_max")
    late = (
        rows.join(loads.hint("shuffle_hash"), ["location", "loaded_at"])
        .where(F.col("t") < F.col("_prev_max"))
        .withColumn("behind", F.col("_prev_max") - F.col("t"))
    )
    return late.groupBy("location").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("source_file").alias("late_files"),
        F.max("behind").alias("max_behind_seconds"),
    )


def location_summary(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """One line per staged location: time span, rows, days, coordinate variants
    and whether the catalog lists it."""
    summary = staged.groupBy("location").agg(
        F.min("measurement_time").alias("first_time"),
        F.max("measurement_time").alias("last_time"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(ts_date("measurement_time")).alias("days"),
        F.count_distinct(F.struct("lon", "lat")).alias("coord_texts"),
    )
    listed = locations.select(trimmed("location").alias("location")).distinct().withColumn(
        "in_catalog", F.lit(True)
    )
    return summary.join(listed, "location", "left").select(
        "location", "first_time", "last_time", "readings", "days", "coord_texts",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def coordinate_drift(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Reported coordinate variants per site against the catalog's coordinates
    (taken only when the catalog lists the site exactly once)."""
    variants = (
        staged.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("location", "lon", "lat")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    catalog = (
        locations.groupBy(trimmed("location").alias("location"))
        .agg(
            F.count(F.lit(1)).alias("_entries"),
            F.first("latitude").alias("_lat"),
            F.first("longitude").alias("_lon"),
        )
        .select(
            "location",
            F.when(F.col("_entries") == 1, F.col("_lat")).alias("cat_lat"),
            F.when(F.col("_entries") == 1, F.col("_lon")).alias("cat_lon"),
        )
    )
    out = variants.join(catalog, "location", "left")
    offset = F.when(
        F.col("cat_lat").isNotNull() & F.col("cat_lon").isNotNull(),
        F.greatest(F.abs(F.col("lat") - F.col("cat_lat")), F.abs(F.col("lon") - F.col("cat_lon"))),
    )
    return out.select("location", "lon", "lat", "readings", "cat_lat", "cat_lon", offset.alias("max_offset"))


def source_freshness(
    staged: DataFrame,
    as_of: dt.datetime | int = 1743465600,
    warn_after_hours: float = 12,
    error_after_hours: float = 24,
) -> DataFrame:
    """Grades each location's newest reading as pass, warn or error by its age."""
    as_of_epoch = as_of if isinstance(as_of, int) else int(as_of.timestamp())
    newest = staged.groupBy("location").agg(F.max("measurement_time").alias("newest"))
    age = (F.lit(as_of_epoch) - ts_epoch("newest")) / F.lit(3600.0)
    status = (
        F.when(F.col("newest").isNull() | (F.col("age_hours") > error_after_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_after_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.withColumn("age_hours", age.cast("double")).withColumn("status", status)


def ingest_freshness(
    locations: DataFrame, cursor: DataFrame, raw: DataFrame, as_of: int = 1743465600
) -> DataFrame:
    """Per catalog site: its cursor and newest landed reading, and how far each
    lags behind `as_of` in seconds."""
    names = locations.select(trimmed("location").alias("location")).distinct()
    cur = usable_cursor(cursor).withColumnRenamed("last_ingested_at", "cursor")
    t = integer_text("time")
    newest = (
        raw.where(t.isNotNull())
        .groupBy(file_location("source_file").alias("location"))
        .agg(F.max(t).alias("newest"))
    )
    out = names.join(cur, "location", "left").join(newest, "location", "left")
    return out.select(
        "location",
        "cursor",
        "newest",
        (F.lit(as_of) - F.col("cursor")).alias("cursor_lag"),
        (F.lit(as_of) - F.col("newest")).alias("data_lag"),
    )

"""Cleaning of landed readings.

Raw rows are keyed by site, coordinate texts and time.  A key may arrive
many times (window boundaries, retried loads, revised values); staging
keeps one row per key, preferring the newest batch and then the smallest
values, so the result does not depend on arrival order or partitioning.

Deduplication is a grouped aggregate taking the minimum of a preference
struct.  It brings the readings of a UTC day together first, so that reports by
day or hour and tables stored by date need no second shuffle of all readings.  A
site holding a large share of the rows is spread over the tasks like its days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions import (
    aqi_label,
    epoch_to_timestamp,
    file_ingest_end,
    file_location,
    integer_text,
    number_text,
    renamed,
    surrogate_key,
    ts_month,
)
from airlake.schemas import POLLUTANTS, STAGED_COLUMNS

RAW_KEY = ["location", "lon", "lat", "time"]

# Column by which staging spreads readings over tasks: the days since 1970 of the
# reading time.  Grouping by it too, where it is kept, needs no shuffle.
DAY_NUMBER = "day_number"

#: Readings that a task sorts in memory at a time, about 100 MB.
TASK_ROWS = 250_000


def union_locations(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenates raw or staged tables of any number of sources by column
    name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_batch(raw: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """Adds `location` and `ingest_end`, parsed from the landed file name.
    `names` gives renamed sites' new names."""
    return raw.withColumn("location", renamed(file_location("source_file"), names or {})).withColumn(
        "ingest_end", file_ingest_end("source_file")
    )


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Keeps rows whose lon, lat and time are all present (the text 'None' is present)."""
    return raw.where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("time").isNotNull()
    )


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share this many readings.  Readings pack so well that the size of their
    files or shuffled blocks says little about the memory they take."""
    return max(1 + rows // TASK_ROWS, spark.sparkContext.defaultParallelism)


def by_day(raw: DataFrame, rows: int) -> DataFrame:
    """Raw rows, about `rows` of them, with their DAY_NUMBER, those of a day in one task.
    Rows without a usable time are spread by its text."""
    day = F.floor(integer_text("time") / 86400)
    number = F.coalesce(day, F.xxhash64("lon", "lat", "time"))
    return raw.withColumn(DAY_NUMBER, number).repartition(tasks_for(raw.sparkSession, rows), DAY_NUMBER)


def reading_months(raw: DataFrame) -> list[dt.date | None]:
    """First days of the months that raw rows with a key fall in.  Copies and versions of a reading share its month."""
    month = ts_month(epoch_to_timestamp(integer_text("time"))).alias("month")
    return [r["month"] for r in drop_null_keys(raw).select(month).distinct().collect()]


def preference(ingest_end: Column, aqi: Column) -> list[Column]:
    """Sort fields of the version preference: newest batch, then smallest aqi and
    pollutant values, nulls last.  A struct of these compares in that order.
    The pollutant fields carry the values themselves, named after them."""
    fields = [
        ingest_end.isNull().alias("_ie_null"),
        (-ingest_end).alias("_neg_ie"),
        aqi.isNull().alias("_aqi_null"),
        aqi.alias("_aqi"),
    ]
    for p in POLLUTANTS:
        fields += [F.col(p).isNull().alias(f"_{p}_null"), F.col(p).alias(p)]
    return fields


def keep_preferred(
    df: DataFrame,
    key: Sequence[str],
    ingest_end: str,
    aqi: Column,
    payload: Sequence[str],
    aggregates: Sequence[Column] = (),
    among: Column | None = None,
) -> DataFrame:
    """One row per key: the version ranking first by `preference`, of those for which
    `among` holds if it is given; a key without any has nulls.

    Output columns are the key, `ingest_end`, the pollutants, `payload`
    (carried in the struct after the sort fields, so ties resolve
    deterministically too) and any further `aggregates` over the key's rows.
    """
    extra = [c for c in payload if c not in POLLUTANTS and c != ingest_end]
    version = F.struct(*preference(F.col(ingest_end), aqi), *[F.col(c).alias(c) for c in extra])
    best = F.min(version if among is None else F.when(among, version)).alias("_best")
    out = df.groupBy(*key).agg(best, *aggregates)
    return out.select(
        *key,
        (-F.col("_best._neg_ie")).alias(ingest_end),
        *[F.col(f"_best.{p}").alias(p) for p in POLLUTANTS],
        *[F.col(f"_best.{c}").alias(c) for c in extra],
        *out.columns[len(key) + 1 :],
    )


def dedup_readings(raw: DataFrame, names: Mapping[str, str] | None = None, keep_day: bool = False) -> DataFrame:
    """One raw row per (location, lon, lat, time), compared as exact text, values uncast."""
    parsed = by_day(drop_null_keys(with_batch(raw, names)), raw.count())
    payload = ["ingest_end", "aqi", *POLLUTANTS]
    out = keep_preferred(parsed, [DAY_NUMBER, *RAW_KEY], "ingest_end", integer_text("aqi"), payload)
    return out.select(*RAW_KEY, *payload, *([DAY_NUMBER] if keep_day else []))


def stage_deduped(deduped: DataFrame, keep_ingest_end: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Keys, casts and labels deduplicated raw rows into the staged schema; their DAY_NUMBER
    stays, and so do the columns named in `carry`."""
    aqi = integer_text("aqi")
    cols = [
        surrogate_key("location", "lon", "lat", "time").alias("measurementid"),
        F.col("location"),
        number_text("lon").alias("lon"),
        number_text("lat").alias("lat"),
        epoch_to_timestamp(integer_text("time")).alias("measurement_time"),
        aqi.alias("aqi"),
        aqi_label(aqi).alias("aqi_category"),
        *[F.col(p) for p in POLLUTANTS],
    ]
    if keep_ingest_end:
        cols.append(F.col("ingest_end"))
    if DAY_NUMBER in deduped.columns:
        cols.append(F.col(DAY_NUMBER))
    return deduped.select(*cols, *carry)


def stage_readings(
    raw: DataFrame, keep_ingest_end: bool = False, names: Mapping[str, str] | None = None, keep_day: bool = False
) -> DataFrame:
    """Cleans raw readings: drop unkeyed rows, deduplicate, key, cast and label.

    Returns the 15 staged columns, plus `ingest_end` when asked (the fact
    table stores it so later merges can rank versions) and DAY_NUMBER, by which
    they are spread over tasks.  Sites in `names` get their new name before
    readings are compared and keyed.
    """
    return stage_deduped(dedup_readings(raw, names, keep_day), keep_ingest_end)


def reading_versions(raw: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """As stage_readings() with `ingest_end`, but with every version and copy of a reading, where it was read.
    For merges, which compare versions anyway."""
    return stage_deduped(drop_null_keys(with_batch(raw, names)), keep_ingest_end=True)


def versions_left(withdrawn: DataFrame, others: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """What becomes of the readings in `withdrawn` raw rows when only the `others` are left.

    One staged row (with `ingest_end`) per reading; where no other row has it,
    `stands` is false and the values are null.  Of the others, only rows of the
    days concerned are shuffled."""
    day = F.floor(integer_text("time") / 86400)
    gone, left = (drop_null_keys(with_batch(raw, names)) for raw in (withdrawn, others))
    days = [r["day"] for r in gone.select(day.alias("day")).distinct().collect()]
    concerned = day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days))
    rows = gone.withColumn("_left", F.lit(False)).unionByName(left.where(concerned).withColumn("_left", F.lit(True)))
    found = keep_preferred(
        by_day(rows, withdrawn.count() + others.count()),
        [DAY_NUMBER, *RAW_KEY],
        "ingest_end",
        integer_text("aqi"),
        ["ingest_end", "aqi", *POLLUTANTS],
        [F.max("_left").alias("stands"), F.min("_left").alias("_untouched")],
        among=F.col("_left"),
    )
    return stage_deduped(found.where("not _untouched").drop(DAY_NUMBER), keep_ingest_end=True, carry=["stands"])


def null_key_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be keyed, with the missing fields listed in `reason`."""
    reason = F.concat_ws(
        ",",
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("lon", "lat", "time")],
    )
    return raw.where(
        F.col("lon").isNull() | F.col("lat").isNull() | F.col("time").isNull()
    ).select(
        "source_file",
        file_location("source_file").alias("location"),
        "loaded_at",
        "lon",
        "lat",
        "time",
        reason.alias("reason"),
    )


# Validation rules of the quarantine, in the order they are reported.
QUARANTINE_RULES = ["null_key", "bad_time", "bad_coord", "bad_aqi", "no_values"]


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with the comma-joined names of the validation rules they fail (null if none)."""
    aqi = integer_text("aqi")
    checks = {
        "null_key": F.col("lon").isNull() | F.col("lat").isNull() | F.col("time").isNull(),
        "bad_time": integer_text("time").isNull(),
        "bad_coord": number_text("lon").isNull() | number_text("lat").isNull(),
        "bad_aqi": aqi.isNull() | ~aqi.between(1, 5),
        "no_values": F.coalesce(*[F.col(p) for p in POLLUTANTS]).isNull(),
    }
    reasons = F.concat_ws(",", *[F.when(checks[r], F.lit(r)) for r in QUARANTINE_RULES])
    return raw.withColumn("reasons", F.nullif(reasons, F.lit("")))


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Every raw row (repeats kept) failing at least one validation rule."""
    return (
        quarantine_reasons(raw)
        .where(F.col("reasons").isNotNull())
        .select(
            "source_file",
            file_location("source_file").alias("location"),
            "loaded_at",
            "lon",
            "lat",
            "aqi",
            "time",
            "reasons",
        )
    )


def sample_per_location(staged: DataFrame, n: int = 100) -> DataFrame:
    """Development sample: per location the n rows with the smallest
    (measurement_time, measurementid), null times last.

    The `row_number() <= n` filter is planned as a group limit on both
    sides of the shuffle, so each task sends at most n rows per location.
    """
    w = Window.partitionBy("location").orderBy(
        F.col("measurement_time").asc_nulls_last(), F.col("measurementid").asc()
    )
    return (
        staged.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(*STAGED_COLUMNS)
    )

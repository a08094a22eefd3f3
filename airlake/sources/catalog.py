"""The site catalog and the per-site ingestion cursor.

The catalog is a hand-kept list, so names are trimmed and repeated sites
collapse to one.  The cursor is an append-only log with one row per site
and successful run; the current cursor of a site is the largest usable
value in its log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions import trimmed
from airlake.schemas import DEFAULT_START_EPOCH


def read_catalog_csv(spark, path: str) -> DataFrame:
    """Reads a hand-kept catalog file (header `Location,Latitude,Longitude`,
    any line endings) with an explicit schema, into the catalog table's columns."""
    from airlake.schemas import LOCATIONS_SCHEMA

    return spark.read.csv(path, header=True, schema=LOCATIONS_SCHEMA, enforceSchema=True)


def location_catalog(locations: DataFrame) -> DataFrame:
    """One row per distinct trimmed site name with its number of catalog entries.
    Coordinates come from a single entry (the smallest), so they stay paired."""
    return (
        locations.groupBy(trimmed("location").alias("location"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min(F.struct("latitude", "longitude")).alias("_c"),
        )
        .select("location", "_c.latitude", "_c.longitude", "entries")
    )


def site_names(locations: DataFrame) -> DataFrame:
    """Distinct trimmed catalog names."""
    return locations.select(trimmed("location").alias("location")).distinct()


# Catalog rules in the order they are reported.
CATALOG_RULES = ["untrimmed", "duplicate", "separator", "non_ascii", "missing_coord", "out_of_range"]


def catalog_validation(locations: DataFrame) -> DataFrame:
    """Catalog rows that would break planning or routing, with the failed rules."""
    name = F.col("location")
    repeats = F.count(F.lit(1)).over(Window.partitionBy(trimmed("location")))
    checks = {
        "untrimmed": name != trimmed(name),
        "duplicate": repeats > 1,
        "separator": name.contains("_") | name.contains("-"),
        "non_ascii": name.rlike("[^\\x00-\\x7F]"),
        "missing_coord": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "out_of_range": ~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180),
    }
    issues = F.concat_ws(",", *[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in CATALOG_RULES])
    return (
        locations.withColumn("issues", issues)
        .where(F.col("issues") != "")
        .select("location", "latitude", "longitude", "issues")
    )


def usable_cursor(cursor: DataFrame) -> DataFrame:
    """Largest non-null, non-zero cursor value per exact site name."""
    v = F.col("last_ingested_at")
    return (
        cursor.where(v.isNotNull() & (v != 0))
        .groupBy("location")
        .agg(F.max(v).alias("last_ingested_at"))
    )


def cursor_read(locations: DataFrame, cursor: DataFrame, default_start: int = DEFAULT_START_EPOCH) -> DataFrame:
    """Current cursor of each catalog site, the default start when it has none."""
    joined = site_names(locations).join(usable_cursor(cursor), "location", "left")
    return joined.select(
        "location",
        F.coalesce("last_ingested_at", F.lit(default_start)).cast("bigint").alias("last_ingested_at"),
        F.col("last_ingested_at").isNotNull().alias("has_cursor"),
    )


def request_plan(
    locations: DataFrame, cursor: DataFrame, run_end: int, default_start: int = DEFAULT_START_EPOCH
) -> DataFrame:
    """One history request per catalog site, from its cursor to the run's end;
    sites already at or past the end get none."""
    cur = cursor_read(locations, cursor, default_start)
    return cur.where(F.col("last_ingested_at") < run_end).select(
        "location",
        F.col("last_ingested_at").alias("window_start"),
        F.lit(run_end).cast("bigint").alias("window_end"),
    )


def backfill_plan(
    locations: DataFrame,
    staged: DataFrame,
    run_end: int,
    max_days: int = 30,
    default_start: int = DEFAULT_START_EPOCH,
) -> DataFrame:
    """Requests that fill each catalog site's missing history, in consecutive
    windows of at most `max_days` days: every reading gap (through the hour
    after it), the span from the default start to the first reading, and the
    whole span up to `run_end` for a site with no readings."""
    from airlake.operators.series import HOUR, reading_gaps_epoch

    names = site_names(locations)
    gaps = reading_gaps_epoch(staged).select(
        "location", F.col("gap_start").alias("s"), (F.col("gap_end") + HOUR).alias("e")
    )
    first = staged.where(F.col("measurement_time").isNotNull()).groupBy("location").agg(
        F.min(F.unix_seconds("measurement_time")).alias("_first")
    )
    heads = names.join(first, "location", "left").select(
        "location",
        F.lit(default_start).cast("bigint").alias("s"),
        F.coalesce("_first", F.lit(run_end)).cast("bigint").alias("e"),
    ).where(F.col("e") > F.col("s"))
    spans = names.join(gaps, "location").unionByName(heads)
    step = max_days * 86400
    starts = spans.withColumn(
        "window_start", F.explode(F.sequence("s", F.col("e") - 1, F.lit(step).cast("bigint")))
    )
    return starts.select(
        "location",
        "window_start",
        F.least(F.col("window_start") + step, F.col("e")).alias("window_end"),
    )

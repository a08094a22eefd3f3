"""Ingestion jobs: catalog, cursors, request planning, responses, landing, raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import storage
from airlake.operators import staging
from airlake.plans.store import replace_table
from airlake.session import run_dir
from airlake.sources import catalog, fetch, landing, responses
from airlake.sources.fetch import Provider
from airlake.sources.recorded import recorded_provider
from airlake.sources.tables import (
    api_responses,
    ingest_cursor,
    locations,
    raw_readings,
    read_cursor,
)

# Default end of the run's fetch window: 2025-04-01 00:00 UTC.
DEFAULT_RUN_END = 1743465600


def location_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The site catalog as a clean table of distinct trimmed names."""
    return catalog.location_catalog(locations(spark, folder))


def catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog entries that would break planning or routing, with the reasons."""
    return catalog.catalog_validation(locations(spark, folder))


def cursor_read(spark: SparkSession, folder: str) -> DataFrame:
    """Current ingestion cursor of each catalog site (the default start when none)."""
    return catalog.cursor_read(locations(spark, folder), ingest_cursor(spark, folder))


def request_plan(spark: SparkSession, folder: str, run_end: int = DEFAULT_RUN_END) -> DataFrame:
    """One history request per catalog site from its cursor to `run_end`."""
    return catalog.request_plan(locations(spark, folder), ingest_cursor(spark, folder), run_end)


def backfill_plan(
    spark: SparkSession, folder: str, max_days: int = 30, run_end: int = DEFAULT_RUN_END
) -> DataFrame:
    """Bounded requests that fill every catalog site's missing history."""
    staged = staging.stage_readings(raw_readings(spark, folder))
    return catalog.backfill_plan(locations(spark, folder), staged, run_end, max_days)


def retry_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Request windows still lacking a successful response."""
    return responses.retry_plan(api_responses(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: fetch status and number of readings."""
    return responses.ingest_audit(api_responses(spark, folder))


def response_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per reading of every successful response."""
    return responses.response_flatten(api_responses(spark, folder))


def response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Shape defects of every successful response body."""
    return responses.response_validation(api_responses(spark, folder))


def ingest_freshness(spark: SparkSession, folder: str, as_of: int = DEFAULT_RUN_END) -> DataFrame:
    """Cursor and data lag of every catalog site."""
    from airlake.operators.audits import ingest_freshness as freshness

    return freshness(locations(spark, folder), ingest_cursor(spark, folder), raw_readings(spark, folder), as_of)


def route_by_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Site and batch window of every landed file of the raw table."""
    return landing.route_by_filename(raw_readings(spark, folder))


def _land(resp: DataFrame, landing_dir: str) -> DataFrame:
    """Lands the responses and returns their rows read back, without those of earlier runs."""
    landing.write_landing(landing.landed_rows(resp), landing_dir)
    name = landing.landed_file_name(F.col("location"), F.col("window_start"), F.col("window_end"))
    return landing.read_landing(resp.sparkSession, landing_dir).join(resp.select(name.alias("source_file")), "source_file", "left_semi")


def parquet_landing(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lands every successful response's readings as Parquet, one folder per
    location and window, and returns the landed rows read back."""
    base = out_dir or run_dir(spark, "parquet_landing")
    return _land(api_responses(spark, folder), f"{base}/landing")


def _append_raw(landed: DataFrame, base: str) -> str:
    """Appends landed rows to the raw files below `base`, records how many were
    written in `raw_appends` beside them, and returns the raw folder."""
    rows = landing.append_raw(landed, f"{base}/raw_readings")
    record = landed.sparkSession.range(1).select(F.current_timestamp().alias("appended_at"), F.lit(rows).cast("bigint").alias("rows"))
    record.write.mode("append").parquet(f"{base}/raw_appends")
    return f"{base}/raw_readings"


def raw_append(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lands the responses and appends the landed rows as new raw files; returns
    the raw table with them.  Existing raw files are read in place, not copied."""
    base = out_dir or run_dir(spark, "raw_append")
    landed = _land(api_responses(spark, folder), f"{base}/landing")
    added = landing.read_raw_dir(spark, _append_raw(landed, base))
    return raw_readings(spark, folder).unionByName(added)


def raw_compaction(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrites the raw table with exact copies merged, one folder per site; the
    new files replace those of an earlier compaction once all are written."""
    base = out_dir or run_dir(spark, "raw_compaction")
    compacted = landing.compact_raw(raw_readings(spark, folder))
    return landing.write_compacted(compacted, f"{base}/compacted")


def _append_cursor(advanced: DataFrame, log_dir: str, stamp: dt.datetime) -> DataFrame:
    """Appends a run's marks to the cursor log and returns them read back."""
    advanced.select("location", "last_ingested_at", F.lit(stamp).alias("updated_at")).write.mode("append").parquet(log_dir)
    return read_cursor(advanced.sparkSession, log_dir).where(F.col("updated_at") == F.lit(stamp))


def cursor_log(spark: SparkSession, folder: str, log_dir: str) -> DataFrame:
    """The given cursor log with the marks that runs have appended below log_dir."""
    given = ingest_cursor(spark, folder)
    return given.unionByName(read_cursor(spark, log_dir)) if storage.names(spark, log_dir) else given


def cursor_advance(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lands the responses, then appends a cursor row for every site whose
    fetch succeeded; returns the appended rows."""
    base = out_dir or run_dir(spark, "cursor_advance")
    resp = api_responses(spark, folder)
    _land(resp, f"{base}/landing")
    return _append_cursor(landing.cursor_advance(resp), f"{base}/ingest_cursor", dt.datetime.now(dt.timezone.utc))


def ingest_run(
    spark: SparkSession, folder: str, run_end: int = DEFAULT_RUN_END, out_dir: str | None = None
) -> DataFrame:
    """One ingestion run.

    Plans a request per catalog site from its cursor, takes the provider's
    answers (the folder's recorded responses), records a per-request audit,
    lands the readings of every successful response, appends them to the raw
    table, and only then advances the cursor of each site whose response
    succeeded.  A failed, timed-out or list-less response never advances its
    site, and does not stop the others.  Returns the cursor per location
    after the run.
    """
    base = out_dir or run_dir(spark, "ingest_run")
    log_dir = f"{base}/ingest_cursor"
    resp = api_responses(spark, folder)
    plan = catalog.request_plan(locations(spark, folder), cursor_log(spark, folder, log_dir), run_end)
    replace_table(plan, f"{base}/request_plan")
    replace_table(responses.ingest_audit(resp), f"{base}/ingest_audit")
    _append_raw(_land(resp, f"{base}/landing"), base)
    stamp = dt.datetime.now(dt.timezone.utc)
    _append_cursor(landing.cursor_advance(resp), log_dir, stamp)
    seen = resp.select("location", F.lit(None).cast("bigint").alias("last_ingested_at"), F.lit(stamp).alias("updated_at"))
    return landing.cursor_after_run(cursor_log(spark, folder, log_dir), seen)


def history_fetch(
    spark: SparkSession, folder: str, run_end: int = DEFAULT_RUN_END, provider: Provider | None = None, out_dir: str | None = None
) -> DataFrame:
    """Sends every planned request to the provider, once, and stores the answers.

    By default the folder's recorded responses answer in place of the real
    service.  Returns each request with its status, body and number of readings."""
    plan = request_plan(spark, folder, run_end)
    targets = fetch.request_targets(plan, location_catalog(spark, folder))
    ask = provider or recorded_provider(api_responses(spark, folder))
    answers = replace_table(ask(targets), f"{out_dir or run_dir(spark, 'history_fetch')}/answers")
    readings = F.coalesce(responses.readings_count(F.col("body")), F.lit(0)).alias("readings")
    return answers.select("location", "window_start", "window_end", F.col("http_status").cast("int"), readings, "body")

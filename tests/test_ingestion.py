"""Landing, raw appends, cursors and compaction."""

import collections
import datetime as dt
import json
import os
import shutil
import time

from airlake.operators import staging
from airlake.plans import ingestion, reports
from airlake.schemas import LOCATIONS_SCHEMA
from airlake.sources import catalog
from tests.helpers import assert_same_rows, spark_rows


def _multiset(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_landing_round_trip_and_rerun(spark, sf0001, scratch):
    first = _multiset(ingestion.parquet_landing(spark, sf0001, out_dir=scratch))
    flat = ingestion.response_flatten(spark, sf0001)
    assert sum(first.values()) == flat.count()
    again = ingestion.parquet_landing(spark, sf0001, out_dir=scratch)
    assert _multiset(again) == first
    assert all(k[0].startswith("readings_") and k[0].endswith(".parquet") for k in first)


def test_raw_append_keeps_existing_rows_and_duplicates(spark, sf0001, scratch):
    after = ingestion.raw_append(spark, sf0001, out_dir=scratch)
    raw = reports.raw_readings(spark, sf0001)
    flat = ingestion.response_flatten(spark, sf0001)
    assert after.count() == raw.count() + flat.count()
    cols = [c for c in raw.columns if c != "loaded_at"]
    old = _multiset(raw.select(*cols))
    new = _multiset(after.select(*cols))
    assert all(new[k] >= v for k, v in old.items())


def test_run_needs_only_its_three_tables_and_counts_appended_rows(spark, sf0001, scratch):
    inputs, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.mkdir(inputs)
    for name in ("locations", "ingest_cursor", "api_responses"):
        shutil.copy(f"{sf0001}/{name}.parquet", inputs)
    assert ingestion.ingest_run(spark, inputs, out_dir=out).count() > 0
    flat = ingestion.response_flatten(spark, inputs).count()
    assert spark.read.parquet(f"{out}/raw_readings").count() == flat
    assert [r["rows"] for r in spark.read.parquet(f"{out}/raw_appends").collect()] == [flat]


def test_backfill_covers_the_start_each_gap_and_silent_sites(spark):
    start, day, hour = 1709164800, 86400, 3600
    sites = spark.createDataFrame([("A", 51.5, -0.1), ("B", 51.6, -0.2)], LOCATIONS_SCHEMA)
    times = spark.createDataFrame([("A", start + 2 * day), ("A", start + 2 * day + 5 * hour)], "location string, t long")
    readings = times.selectExpr("location", "timestamp_seconds(t) AS measurement_time")
    plan = catalog.backfill_plan(sites, readings, start + day + 10, max_days=1, default_start=start)
    assert sorted(tuple(r) for r in plan.collect()) == [
        ("A", start, start + day),
        ("A", start + day, start + 2 * day),
        ("A", start + 2 * day + hour, start + 2 * day + 5 * hour),
        ("B", start, start + day),
        ("B", start + day, start + day + 10),
    ]


def test_compaction_preserves_staging(spark, sf0001, scratch):
    compacted = ingestion.raw_compaction(spark, sf0001, out_dir=scratch)
    raw = reports.raw_readings(spark, sf0001)
    assert compacted.count() == raw.drop("loaded_at").distinct().count()
    assert_same_rows(spark_rows(staging.stage_readings(compacted)), spark_rows(staging.stage_readings(raw)))

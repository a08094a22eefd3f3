"""Repairing histories: what is asked for, what is filled, and what a repeated or stopped run does."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airlake.operators import repair
from airlake.schemas import DEFAULT_START_EPOCH as START
from airlake.schemas import LOCATIONS_SCHEMA, POLLUTANTS, RAW_SCHEMA
from airlake.sources.fetch import FETCHED_SCHEMA

HOUR = 3600
SPANS = "site string, first long, last long"


def test_missing_spans_with_overlapping_and_outlying_cover(spark):
    sites = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "site string")
    hours = lambda site, first, last: (site, first * HOUR, last * HOUR)
    covered = [hours("A", 0, 3), hours("A", 1, 1), hours("A", 5, 5), hours("A", 5, 5), hours("A", 9, 12), hours("C", -3, 20), hours("other", 2, 2), (None, 0, 0)]
    found = repair.missing_spans(sites, spark.createDataFrame(covered, SPANS), 0, 10 * HOUR)
    assert sorted(map(tuple, found.collect())) == [hours("A", 4, 4), hours("A", 6, 8), hours("B", 0, 9)]


def test_windows_cover_each_span_once(spark):
    day = 24 * HOUR
    spans = spark.createDataFrame([("A", 0, 2 * day), ("B", HOUR, HOUR)], SPANS)
    found = sorted(map(tuple, repair.request_windows(spans, 1).collect()))
    assert found == [("A", 0, day - 1), ("A", day, 2 * day - 1), ("A", 2 * day, 2 * day + HOUR - 1), ("B", HOUR, 2 * HOUR - 1)]


def test_filled_hours_count_only_inside_their_gap(spark):
    gaps = spark.createDataFrame([("A", 2, 4), ("A", 8, 8), ("B", 2, 4)], SPANS)
    hours = spark.createDataFrame([("A", h) for h in (1, 2, 4, 5, 7, 9)] + [("C", 3)], "site string, hour long")
    assert sorted(map(tuple, repair.filled_hours(gaps, hours).collect())) == [("A", 2, 4, 2), ("A", 8, 8, 0), ("B", 2, 4, 0)]


class _Provider:
    """Made-up service: has a reading for every second hour, and doesn't answer for the sites that are down."""

    def __init__(self, spark, down=()):
        self.spark, self.down, self.asked = spark, set(down), []

    def __call__(self, requests):
        rows = []
        for r in requests.collect():
            self.asked.append((r.location, r.window_start, r.window_end))
            times = [t for t in range(r.window_start, r.window_end + 1, HOUR) if (t - START) // HOUR % 2 == 0]
            body = json.dumps({"coord": {"lon": 1, "lat": 2}, "list": [{"dt": t, "main": {"aqi": 1}, "components": {"co": 7.5}} for t in times]})
            up = r.location not in self.down
            rows.append((r.location, r.window_start, r.window_end, dt.datetime(2021, 1, 1), 200 if up else 503, body if up else "down"))
        return self.spark.createDataFrame(rows, FETCHED_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    """Three sites of which A has readings in hours 1 and 4, B in hour 0, and C none."""
    rows = [
        (f"readings_{site}_0-9.parquet", dt.datetime(2021, 1, 1), "1", "2", "1", *[1.0] * len(POLLUTANTS), time)
        for site, time in [("A", str(START + HOUR + 5)), ("A", str(START + 4 * HOUR)), ("A", "None"), ("B", str(START))]
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/in/raw_readings.parquet")
    spark.createDataFrame([("A ", 2.0, 1.0), ("B", 2.0, 1.0), ("C", 2.0, 1.0), ("C", 3.0, 1.0)], LOCATIONS_SCHEMA).write.parquet(f"{tmp_path}/in/locations.parquet")
    return f"{tmp_path}/in"


def _gaps(result):
    hour = lambda c: (F.unix_seconds(c) - START) / HOUR
    return sorted(tuple(r) for r in result.withColumns({"gap_start": hour("gap_start"), "gap_end": hour("gap_end")}).collect())


def _files(folder):
    return sorted(str(p) for p in folder.rglob("*") if p.is_file())

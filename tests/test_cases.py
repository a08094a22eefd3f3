"""Hand-computed cases for staging, reports, responses and sketches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airlake.functions import file_location, surrogate_key
from airlake.operators import daily, staging
from airlake.schemas import POLLUTANTS, RAW_SCHEMA, RESPONSES_SCHEMA
from airlake.sources import catalog

LOADED = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def raw_row(location, time, co, lat="51.5", aqi="2", batch=1709337600, others=1.0):
    values = {p: others for p in POLLUTANTS}
    values["co"] = co
    return (f"readings_{location}_1700000000-{batch}.parquet", LOADED, "-0.1", lat, aqi,
            *[values[p] for p in POLLUTANTS], time)


@pytest.fixture(scope="module")
def leap_case(spark):
    rows = [
        raw_row("A", "1677542400", 8.0),
        raw_row("A", "1677546000", 12.0),
        raw_row("A", "1709164800", 15.0),
        raw_row("A", "1709168400", 25.0),
        raw_row("A", "1709168400", 25.0),
        raw_row("A", "1709251200", 99.0),
        raw_row("A", None, 1.0),
        raw_row("B", "1709164800", 5.0),
        raw_row("B", "1709251200", 7.0),
    ]
    return staging.stage_readings(spark.createDataFrame(rows, RAW_SCHEMA))


def test_surrogate_key_formula(spark):
    df = spark.createDataFrame([("Elm-Row_North", "51.5", "-0.12", "1709164800")], "a string, b string, c string, d string")
    assert df.select(surrogate_key("a", "b", "c", "d")).first()[0] == "d724873d12f59adc602bce613bfe5b2c"


def test_staging_keeps_one_row_per_key(leap_case):
    rows = leap_case.collect()
    assert len(rows) == 7
    assert len({r["measurementid"] for r in rows}) == 7
    assert {r["aqi_category"] for r in rows} == {"Fair"}


def test_daily_report_seven_pollutants(leap_case):
    out = daily.daily_pollution(leap_case).collect()
    assert len(out) == 35
    co = sorted((r["location"], r["date"].isoformat(), r["daily_avg"]) for r in out if r["pollutant"] == "co")
    assert co == [("A", "2023-02-28", 10.0), ("A", "2024-02-29", 20.0), ("A", "2024-03-01", 99.0),
                  ("B", "2024-02-29", 5.0), ("B", "2024-03-01", 7.0)]


def test_text_keys_and_conflicting_versions(spark):
    rows = [
        raw_row("S", "1709164800", 1.0, lat="51.5"),
        raw_row("S", "1709164800", 1.0, lat="51.50"),
        raw_row("S", "1709168400", 9.0, batch=1709337600),
        raw_row("S", "1709168400", 4.0, batch=1709337601),
        raw_row("S", "1709172000", 9.0, aqi="x"),
        raw_row("S", "1709172000", 9.0, aqi="3"),
        raw_row("S", "abc", 2.0),
    ]
    staged = staging.stage_readings(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {(r["lat"], r["measurement_time"] and r["measurement_time"].timestamp()): r for r in staged.collect()}
    assert len(staged.collect()) == 5
    assert got[(51.5, 1709168400.0)]["co"] == 4.0
    assert got[(51.5, 1709172000.0)]["aqi"] == 3
    assert got[(51.5, None)]["aqi_category"] == "Fair"
    dates = {r["date"] for r in daily.daily_avg_wide(staged).collect()}
    assert None in dates


def test_bad_index_values_are_empty(spark):
    rows = [raw_row("Q", str(1709164800 + i * 3600), 1.0, aqi=a) for i, a in enumerate(["0", "6", "x", None, "None"])]
    staged = staging.stage_readings(spark.createDataFrame(rows, RAW_SCHEMA))
    assert {r["aqi_category"] for r in staged.collect()} == {"EMPTY"}


def _responses(spark, bodies):
    rows = [(i, "Site_One", 100, 200, LOADED, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def test_catalog_trims_and_counts(spark):
    rows = [("Alpha ", 51.0, -0.1), ("Alpha", 51.0, -0.1), ("Beta", 52.0, None), ("Ga_mma", 200.0, 0.0)]
    locs = spark.createDataFrame(rows, "location string, latitude double, longitude double")
    cat = {r["location"]: r for r in catalog.location_catalog(locs).collect()}
    assert cat["Alpha"]["entries"] == 2 and cat["Beta"]["longitude"] is None
    issues = {r["location"]: r["issues"] for r in catalog.catalog_validation(locs).collect()}
    assert issues == {"Alpha ": "untrimmed,duplicate", "Alpha": "duplicate", "Beta": "missing_coord",
                      "Ga_mma": "separator,out_of_range"}


def test_distinct_estimate_within_five_percent(spark, sf001):
    from airlake.plans import reports

    approx = reports.distinct_readings_approx(spark, sf001)
    raw = reports.raw_readings(spark, sf001).where("lon IS NOT NULL AND lat IS NOT NULL AND try_cast(time AS bigint) IS NOT NULL")
    exact = raw.groupBy(
        file_location("source_file").alias("location"),
        F.date_from_unix_date(F.floor(F.col("time").try_cast("bigint") / 86400).cast("int")).alias("date"),
    ).agg(F.count_distinct("lon", "lat", "time").alias("exact"))
    joined = approx.join(exact, ["location", "date"]).collect()
    assert len(joined) == approx.count()
    close = sum(abs(r["distinct_keys"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    assert close >= 0.95 * len(joined)

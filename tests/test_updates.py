"""Lasting tables: builds, scheduled updates, replays, withdrawals, renames and stops on the way."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airlake import storage
from airlake.operators import daily, facts, neighbours, staging
from airlake.plans import ingestion, reports
from airlake.schemas import LOCATIONS_SCHEMA, POLLUTANTS, RAW_SCHEMA, RESPONSES_SCHEMA
from airlake.sources.tables import api_responses, check_rules, raw_readings

UTC = dt.timezone.utc


def _files(folder):
    return sorted(str(p) for p in folder.rglob("*.parquet"))


def _raw(spark, rows):
    """Raw rows (site, batch end, loaded day of 2024, time, co), made up for these tests."""
    made = [
        (f"readings_{site}_0-{end}.parquet", dt.datetime(2024, 1, day, tzinfo=UTC), "0.5", "51.5", "1", *[co] * len(POLLUTANTS), str(time))
        for site, end, day, time, co in rows
    ]
    return spark.createDataFrame(made, RAW_SCHEMA)


def test_a_merge_that_stopped_while_replacing_partitions_is_completed(spark, scratch, monkeypatch):
    path = f"{scratch}/fact"
    staged = lambda rows: staging.stage_readings(_raw(spark, rows), keep_ingest_end=True)
    facts.merge_readings(staged([("A", 1, 1, 0, 1.0), ("A", 1, 1, 90000, 2.0)]), path)

    def stop(table, rows, keep_others=False):
        """Stops when the old day is gone and the new one isn't there."""
        spark.createDataFrame([(dt.date(1970, 1, 1),)], "day date").selectExpr("cast(null as string) measurementid", "day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("day").parquet(table.path)
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(storage.StoredTable, "write", stop)
        with pytest.raises(InterruptedError):
            facts.merge_readings(staged([("A", 2, 2, 0, 3.0), ("A", 2, 2, 60, 4.0)]), path)
    assert facts.read_fact(spark, path).count() == 1
    facts.merge_readings(staged([("B", 2, 3, 90000, 5.0)]), path)
    assert sorted(r.co for r in facts.read_fact(spark, path).collect()) == [2.0, 3.0, 4.0, 5.0]


def test_merge_counts_changes_and_rewrites_nothing_without_any(spark, tmp_path):
    path = str(tmp_path / "fact")
    merge = lambda rows: facts.merge_readings(staging.stage_readings(_raw(spark, rows), keep_ingest_end=True), path, "month")
    assert merge([("A", 1, 1, 0, 1.0), ("A", 1, 1, 90000, 2.0), ("A", 1, 1, "never", 2.0)]) == (3, 0, 3)
    before = _files(tmp_path)
    assert merge([("A", 1, 2, 0, 1.0)]) == (0, 0, 0) and _files(tmp_path) == before
    # A newer batch with the same values counts for later merges, but is no change.
    assert merge([("A", 5, 2, 0, 1.0)]) == (0, 0, 0)
    assert merge([("A", 4, 2, 0, 9.0), ("A", 4, 2, 90000, 9.0)]) == (0, 1, 1)
    with pytest.raises(ValueError):
        facts.merge_readings(staging.stage_readings(_raw(spark, [("A", 1, 1, 0, 1.0)]), keep_ingest_end=True), path, "day")


def test_a_repeated_ingestion_appends_only_its_own_rows_and_keeps_marks(spark, tmp_path):
    stamp = dt.datetime(2025, 1, 1, tzinfo=UTC)
    # Provider answers made up for the test.
    body = lambda time: json.dumps({"coord": {"lon": 1, "lat": 2}, "list": [{"dt": time, "main": {"aqi": 1}, "components": {}}]})
    out = str(tmp_path / "out")
    for run, (site, end) in enumerate([("A", 200), ("B", 300)]):
        folder = tmp_path / f"in{run}"
        spark.createDataFrame([(run, site, 100, end, stamp, 200, body(end))], RESPONSES_SCHEMA).write.parquet(f"{folder}/api_responses.parquet")
        spark.createDataFrame([(s, 1.0, 2.0) for s in "AB"], LOCATIONS_SCHEMA).write.parquet(f"{folder}/locations.parquet")
        spark.createDataFrame([("C", 50, stamp)], "location string, last_ingested_at long, updated_at timestamp").write.parquet(f"{folder}/ingest_cursor.parquet")
        marks = {r.location: r.last_ingested_at for r in ingestion.ingest_run(spark, str(folder), out_dir=out).collect()}
    assert marks == {"A": 200, "B": 300, "C": 50}
    assert sorted(r.time for r in spark.read.parquet(f"{out}/raw_readings").collect()) == ["200", "300"]


def test_what_is_left_of_withdrawn_readings(spark):
    # Two versions of a reading, one that only the withdrawn load has, one without a usable time, and one that isn't concerned.
    gone = _raw(spark, [("A", 3, 3, 0, 1.0), ("A", 3, 3, 60, 1.0), ("A", 3, 3, "never", 1.0)])
    left = _raw(spark, [("A", 1, 1, 0, 2.0), ("A", 2, 2, 0, 3.0), ("A", 1, 1, "never", 4.0), ("A", 1, 1, 120, 5.0)])
    found = staging.versions_left(gone, left).collect()
    assert sorted((r.stands, r.co or 0.0, r.ingest_end or 0) for r in found) == [(False, 0.0, 0), (True, 3.0, 2), (True, 4.0, 1)]
    assert staging.versions_left(gone.limit(0), left).count() == 0


def warehouse_sites(raw):
    return staging.drop_null_keys(staging.with_batch(raw)).select("location").distinct()


def test_neighbours_of_crowded_and_lonely_sites(spark):
    spots = [(51.5 + i * 1e-4, -0.1 + j * 1e-4) for i in range(6) for j in range(6)] + [(51.5, -0.1)] * 9
    spots += [(0.0, 179.9999), (0.0, -179.9999), (90.0, 0.0), (-90.0, 5.0), (10.0, 20.0), (10.0, 21.0), (51.9, 0.4)]
    sites = [(f"s{i:02}", lat, lon) for i, (lat, lon) in enumerate(spots)]

    def distance(a, b):
        import math

        (p, q), (r, s) = map(math.radians, a[1:]), map(math.radians, b[1:])
        return math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2

    for rows, k in ((sites, 4), (sites[-3:], 5)):
        found = {}
        for r in neighbours.nearest_sites(spark.createDataFrame(rows, "location string, latitude double, longitude double"), k).collect():
            found.setdefault(r.location, set()).add(r.neighbour)
        for site in rows:
            far = sorted((distance(site, o), o[0]) for o in rows if o is not site)[:k]
            mine = sorted(distance(site, o) for o in rows if o[0] in found[site[0]])
            assert len(mine) == len(far) and all(abs(x - y) < 1e-15 for x, (y, _) in zip(mine, far))
    crowd = [s for s in sites if s[1:] == (51.5, -0.1)]
    plan = neighbours.nearest_sites(spark.createDataFrame(crowd, "location string, latitude double, longitude double"), 2)
    assert {r.neighbour for r in plan.where(F.col("location") == crowd[-1][0]).collect()} == {s[0] for s in crowd[:2]}
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoop" not in text


def test_restatements_agree_with_two_separate_stagings(spark, sf0001):
    raw = raw_readings(spark, sf0001).withColumn("day", F.timestamp_seconds(F.col("time").try_cast("long")).cast("date")).where("day is not null")
    for lag in (0, 1, 100000):
        known = raw.where(F.col("loaded_at") < F.timestamp_seconds((F.unix_date("day") + lag).cast("long") * 86400)) if lag < 9999 else raw
        averages = lambda rows: {tuple(r)[:3]: r.daily_avg for r in daily.daily_pollution_all(staging.stage_readings(rows.drop("day"))).collect()}
        first, now = averages(known), averages(raw)
        found = {(r.date, r.location, r.pollutant): (r.first_avg, r.current_avg) for r in reports.report_restatements(spark, sf0001, lag).collect()}
        assert found.keys() == first.keys() | now.keys()
        for key, pair in found.items():
            assert pair == (pytest.approx(first.get(key)), pytest.approx(now.get(key)))

"""Equivalent forms agree: SQL views and functions,
partitioning and input order."""

import os

from pyspark.sql import functions as F

from airlake.operators import staging
from airlake.plans import reports, views
from airlake.sources import catalog
from tests.helpers import assert_same_rows, spark_rows


def test_staging_ignores_input_order_and_partitioning(spark, sf0001):
    raw = reports.raw_readings(spark, sf0001)
    shuffled = staging.union_locations([raw.where("lat < '51.5'"), raw.where("NOT (lat < '51.5') OR lat IS NULL")])
    shuffled = shuffled.repartition(13).orderBy(F.rand(7))
    assert_same_rows(spark_rows(staging.stage_readings(shuffled)), spark_rows(staging.stage_readings(raw)))


def test_views_and_sql_function(spark, sf0001):
    views.register_views(spark, sf0001)
    views.register_sql_functions(spark)
    out = spark.sql(
        "SELECT count(*) AS n, count_if(aqi_category(aqi) <> aqi_category) AS mismatched FROM stg_pollution_data"
    ).first()
    assert out["n"] == reports.stage_readings(spark, sf0001).count() and out["mismatched"] == 0


def test_catalog_csv_with_mixed_line_endings(spark, scratch):
    path = os.path.join(scratch, "location_list.csv")
    with open(path, "wb") as f:
        f.write(b"Location,Latitude,Longitude\r\nAshby Vale,51.6,-0.19\r\nElm_Row,51.59,-0.11\n")
    rows = {r["location"]: r for r in catalog.read_catalog_csv(spark, path).collect()}
    assert set(rows) == {"Ashby Vale", "Elm_Row"} and rows["Elm_Row"]["longitude"] == -0.11

"""Cases with made-up readings that ordinary tables rarely hold."""

from pyspark.sql import functions as F

from airlake.functions import epoch_date, number_text
from airlake.operators import facts, staging
from airlake.plans import reports
from airlake.schemas import POLLUTANTS, RAW_SCHEMA
from airlake.streaming.fact_stream import stream_daily_avg


def _raw(spark, rows):
    """Raw rows from (batch end, epoch second, pm2_5) of one site."""
    frame = spark.createDataFrame(rows, "batch long, time long, pm2_5 double")
    values = {f.name: F.lit(None).cast(f.dataType) for f in RAW_SCHEMA.fields}
    values |= {
        "source_file": F.format_string("readings_A-b_c_0-%d.parquet", "batch"),
        "loaded_at": F.timestamp_seconds("batch"),
        "lon": F.lit("0.5"),
        "lat": F.lit("51.5"),
        "aqi": F.lit("2"),
        "time": F.col("time").cast("string"),
        "pm2_5": F.col("pm2_5"),
    }
    return frame.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def test_merges_keep_all_rows_without_marker_files(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    name = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(name, "false")
    try:
        for batch in (1_700_000_000, 1_700_100_000):
            staged = staging.stage_readings(_raw(spark, [(batch, batch, 1.0)]), keep_ingest_end=True)
            merged = facts.merge_into_fact(staged, f"{scratch}/fact")
        assert merged.count() == 2
    finally:
        conf.unset(name)


def test_slice_without_reported_pollutants_is_empty(spark, sf0001):
    assert "o3" in POLLUTANTS
    assert reports.daily_slice(spark, sf0001, pollutants=["o3"]).count() == 0


def test_number_texts_and_far_times(spark):
    texts = ["1.5", "-.5", "2.", "1e-05", " 3 ", "NaN", "Infinity", "1d", "1.5f", "None", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number_text("t")).collect()
    assert [r[0] for r in rows] == [1.5, -0.5, 2.0, 1e-05, 3.0] + [None] * 7
    days = spark.createDataFrame([(0,), (1_700_000_000_000_000,)], "t long").select(epoch_date("t").cast("string")).collect()
    assert [r[0] for r in days] == ["1970-01-01", None]

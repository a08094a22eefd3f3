"""How jobs share their work out: the number of tasks, and how often readings are read and moved."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airlake import storage
from airlake.operators import audits, facts, staging, trends
from airlake.plans import reports
from airlake.sources.tables import raw_readings
from airlake.storage import StoredTable
from tests.helpers import assert_same_rows, spark_rows


def plan(df, capsys):
    """The physical plan as text."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_tasks_of_staging_grow_with_the_rows(spark, sf0001, monkeypatch):
    raw = raw_readings(spark, sf0001)
    monkeypatch.setattr(staging, "TASK_ROWS", 100)
    assert staging.stage_readings(raw).rdd.getNumPartitions() > raw.count() // 100


def test_tasks_of_a_merge_grow_with_new_and_stored_rows(spark, sf0001, scratch, monkeypatch):
    staged = staging.stage_readings(raw_readings(spark, sf0001), keep_ingest_end=True)
    rows = facts.merge_readings(staged, scratch + "/fact", "month").inserted
    tasks, prepare = [], StoredTable.prepare
    monkeypatch.setattr(StoredTable, "prepare", lambda table, df: tasks.append(df.rdd.getNumPartitions()) or prepare(table, df))
    monkeypatch.setattr(staging, "TASK_ROWS", 100)
    assert facts.merge_readings(staged, scratch + "/fact", "month") == (0, 0, 0)
    assert tasks == [1 + 2 * rows // 100]


def test_stored_digests_are_packed(spark, sf0001, scratch, tmp_path):
    facts.build_fact(staging.stage_readings(raw_readings(spark, sf0001), keep_ingest_end=True), scratch + "/fact", "month")
    file = next(tmp_path.glob("fact/month=*/*.parquet"))
    column = pq.ParquetFile(file).metadata.row_group(0).column(0)
    assert column.path_in_schema == "measurementid" and column.compression == "ZSTD"


def test_restatements_move_readings_once(spark, sf0001, capsys):
    assert plan(trends.report_restatements(raw_readings(spark, sf0001)), capsys).count("Exchange") == 1


def test_yearly_change_reads_the_readings_once(spark, sf0001, capsys):
    assert plan(reports.daily_yoy_change(spark, sf0001), capsys).count("FileScan") == 1


def test_trend_compares_stored_averages(spark, sf0001, capsys):
    assert "raw_readings" not in plan(reports.pollution_trend(spark, sf0001), capsys)


def test_late_arrivals_do_not_sort_the_readings(spark, sf0001, capsys):
    text = plan(audits.late_arrivals(raw_readings(spark, sf0001)), capsys)
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_a_merge_shuffles_new_rows_once_and_moves_new_partitions(spark, sf0001, scratch, monkeypatch):
    raw = raw_readings(spark, sf0001)
    before = F.col("loaded_at") < "2024-01-01"
    facts.merge_raw(raw.where(before), scratch + "/fact", "month")
    months = lambda: set(storage.names(spark, scratch + "/fact"))
    old, written = months(), []
    write = storage.StoredTable.write
    monkeypatch.setattr(storage.StoredTable, "write", lambda table, rows, keep_others=False: written.append(rows.select("month").distinct().count()) or write(table, rows, keep_others))
    monkeypatch.setattr(facts, "stage_readings", None)  # would shuffle them by itself
    facts.merge_raw(raw.where(~before), scratch + "/fact", "month")
    assert months() > old and sum(written) <= len(old)
    found = facts.fact_rows(facts.read_fact(spark, scratch + "/fact", "month"))
    assert_same_rows(spark_rows(found), spark_rows(staging.stage_readings(raw)))

import pytest
from pyspark.sql import functions as F

from airlake.operators import staging
from airlake.plans import audits, reports
from airlake.plans import sql
from airlake.schemas import STAGED_COLUMNS
from airlake.sources.tables import raw_readings


def test_staged_columns(spark, sf0001):
    df = reports.stage_readings(spark, sf0001)
    assert df.columns == STAGED_COLUMNS


@pytest.fixture
def spread(spark):
    """Small results keep all their shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_staging_gathers_the_readings_of_a_day(spark, sf0001, spread):
    staged = staging.stage_readings(raw_readings(spark, sf0001)).where("measurement_time is not null")
    days = staged.select(F.to_date("measurement_time").alias("day"), F.spark_partition_id().alias("task")).distinct()
    assert days.count() == days.select("day").distinct().count() > 8
    assert days.select("task").distinct().count() > 1


SHUFFLES = {"threshold_alerts": 2, "gap_interpolation": 2}


@pytest.mark.parametrize("job", SHUFFLES)
def test_readings_gathered_by_day_are_not_shuffled_again(spark, sf0001, job):
    plan = getattr(audits, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == SHUFFLES[job]

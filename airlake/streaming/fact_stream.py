"""Stream landed raw files into the fact table and keep daily averages current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators import daily, facts, staging
from airlake.plans.warehouse import daily_table
from airlake.schemas import RAW_SCHEMA


def _raw_stream(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_dir)


def _run(stream: DataFrame, handler, checkpoint_dir: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_to_fact(
    spark: SparkSession,
    raw_dir: str,
    fact_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    grain: str = "day",
) -> DataFrame:
    """Stages every raw file not yet consumed and upserts it into the fact
    table, one micro-batch at a time, then stops (available-now trigger).

    The checkpoint records consumed files, so a later run resumes where this
    one stopped.  Each micro-batch is staged on its own and merged by
    measurementid with the same preference as a full build, so the final
    table equals a full build whatever the batch boundaries or arrival order.
    `grain` is the fact table's partitioning: 'month' where sites are few.
    Returns the fact table's staged columns.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        facts.merge_raw(batch, fact_path, grain)

    _run(_raw_stream(spark, raw_dir, max_files_per_trigger), upsert, checkpoint_dir, "stream_to_fact")
    return facts.fact_rows(facts.read_fact(spark, fact_path, grain))


def stream_daily_avg(
    spark: SparkSession,
    raw_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps daily averages per location and pollutant (all eight) current as
    raw files arrive, late and revised rows included.

    Each micro-batch is upserted into a fact table under `state_dir`, which
    holds the deduplicated readings seen so far; then the daily report is
    recomputed for the months the batch touched, from those months' fact
    partitions only, and those month partitions of the report are replaced.
    """
    fact_path = f"{state_dir}/fct_pollution_data"
    report = daily_table(f"{state_dir}/daily_pollution")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        months = staging.reading_months(batch)
        facts.merge_raw(batch, fact_path, "month")
        table = facts.fact_table(fact_path, "month")
        touched = table.read(spark).where(table.within(months))
        report.replace(daily.daily_pollution_all(touched).withColumn("month", F.trunc("date", "month")), months)

    _run(_raw_stream(spark, raw_dir, max_files_per_trigger), refresh, checkpoint_dir, "stream_daily_avg")
    return report.read(spark).select("date", "location", "pollutant", "daily_avg")

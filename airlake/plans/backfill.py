"""The job that repairs sites' histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import storage
from airlake.functions import epoch_to_timestamp, integer_text, renamed
from airlake.operators import repair, series, staging
from airlake.plans.ingestion import DEFAULT_RUN_END
from airlake.plans.store import replace_table
from airlake.plans.updates import REQUEST, all_raw, is_answer
from airlake.plans.warehouse import Warehouse
from airlake.schemas import DEFAULT_START_EPOCH
from airlake.session import run_dir
from airlake.sources import catalog, responses
from airlake.sources.fetch import FETCHED_SCHEMA, Provider
from airlake.sources.loads import write_loads
from airlake.sources.recorded import recorded_provider
from airlake.sources.tables import api_responses, locations


def _kept(spark: SparkSession, path: str) -> DataFrame:
    """Answers kept at path; none if there is no such table."""
    return spark.read.schema(FETCHED_SCHEMA).parquet(path) if storage.names(spark, path) else spark.createDataFrame([], FETCHED_SCHEMA)


def _reading_hours(raw: DataFrame, names: dict[str, str]) -> DataFrame:
    """site, hour: hours with a reading.  Copies and versions of a reading share its hour, so none has to be chosen."""
    keyed = staging.drop_null_keys(staging.with_batch(raw, names))
    timed = keyed.select("location", epoch_to_timestamp(integer_text("time")).alias("measurement_time"))
    return series.reading_hours(timed).withColumnRenamed("location", "site")


def backfill_run(
    spark: SparkSession,
    folder: str,
    run_end: int = DEFAULT_RUN_END,
    provider: Provider | None = None,
    out_dir: str | None = None,
    max_days: int = 30,
) -> DataFrame:
    """Requests every hour before `run_end` in which a catalog site has no reading,
    loads what the provider has, merges it and refreshes the reports.

    Returns one row for each gap there was before the run, with the hours filled
    by it; `answered` says whether the provider has answered for the site, even
    without readings.  Requests cover at most `max_days` days.

    With a lasting `out_dir` answers are kept, so a span once answered isn't
    asked for again, and a run without new answers changes no table.  Sites
    without an answer don't stop the others and are asked again next time.  If a
    run stops after answers came, the next one loads them.  By default the
    folder's recorded responses answer in place of the real service.
    """
    base, work = out_dir or run_dir(spark, "backfill_run"), run_dir(spark, "backfill_work")
    answers, loaded = f"{base}/backfill_answers", f"{base}/backfill_loaded"
    warehouse = Warehouse(base)
    names = warehouse.site_names(spark)
    # The provider and landed files know a site by its catalog name, the tables by its present one.
    sites = catalog.location_catalog(locations(spark, folder)).withColumn("site", renamed("location", names))
    span = DEFAULT_START_EPOCH, run_end - run_end % series.HOUR

    hours = _reading_hours(all_raw(spark, folder, base), names).select("site", F.col("hour").alias("first"), F.col("hour").alias("last"))
    gaps = replace_table(repair.missing_spans(sites, hours, *span), f"{work}/gaps")
    asked = _kept(spark, answers).select(
        renamed("location", names).alias("site"), F.col("window_start").alias("first"), (F.col("window_end") + 1 - series.HOUR).alias("last")
    )
    # Without earlier answers the gaps are what is open.
    open_spans = repair.missing_spans(sites, hours.unionByName(asked), *span) if storage.names(spark, answers) else gaps
    targets = repair.request_windows(open_spans, max_days).join(sites, "site").select(*REQUEST, "latitude", "longitude")

    ask = provider or recorded_provider(api_responses(spark, folder))
    sent = replace_table(ask(replace_table(targets, f"{work}/requests")).select(*_kept(spark, answers).columns), f"{work}/sent")
    came = sent.where(is_answer())
    if not came.isEmpty():
        came.write.mode("append").parquet(answers)
    new = _kept(spark, answers).join(_kept(spark, loaded), REQUEST, "left_anti")
    new = replace_table(new.withColumn("request_id", F.xxhash64(*REQUEST)), f"{work}/new")
    if not new.isEmpty():
        write_loads(responses.split_bodies(new), f"{base}/raw_loads")
        raw = all_raw(spark, folder, base)
        first_build = not storage.names(spark, warehouse.fact_path)
        warehouse.merge(raw if first_build else raw.join(new, "request_id", "left_semi"))
        warehouse.refresh_reports(spark)
        new.select(*REQUEST).write.mode("append").parquet(loaded)

    filled = repair.filled_hours(gaps, _reading_hours(all_raw(spark, folder, base), names))
    served = _kept(spark, answers).select(renamed("location", names).alias("site"), F.lit(True).alias("served")).distinct()
    return filled.join(served, "site", "left").select(
        F.col("site").alias("location"),
        F.timestamp_seconds("first").alias("gap_start"),
        F.timestamp_seconds("last").alias("gap_end"),
        ((F.col("last") - F.col("first")) / series.HOUR + 1).cast("long").alias("missing_hours"),
        F.coalesce("served", F.lit(False)).alias("answered"),
        "filled_hours",
    )

"""How reports change: with the data that came in later, and over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import epoch_date, integer_text
from airlake.operators.reshape import unpivot_structs
from airlake.operators.staging import DAY_NUMBER, RAW_KEY, by_day, drop_null_keys, preference, with_batch
from airlake.schemas import POLLUTANTS


def report_restatements(raw: DataFrame, lag: int = 7) -> DataFrame:
    """Daily averages as first reported, `lag` days after the date's start, and as they stand now.

    Both reports keep one version of each reading, the preferred one of those
    known at the time.  The versions come from one pass over the raw rows, and are
    averaged where the day's rows have been gathered."""
    dated = drop_null_keys(with_batch(raw)).withColumn("date", epoch_date(integer_text("time"))).where("date is not null")
    rows = by_day(dated.select(*RAW_KEY, "date", "loaded_at", "ingest_end", "aqi", *POLLUTANTS), raw.count())
    version = F.struct(*preference(F.col("ingest_end"), integer_text("aqi")))
    early = F.unix_micros("loaded_at") < (F.unix_date("date") + lag).cast("bigint") * 86_400_000_000
    kept = rows.groupBy(DAY_NUMBER, *RAW_KEY, "date").agg(F.min(version).alias("now"), F.min(F.when(early, version)).alias("first"))
    values = lambda p: [F.avg(f"first.{p}").alias("first_avg"), F.avg(f"now.{p}").alias("current_avg"), F.count(f"first.{p}").alias("first_n"), F.count(f"now.{p}").alias("current_n")]
    daily = kept.groupBy(DAY_NUMBER, "date", "location").agg(*[F.struct(*values(p)).alias(p) for p in POLLUTANTS])
    return unpivot_structs(daily, ["date", "location"], POLLUTANTS).where("first_n + current_n > 0")


def pollution_trend(monthly: DataFrame) -> DataFrame:
    """Change of each site's pollutants per year: the median slope between averages of
    the same calendar month in different years, so that seasons don't count.

    A site has one average for each month of its history, so the pairs of a
    calendar month stay few."""
    series = ["location", "pollutant"]
    month = monthly.select(*series, "month", "avg", F.month("month").alias("_of_year"), F.year("month").alias("_year"))
    earlier = month.select(*series, "_of_year", F.col("month").alias("_month"), F.col("avg").alias("_avg"), F.col("_year").alias("_from"))
    pairs = month.join(earlier, [*series, "_of_year"]).where("_from < _year")
    slope = (F.col("avg") - F.col("_avg")) / (F.col("_year") - F.col("_from"))
    return pairs.groupBy(*series).agg(
        F.percentile(slope, 0.5).alias("slope_per_year"), F.count(F.lit(1)).alias("pairs"), F.min("_month").alias("first_month"), F.max("month").alias("last_month")
    )

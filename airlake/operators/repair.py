"""Finding the hours a site's history lacks, asking for them, and counting what came.

Spans are runs of full hours: the epoch seconds at which the first and the last
of them begin.  All steps order a site's spans once, so no hour is compared with
every gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.operators.series import DAY, HOUR


def missing_spans(sites: DataFrame, covered: DataFrame, start: int, end: int) -> DataFrame:
    """site, first, last: maximal runs of hours from start on and before end that
    none of the covered spans holds.  Covered spans may overlap, repeat and lie
    outside; a site without any is one run.  Times are full hours."""
    edge = lambda hour: F.struct(F.lit(hour).cast("long").alias("first"), F.lit(hour).cast("long").alias("last"))
    edges = sites.select("site").distinct().select("site", F.inline(F.array(edge(start - HOUR), edge(end))))
    inside = covered.where((F.col("last") >= start) & (F.col("first") < end)).join(sites, "site", "left_semi")
    before = Window.partitionBy("site").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    spans = edges.unionByName(inside.select("site", "first", "last")).withColumn("reach", F.max("last").over(before))
    return spans.where(F.col("first") - F.col("reach") > HOUR).select(
        "site", (F.col("reach") + HOUR).alias("first"), (F.col("first") - HOUR).alias("last")
    )


def request_windows(spans: DataFrame, max_days: int) -> DataFrame:
    """site, window_start, window_end: the spans in windows of at most max_days days.
    A window ends with its last second, so it asks for no reading of the next hour."""
    step = max_days * DAY
    starts = spans.withColumn("window_start", F.explode(F.sequence("first", "last", F.lit(step).cast("long"))))
    return starts.select("site", "window_start", (F.least(F.col("window_start") + step, F.col("last") + HOUR) - 1).alias("window_end"))


def filled_hours(gaps: DataFrame, hours: DataFrame) -> DataFrame:
    """The gaps (site, first, last), which don't overlap, with the number of hours (site, hour) in each."""
    marks = gaps.select("site", F.col("first").alias("hour"), F.struct("first", "last").alias("opened"))
    # A gap's own mark and a reading in its first hour rank alike, and the frame holds both.
    latest = F.last("opened", ignorenulls=True).over(Window.partitionBy("site").orderBy("hour"))
    placed = marks.unionByName(hours.select("site", "hour"), allowMissingColumns=True).withColumn("gap", latest)
    filled = F.col("opened").isNull() & (F.col("hour") <= F.col("gap.last"))
    return placed.where("gap is not null").groupBy("site", "gap").agg(F.count_if(filled).alias("filled_hours")).select("site", "gap.*", "filled_hours")

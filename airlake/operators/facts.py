"""The fact table: staged readings stored by UTC day or month, with upserts.

Layout: Parquet partitioned by the UTC date of measurement_time, or by the first
day of its month where sites are few and days would make tiny files (null-time
rows go to the null partition); rows are sorted by location within each file, so
Parquet statistics skip row groups on location filters.  The table also stores
`ingest_end`, the batch a version came from, so a later merge can rank versions
without going back to raw.

Rows are compared and written where the readings of their day have been gathered,
so a build shuffles readings once and a merge only the stored rows it reads and
the new ones.

Upsert on plain Parquet: read only the partitions the new rows touch, union them
with the new rows, keep the preferred version of each measurementid, and replace
the partitions in which a row has changed.  The key includes the reading time,
so a row never moves between partitions, and the preferred version is the same
whatever order batches arrive in, so merging a batch twice changes nothing.  A
merge that stops on its way is completed by the next one (airlake.storage).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import aqi_label, ts_date, ts_month
from airlake.operators.staging import DAY_NUMBER, keep_preferred, reading_versions, stage_readings, tasks_for
from airlake.schemas import EMPTY_MARK_EPOCH, POLLUTANTS, STAGED_COLUMNS, STAGED_SCHEMA
from airlake.storage import StoredTable, has_path

# First UTC day of the partition that holds a reading.  Each grain is also the
# name of its partition column.
GRAINS: dict[str, Callable[[str], Column]] = {"day": ts_date, "month": ts_month}


class Changes(NamedTuple):
    """What a merge did to the table; a change of the batch alone is none."""

    inserted: int
    updated: int
    days: int  # distinct UTC days of these rows, no time counting as one


def fact_table(path: str, grain: str = "day") -> StoredTable:
    """The fact table at `path`, partitioned by 'day' or 'month'."""
    stored = [*STAGED_SCHEMA.fields, T.StructField("ingest_end", T.LongType()), T.StructField(grain, T.DateType())]
    return StoredTable(path, T.StructType(stored), "measurementid", by=grain, order=("location",), gathered=True)


def partitioned(staged: DataFrame, grain: str) -> DataFrame:
    """Staged rows with their partition column."""
    return staged.withColumn(grain, GRAINS[grain]("measurement_time"))


def read_fact(spark: SparkSession, path: str, grain: str = "day") -> DataFrame:
    """The stored fact table with its `ingest_end` and partition column."""
    return fact_table(path, grain).read(spark)


def fact_rows(stored: DataFrame) -> DataFrame:
    """The 15 staged columns of a stored fact table."""
    return stored.select(*STAGED_COLUMNS)


def build_fact(staged: DataFrame, path: str, grain: str = "day") -> DataFrame:
    """Writes staged rows (with `ingest_end`) as the whole fact table, replacing
    any previous table, and returns the stored table."""
    table = fact_table(path, grain)
    table.finish(staged.sparkSession)
    table.write(partitioned(staged, grain))
    return table.read(staged.sparkSession)


def values_differ(a: str, b: str) -> Column:
    """Whether the index or a pollutant differs between two structs of values; null equals null."""
    return F.greatest(*[~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in ("aqi", *POLLUTANTS)])


def merge_readings(
    new_staged: DataFrame,
    path: str,
    grain: str = "day",
    announce: Callable[[list[dt.date | None]], None] | None = None,
) -> Changes:
    """Upserts staged rows (with `ingest_end`) into the fact table at `path`,
    creating it on the first run.  Only partitions with a changed row are
    replaced; `announce` is given their first days before that.

    The first merge has nothing to compare and writes the table at once.  Later
    the new rows are used twice (to list the partitions they touch and in the
    merge), so they are persisted for the duration of the merge; a lost
    executor's blocks are recomputed from lineage."""
    spark = new_staged.sparkSession
    fact_table(path, grain).finish(spark)
    if not has_path(spark, path):
        return _create(new_staged, path, grain, announce)
    new = new_staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _upsert(new, path, grain, announce)
    finally:
        new.unpersist()


def merge_raw(
    raw: DataFrame,
    path: str,
    grain: str = "day",
    announce: Callable[[list[dt.date | None]], None] | None = None,
    names: Mapping[str, str] | None = None,
) -> Changes:
    """Stages raw rows and merges them as merge_readings() does.

    Versions among the new rows are compared together with the stored ones, so
    that new rows are shuffled once and needn't be kept meanwhile."""
    fact_table(path, grain).finish(raw.sparkSession)
    if not has_path(raw.sparkSession, path):
        return _create(stage_readings(raw, keep_ingest_end=True, names=names), path, grain, announce)
    return _upsert(reading_versions(raw, names), path, grain, announce)


def _create(staged: DataFrame, path: str, grain: str, announce: Callable[[list[dt.date | None]], None] | None) -> Changes:
    made = []

    def count(rows: DataFrame) -> None:
        made.extend(rows.groupBy(grain).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(_day()).alias("days")).collect())
        if made and announce:
            announce([r[grain] for r in made])

    fact_table(path, grain).create(partitioned(staged, grain), count)
    return Changes(sum(r["rows"] for r in made), 0, sum(r["days"] for r in made))


def _day() -> Column:
    """The UTC day of a reading, one that no reading has if it has no time."""
    return F.coalesce(ts_date("measurement_time"), F.lit("0001-01-01").cast("date"))


def _arrived(rows: DataFrame, grain: str) -> dict[dt.date | None, int]:
    """Number of staged rows for each partition.  A value per calendar day or month, so that filters prune at planning time."""
    return {r[grain]: r["count"] for r in partitioned(rows, grain).groupBy(grain).count().collect()}


def _payload(table: StoredTable) -> list[str]:
    """The columns that don't follow from others."""
    return [c for c in table.schema.names if c not in ("measurementid", "aqi_category", table.by)]


def _with_stored(table: StoredTable, new: DataFrame, arrived: Mapping[dt.date | None, int], carry: Sequence[str] = ()) -> DataFrame:
    """New rows, and the stored ones of the partitions they touch, those of a day in one task.

    What follows from other columns is left out of the shuffle, and keys travel in
    `_key` as the bytes that their digits stand for.  `_old` tells stored rows;
    columns in `carry` are those of new rows."""
    spark, touched = new.sparkSession, list(arrived)
    old = table.read(spark).where(table.within(touched))
    columns = [F.unhex("measurementid").alias("_key"), *_payload(table)]
    versions = old.select(*columns, F.lit(True).alias("_old")).unionByName(
        new.select(*columns, F.lit(False).alias("_old"), *carry), allowMissingColumns=True
    )
    # Rows without a time have no day to be gathered by and are spread by their key.
    number = F.coalesce(F.unix_date(ts_date("measurement_time")).cast("long"), F.xxhash64("_key"))
    tasks = tasks_for(spark, sum(arrived.values()) + (table.size(spark, touched) if table.exists(spark) else 0))
    return versions.withColumn(DAY_NUMBER, number).repartition(tasks, DAY_NUMBER)


def _upsert(new: DataFrame, path: str, grain: str, announce: Callable[[list[dt.date | None]], None] | None) -> Changes:
    """Merges staged rows, of which several may be versions of one reading, into an existing table."""
    spark, table = new.sparkSession, fact_table(path, grain)
    columns = table.schema.names
    versions = _with_stored(table, new, _arrived(new, grain))
    before = F.max(F.when(F.col("_old"), F.struct("ingest_end", "aqi", *POLLUTANTS))).alias("_before")
    merged = keep_preferred(versions, [DAY_NUMBER, "_key"], "ingest_end", F.col("aqi"), _payload(table), [before])
    merged = merged.withColumns(
        {"measurementid": F.lower(F.hex("_key")), "aqi_category": aqi_label("aqi"), "_now": F.struct("aqi", *POLLUTANTS)}
    )
    change = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(values_differ("_now", "_before"), "updated")
        .when(~F.col("ingest_end").eqNullSafe(F.col("_before.ingest_end")), "newer batch")
    )
    entry = table.prepare(partitioned(merged, grain).withColumn("change", change).select(*columns, "change"))
    kind = F.col("change")
    changed = (
        spark.read.schema(T.StructType([*table.schema.fields, T.StructField("change", T.StringType())]))
        .parquet(entry)
        .where(kind.isNotNull())
        .groupBy(grain)
        .agg(
            F.count_if(kind == "inserted").alias("inserted"),
            F.count_if(kind == "updated").alias("updated"),
            F.count_distinct(F.when(kind != "newer batch", _day())).alias("days"),
        )
        .collect()
    )
    if changed:
        partitions = [r[grain] for r in changed]
        if announce:
            announce(partitions)
        table.apply(spark, entry, partitions)
    else:
        table.discard(spark, entry)
    return Changes(*[sum(r[c] for r in changed) for c in Changes._fields])


def merge_into_fact(new_staged: DataFrame, path: str, grain: str = "day") -> DataFrame:
    """As merge_readings(), returning the stored table."""
    merge_readings(new_staged, path, grain)
    return read_fact(new_staged.sparkSession, path, grain)


#: A stored reading that a correction took out ('removed') or gave other values ('restored').
_CHANGED = T.StructType([*[f for f in STAGED_SCHEMA if f.name in ("measurementid", "location", "measurement_time")], T.StructField("change", T.StringType())])


def correct_fact(
    corrections: DataFrame,
    path: str,
    grain: str = "day",
    announce: Callable[[list[dt.date | None]], None] | None = None,
    report: Callable[[DataFrame], object] | None = None,
) -> None:
    """Puts other versions in the place of stored rows, or takes them out.

    `corrections` has staged rows (with `ingest_end`) and whether each `stands`.
    Of those that don't, the stored rows go; only their measurementid and
    measurement_time are needed.  Before anything is replaced, `announce` is given
    the first days of the partitions concerned, and `report` the stored readings
    that change: measurementid, location, measurement_time, change and the values
    that now stand."""
    spark, table = corrections.sparkSession, fact_table(path, grain)
    table.finish(spark)
    arrived = _arrived(corrections, grain)
    row = F.struct(*_payload(table))
    found = _with_stored(table, corrections, arrived, ["stands"]).groupBy(DAY_NUMBER, "_key").agg(
        F.max(F.when(F.col("_old"), row)).alias("_before"),
        F.max(F.when(F.col("stands"), row)).alias("_version"),
        F.min("_old").alias("_kept"),
    )
    found = found.withColumn("_now", F.when(F.col("_kept"), F.col("_before")).otherwise(F.col("_version")))
    found = found.where("_now is not null or _before is not null").withColumn("_id", F.lower(F.hex("_key")))
    stays = F.col("_now").isNotNull()
    change = F.when(~stays, "removed").when(values_differ("_now", "_before"), "restored")
    changed = F.struct("_id", "_before.location", "_before.measurement_time", change)
    # A row that goes leaves one without a key, which names its partition.
    rows = found.select(
        F.when(stays, F.col("_id")).alias("measurementid"),
        "_now.*",
        aqi_label("_now.aqi").alias("aqi_category"),
        GRAINS[grain](F.coalesce("_now.measurement_time", "_before.measurement_time")).alias(grain),
        F.when(F.col("_before").isNotNull() & change.isNotNull(), changed).cast(_CHANGED).alias("changed"),
    )
    entry = table.prepare(rows.select(*table.schema.names, "changed"))
    if report:
        written = spark.read.schema(T.StructType([*table.schema.fields, T.StructField("changed", _CHANGED)])).parquet(entry)
        report(written.where("changed is not null").select("changed.*", "aqi", *POLLUTANTS))
    if arrived:
        if announce:
            announce(list(arrived))
        table.apply(spark, entry)
    else:
        table.discard(spark, entry)


def high_water_mark(fact: DataFrame) -> DataFrame:
    """Newest measurement_time per location, plus a null-location row with the
    newest over the whole table (the empty-table floor when there is none).
    One scan: the overall mark is taken from the per-location marks."""
    per_location = fact.groupBy("location").agg(F.max("measurement_time").alias("mark"))
    floor = F.timestamp_seconds(F.lit(EMPTY_MARK_EPOCH))
    overall = per_location.agg(F.coalesce(F.max("mark"), floor).alias("mark")).select(
        F.lit(None).cast("string").alias("location"), "mark"
    )
    return per_location.unionByName(overall)


def incremental_filter(
    new_staged: DataFrame,
    marks: DataFrame,
    apply_to: list[str] | None = None,
    scope: str = "global",
) -> DataFrame:
    """New rows an incremental run merges: those of locations outside `apply_to`
    (all locations when None), and those at or after the table's mark.  The
    mark is the global one, or with scope 'location' the location's own
    (the empty-table floor when it has none).  A null time never passes."""
    floor = F.timestamp_seconds(F.lit(EMPTY_MARK_EPOCH))
    if scope == "global":
        mark = marks.where(F.col("location").isNull()).select("mark").first()
        df = new_staged.withColumn("_mark", F.lit(mark["mark"]) if mark else floor)
    elif scope == "location":
        per = marks.where(F.col("location").isNotNull()).select(
            "location", F.col("mark").alias("_mark")
        )
        df = new_staged.join(per, "location", "left").withColumn("_mark", F.coalesce("_mark", floor))
    else:
        raise ValueError(f"scope must be 'global' or 'location', not {scope!r}")
    keep = F.col("measurement_time") >= F.col("_mark")
    if apply_to is not None:
        keep = ~F.col("location").isin(list(apply_to)) | keep
    return df.where(F.coalesce(keep, F.lit(False))).select(*new_staged.columns)

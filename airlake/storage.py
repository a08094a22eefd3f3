"""Stored tables whose partitions can be replaced without losing rows.

Replacing a Parquet partition deletes the old files before the new ones are in
place, so a job that stops in between would lose what both have in common.  Here
new contents are first written in full beside the table, in its journal, and
marked as ready; only then are they copied over the old ones.  A later job that
changes the table first completes what an earlier one left unfinished.  One job
at a time may change a table.  Partitions that the table hasn't had are moved out
of the journal instead of being written again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_READY, _DONE = "_READY", "_DONE"

# Keys are digests in hexadecimal, which this packs to half their length and Spark's default doesn't pack at all.
_COMPRESSION = "zstd"


def _path(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder without hidden and marker files; none if it doesn't exist."""
    fs, folder = _path(spark, path)
    found = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in found if name[0] not in "_.")


def has_path(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at path."""
    fs, file = _path(spark, path)
    return fs.exists(file)


def _mark(spark: SparkSession, path: str) -> None:
    fs, file = _path(spark, path)
    fs.create(file).close()


def new_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Has `write` fill a new folder below path, which current_version() names once it is complete."""
    folder = f"{path}/{time.time_ns()}"
    write(folder)
    _mark(spark, f"{folder}/{_READY}")


def current_version(spark: SparkSession, path: str) -> str:
    """The newest complete folder that new_version() made below path."""
    return max(folder for name in names(spark, path) if has_path(spark, f"{(folder := f'{path}/{name}')}/{_READY}"))


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table, partitioned by column `by` if one is given.

    Column `required` is never null in its rows.  Rows in which it is null only
    name a partition, so that one whose last row is gone can be replaced, too;
    readers don't see them.

    With `gathered` the rows given come with those of a partition in few tasks,
    or are read from such files, and are written as they come.
    """

    path: str
    schema: T.StructType
    required: str
    by: str | None = None
    order: tuple[str, ...] = ()
    gathered: bool = False

    @property
    def journal(self) -> str:
        return f"{self.path}__journal"

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table holds data; an error if it is partitioned by another column."""
        found = names(spark, self.path)
        if self.by and found and not any(name.startswith(f"{self.by}=") for name in found):
            raise ValueError(f"{self.path} is not partitioned by {self.by}")
        return bool(found)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows; none if it doesn't exist."""
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path).where(F.col(self.required).isNotNull())

    def size(self, spark: SparkSession, values: Sequence[object]) -> int:
        """Number of rows stored in the partitions, taken from the files' footers."""
        return spark.read.schema(self.schema).parquet(self.path).where(self.within(values)).count()

    def within(self, values: Sequence[object]) -> Column:
        """Whether a row belongs to one of the partitions; null is one."""
        present = [v for v in values if v is not None]
        found = F.col(self.by).isin(present) if present else F.lit(False)
        return found | F.col(self.by).isNull() if len(present) < len(values) else found

    def write(self, rows: DataFrame, keep_others: bool = False) -> None:
        """Writes rows over the whole table, or over their own partitions only."""
        rows = rows.select(*self.schema.names)
        if not self.by:
            rows.write.mode("overwrite").parquet(self.path, compression=_COMPRESSION)
            return
        writer = self._arranged(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        writer.partitionBy(self.by).parquet(self.path, compression=_COMPRESSION)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rows in the order of the table's files."""
        return (rows if self.gathered else rows.hint("rebalance", self.by)).sortWithinPartitions(self.by, *self.order)

    def create(self, rows: DataFrame, before: Callable[[DataFrame], None]) -> None:
        """Writes a table with partitions that has no folder yet.  It appears as a whole, once
        `before` has been called with its rows."""
        spark, entry = rows.sparkSession, f"{self.journal}/{time.time_ns()}"
        self._arranged(rows.select(*self.schema.names)).write.partitionBy(self.by).parquet(entry, compression=_COMPRESSION)
        before(spark.read.schema(self.schema).parquet(entry))
        fs, written = _path(spark, entry)
        if not fs.rename(written, _path(spark, self.path)[1]):
            raise OSError(f"{self.path} could not be put in place")

    def prepare(self, rows: DataFrame) -> str:
        """Writes rows to a new entry of the journal and returns its folder; nothing is replaced yet."""
        entry = f"{self.journal}/{time.time_ns()}"
        if self.by and self.gathered:
            self._arranged(rows).write.partitionBy(self.by).parquet(entry, compression=_COMPRESSION)
        else:
            rows.write.parquet(entry, compression=_COMPRESSION)
        return entry

    def _move_new_partitions(self, spark: SparkSession, entry: str) -> bool:
        """Moves the entry's partitions that the table doesn't have into it; whether others are left.
        Columns that the entry has beyond the schema stay in the files, where readers don't see them."""
        left = False
        for name in names(spark, entry):
            fs, written = _path(spark, f"{entry}/{name}")
            place = _path(spark, f"{self.path}/{name}")[1]
            if fs.exists(place):
                left = True
            elif not fs.rename(written, place):
                raise OSError(f"{place} could not be put in place")
        return left

    def apply(self, spark: SparkSession, entry: str, values: Sequence[object] | None = None) -> None:
        """Replaces the entry's partitions, or those with the given values, and removes the entry.
        The entry must come from prepare() in the same run."""
        _mark(spark, f"{entry}/{_READY}")
        if not (self.by and self.gathered and has_path(spark, self.path)) or self._move_new_partitions(spark, entry):
            rows = spark.read.schema(self.schema).parquet(entry)
            self.write(rows if values is None else rows.where(self.within(values)), keep_others=True)
        self.discard(spark, entry)

    def discard(self, spark: SparkSession, entry: str) -> None:
        """Removes an entry that prepare() made in the same run."""
        fs, folder = _path(spark, entry)
        fs.delete(folder, True)

    def finish(self, spark: SparkSession) -> None:
        """Completes a replacement that an earlier job left unfinished."""
        for name in names(spark, self.journal):
            entry = f"{self.journal}/{name}"
            if has_path(spark, f"{entry}/{_READY}") and not has_path(spark, f"{entry}/{_DONE}"):
                self.write(spark.read.schema(self.schema).parquet(entry), keep_others=True)
                _mark(spark, f"{entry}/{_DONE}")

    def replace(self, rows: DataFrame, values: Sequence[object] = ()) -> None:
        """Replaces the whole table by rows, or with `by` the partitions that rows
        has and those with the given values, even if they have no rows left."""
        spark = rows.sparkSession
        self.finish(spark)
        if self.by and values:
            named = spark.createDataFrame([(v,) for v in values], T.StructType([self.schema[self.by]]))
            rows = rows.unionByName(named, allowMissingColumns=True)
        self.apply(spark, self.prepare(rows.select(*self.schema.names)))

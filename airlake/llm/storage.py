"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airlake.session import run_dir

#: Has Spark delete a query's shuffle files once it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


def stored(df: DataFrame, job: str, lasting: bool = False) -> DataFrame:
    """df, written to a new folder under the session's shared folder and read back.

    Within passing_tables() the folder goes when that ends, or if it is `lasting`
    when the next one around that does."""
    path = run_dir(df.sparkSession, job)
    users = _passing.get()[:-1] if lasting else _passing.get()
    if users:
        users[-1].append(path)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, shuffle files of each query are deleted once it has ended."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, True)
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Frees the disk of what is only needed meanwhile: shuffle files, and at the end
    the tables that stored() has written."""
    made: list[str] = []
    token = _passing.set((*_passing.get(), made))
    try:
        with free_shuffles(spark):
            yield
    finally:
        _passing.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_batches(spark: SparkSession, rows: int = 1000, size: str = "8m") -> None:
    """Hand texts to Python workers a few megabytes at a time, for the rest of the session.

    Spark's own limit of rows suits numbers; ten thousand documents can fill a
    worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)

"""Writing and re-reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Replaces the table at `path` with `df` and returns the stored table."""
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return spark.read.schema(schema or df.schema).parquet(path)


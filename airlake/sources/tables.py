"""Typed readers for the pipeline's tables.

A table is addressed by the folder that holds it and its name; a table
may be stored as `<name>.parquet` (one file or a folder of part files).
Every read passes an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.schemas import (
    CURSOR_SCHEMA,
    LOCATIONS_SCHEMA,
    RAW_SCHEMA,
    RESPONSES_SCHEMA,
    RULES_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOCATIONS_SCHEMA).parquet(path)


def read_cursor(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURSOR_SCHEMA).parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSES_SCHEMA).parquet(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, table_path(folder, "raw_readings"))


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_locations(spark, table_path(folder, "locations"))


def ingest_cursor(spark: SparkSession, folder: str) -> DataFrame:
    return read_cursor(spark, table_path(folder, "ingest_cursor"))


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_responses(spark, table_path(folder, "api_responses"))


def check_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_rules(spark, table_path(folder, "check_rules"))

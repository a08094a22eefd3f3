"""SQL access: the pipeline's tables and staged readings as temporary views,
and the index label as a SQL function."""

from __future__ import annotations

from pyspark.sql import SparkSession

from airlake.operators import staging
from airlake.schemas import AQI_EMPTY, AQI_LABELS
from airlake.sources import tables

TABLE_READERS = {
    "raw_readings": tables.raw_readings,
    "locations": tables.locations,
    "ingest_cursor": tables.ingest_cursor,
    "api_responses": tables.api_responses,
    "check_rules": tables.check_rules,
}


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Registers each table of the folder and the staged readings
    (`stg_pollution_data`, recomputed at each read) as temporary views."""
    names = []
    for name, reader in TABLE_READERS.items():
        reader(spark, folder).createOrReplaceTempView(name)
        names.append(name)
    staging.stage_readings(tables.raw_readings(spark, folder)).createOrReplaceTempView("stg_pollution_data")
    names.append("stg_pollution_data")
    return names


def register_sql_functions(spark: SparkSession) -> None:
    """Registers `aqi_category(aqi)`, the index label, as a temporary SQL function."""
    cases = " ".join(f"WHEN {v} THEN '{label}'" for v, label in AQI_LABELS.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION aqi_category(aqi BIGINT) RETURNS STRING "
        f"RETURN CASE aqi {cases} ELSE '{AQI_EMPTY}' END"
    )

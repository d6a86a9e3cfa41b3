"""Spark catalog registration, so that SQL can query tables such as ``star.dim_customer``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from starloom.files import Folder
from starloom.model import STAR_TABLES
from starloom.operators.joins import union_all
from starloom.scratch import stage_to_path
from starloom.sinks.star import Star

SCHEMA = "star"

# Identifies catalog tables owned by starloom, whose location is safe to update.
DESCRIPTION = "Maintained by starloom"


def register_star(star: Star, schema: str = SCHEMA) -> None:
    """Create the schema and its seven tables if missing, and point them at the current data.

    This only reads ``star``, so it is safe during a load. Call it again to pick up later loads. A
    dimension with pending changes is served from a staged copy; compact it first if the catalog
    outlives the application.
    """
    spark = star.spark
    schema_location = _quote_path(spark, f"{star.path}/catalog")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {schema_location}")
    for spec, table in star.tables().items():
        name = f"`{schema}`.{spec.name}"
        location = table.plain_location() or stage_to_path(table.read())
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name,
                path=Folder(spark, location).uri(),
                source="parquet",
                schema=StructType(
                    [table.schema[column] for column in spec.column_names]
                ),
                description=DESCRIPTION,
                recursiveFileLookup="true",
            )
        elif spark.catalog.getTable(name).description == DESCRIPTION:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_path(spark, location)}")
        else:
            raise ValueError(f"{name} belongs to something else; choose another schema")


def list_columns(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """List every star schema column in the catalog with its metadata and non-null count."""
    profiles = []
    for spec in STAR_TABLES:
        table = spark.table(f"`{schema}`.{spec.name}")
        column_stats = (
            struct(
                lit(field.name).alias("column_name"),
                lit(column_no).alias("column_no"),
                lit(field.metadata.get("is_key", False)).alias("is_key"),
                lit(field.metadata.get("max_length")).cast("int").alias("max_length"),
                count(field.name).alias("filled_rows"),
            )
            for column_no, field in enumerate(table.schema, start=1)
        )
        stats = table.agg(array(*column_stats).alias("columns"))
        profiles.append(
            stats.select(lit(spec.name).alias("table_name"), inline("columns"))
        )
    return union_all(profiles)


def _quote_path(spark: SparkSession, path: str) -> str:
    escaped = Folder(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"

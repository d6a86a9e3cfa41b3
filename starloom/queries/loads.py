"""Star schema loads: batch, streaming, database and failure recovery."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starloom.audits.integrity import summarize_star_schema, verify_foreign_keys
from starloom.model import (
    CUSTOMER,
    DIMENSIONS,
    ID_COLUMNS,
    PRODUCT,
    SELLER,
    SEND_ORDER,
    STORE,
    SUPPLIER,
    Dimension,
)
from starloom.operators.cleanse import OnBadMeasure
from starloom.operators.dimensions import compare_members, union_dimensions
from starloom.operators.keys import issue_ids
from starloom.operators.ordering import split_into_ranges
from starloom.operators.outline import NarrowSales
from starloom.plans import prepare
from starloom.plans.database import DatabaseLoader, copy_star
from starloom.plans.load import FileLoader
from starloom.plans.publish import Publisher
from starloom.plans.upsert import DimensionLoader
from starloom.scratch import new_output_path, stage
from starloom.sinks.catalog import list_columns, register_star
from starloom.sinks.database import Database, open_database
from starloom.sinks.star import Star
from starloom.sources.landing import restore_landing
from starloom.sources.messages import decode_sales
from starloom.sources.tables import InputTables
from starloom.sources.topic import FolderTopic
from starloom.streaming.loads import (
    load_csv_folder,
    stop_inside_batch,
    stream_dimensions,
    stream_facts,
    stream_star,
    stream_to_database,
)
from starloom.streaming.runner import StreamRun

# Use a fixed load timestamp so that results are reproducible.
LOAD_TIME = datetime(2025, 1, 1)

SALE_COLUMNS = ("date_id", *ID_COLUMNS, "quantity", "total_price")
CONTACT_COLUMNS = ("name", "email", "country")
ALL_ATTRIBUTES = tuple(
    dict.fromkeys(name for dim in DIMENSIONS for name in dim.attribute_names)
)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the ``star`` schema, rerun the creation, and list its columns."""
    inputs = InputTables(spark, data_dir)
    star = Star(spark, new_output_path(spark, "star"))
    register_star(star.create())
    star.adopt(inputs.dimensions(), inputs.dates(), inputs.fact())
    register_star(star.create())
    return list_columns(spark)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the raw sales."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    return prepare.build_dim_date(raw_df, new_output_path(spark, "dates"))


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully typed members of all five dimensions for a backfill of the raw sales."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    star_rows = NarrowSales(raw_df, OnBadMeasure.CUT_FILE, limits=False).star_rows(
        issue_ids
    )
    return union_dimensions(
        {dim: star_rows.members(dim) for dim in DIMENSIONS}, *ALL_ATTRIBUTES
    )


def batch_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all seven tables from the raw sales and return the fact table."""
    star = Star(spark, new_output_path(spark, "backfill"))
    FileLoader(star, LOAD_TIME).backfill(InputTables(spark, data_dir).raw_sales())
    return star.fact.read().select("sale_id", *SALE_COLUMNS)


def append_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw sales to a copy of the stored star schema and return the new fact rows."""
    inputs = InputTables(spark, data_dir)
    star = Star(spark, new_output_path(spark, "append"))
    loader = FileLoader(star, LOAD_TIME)
    star.adopt(inputs.dimensions(), inputs.dates(), inputs.fact())
    loader.registry.adopt(inputs.key_registry(), inputs.key_counters())
    (load,) = loader.append(inputs.raw_sales())
    return star.fact.read(load).select("sale_id", *SALE_COLUMNS)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the customer dimension and return rows with outcomes."""
    return _upsert_dimension(InputTables(spark, data_dir), CUSTOMER)


def upsert_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the seller dimension and return rows with outcomes."""
    return _upsert_dimension(InputTables(spark, data_dir), SELLER)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the product dimension and return rows with outcomes."""
    return _upsert_dimension(InputTables(spark, data_dir), PRODUCT)


def upsert_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the store dimension and return rows with outcomes."""
    return _upsert_dimension(InputTables(spark, data_dir), STORE)


def upsert_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the supplier dimension and return rows with outcomes."""
    return _upsert_dimension(InputTables(spark, data_dir), SUPPLIER)


def database_upsert_dimensions(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the stored dimensions to a database, upsert the topic, and report the row counts.

    ``database`` defaults to the one in the session config, falling back to an embedded database.
    """
    inputs = InputTables(spark, data_dir)
    with open_database(spark, database) as target_db:
        loader = DatabaseLoader(
            target_db, new_output_path(spark, "database"), LOAD_TIME
        )
        loader.adopt(inputs.dimensions())
        return loader.load_and_report(inputs.messages(), "topic")


def stream_database_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Stream the topic into a database, restarting halfway, then replay the first batch.

    The database is chosen as in ``database_upsert_dimensions``. Returns its dimension members.
    """
    work_dir = new_output_path(spark, "stream-database")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    batches = split_into_ranges(
        InputTables(spark, data_dir).messages(), "msg_offset", 2
    )
    with open_database(spark, database) as target_db:
        for batch_name, batch_df in zip(("first", "second"), batches):
            topic.publish(batch_df, batch_name)
            loader = DatabaseLoader(target_db, f"{work_dir}/state", LOAD_TIME)
            stream_to_database(topic, loader, StreamRun(f"{work_dir}/progress"))
        loader.load(stage(decode_sales(batches[0])), "delayed")
        return union_dimensions(loader.snapshot(), *ALL_ATTRIBUTES)


def copy_star_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the stored star schema to a database with key constraints and report the row counts.

    The database is chosen as in ``database_upsert_dimensions``.
    """
    with open_database(spark, database) as target_db:
        return copy_star(
            InputTables(spark, data_dir).star(),
            target_db,
            new_output_path(spark, "copy"),
        )


def load_csv_to_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files through the topic into the dimensions and return the resulting members."""
    work_dir = new_output_path(spark, "end-to-end")
    landing = restore_landing(
        InputTables(spark, data_dir).csv_files(), f"{work_dir}/landing"
    )
    publisher = Publisher(
        spark, FolderTopic(spark, f"{work_dir}/topic"), f"{work_dir}/publisher"
    )
    star = Star(spark, f"{work_dir}/star")
    load_csv_folder(landing, publisher, star, _create_stream_run(star))
    return union_dimensions(star.read_dimensions(), *CONTACT_COLUMNS, "age", "price")


def stream_load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into five empty dimensions and return their members with all attributes."""
    star = Star(spark, new_output_path(spark, "dimensions"))
    loader = DimensionLoader(star, load_time=LOAD_TIME)
    stream_dimensions(
        InputTables(spark, data_dir).topic(), loader, _create_stream_run(star)
    )
    return union_dimensions(star.read_dimensions(), *ALL_ATTRIBUTES)


def partitioned_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a partitioned topic into empty dimensions, keeping the last update sent per key."""
    star = Star(spark, new_output_path(spark, "partitioned"))
    topic = InputTables(spark, data_dir).partitioned_topic(least_batches=3)
    stream_dimensions(
        topic, DimensionLoader(star, load_time=LOAD_TIME), _create_stream_run(star)
    )
    return union_dimensions(star.read_dimensions(), *SEND_ORDER, *ALL_ATTRIBUTES)


def replay_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the stored dimensions, then replay it with a load time a day later."""
    inputs = InputTables(spark, data_dir)
    star = (
        Star(spark, new_output_path(spark, "replay"))
        .create()
        .adopt(inputs.dimensions())
    )
    for day in (0, 1):
        loader = DimensionLoader(star, load_time=LOAD_TIME + timedelta(days=day))
        stream_dimensions(
            inputs.topic(), loader, _create_stream_run(star, f"day-{day}")
        )
    return union_dimensions(star.read_dimensions(), *CONTACT_COLUMNS, "created_at")


def resume_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the second of three batches, after two of five dimension writes.

    The restart completes that batch and continues; ``offers`` shows each message is counted once.
    """
    work_dir = new_output_path(spark, "resume")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    star = Star(spark, f"{work_dir}/star")
    loader = DimensionLoader(star, load_time=LOAD_TIME, count_offers=True)
    run = _create_stream_run(star)
    first_df, second_df, third_df = split_into_ranges(
        InputTables(spark, data_dir).messages(), "msg_offset", 3
    )

    topic.publish(first_df, "first")
    stream_dimensions(topic, loader, run)
    topic.publish(second_df, "second")
    stop_inside_batch(topic, loader, run, after_writes=2)
    topic.publish(third_df, "third")
    stream_dimensions(topic, loader, run)
    return union_dimensions(
        star.read_dimensions(), "offers", "last_offset", *CONTACT_COLUMNS
    )


def stream_append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's sales into a copy of the fact table and return the appended rows."""
    inputs = InputTables(spark, data_dir)
    star = Star(spark, new_output_path(spark, "facts")).create()
    star.adopt(dates=inputs.dates(), fact=inputs.fact())
    stream_facts(inputs.topic(), star, _create_stream_run(star), LOAD_TIME)
    appended_df = star.fact.read().where(isnotnull("msg_offset"))
    return appended_df.select("sale_id", "msg_offset", *SALE_COLUMNS)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty star schema, verify foreign keys, and summarize its tables."""
    star = Star(spark, new_output_path(spark, "star"))
    topic = InputTables(spark, data_dir).topic()
    stream_star(topic, star, _create_stream_run(star), LOAD_TIME)
    verify_foreign_keys(star.fact.read(), star.read_dimensions(), star.dates.read())
    return summarize_star_schema(star)


def _upsert_dimension(inputs: InputTables, dimension: Dimension) -> DataFrame:
    existing_df = inputs.dimension(dimension)
    star = Star(inputs.spark, new_output_path(inputs.spark, "upsert"))
    star.create().adopt({dimension: existing_df})
    DimensionLoader(star, [dimension], LOAD_TIME).load_messages(
        inputs.messages(), "topic"
    )
    merged_df = compare_members(
        star.dimensions[dimension].read(), existing_df, dimension
    )
    return merged_df.select(*dimension.table.column_names, "outcome")


def _create_stream_run(star: Star, name: str = "load") -> StreamRun:
    return StreamRun(f"{star.path}/progress/{name}")

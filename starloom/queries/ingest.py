"""Ingest CSV files: clean the sales, assign surrogate keys and publish messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, lit

from starloom.functions.dates import parse_feed_date
from starloom.functions.text import natural_key
from starloom.model import (
    ARRIVAL_ORDER,
    CUSTOMER,
    DATE_FIELDS,
    DIMENSIONS,
    ID_COLUMNS,
    MEASURES,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
)
from starloom.operators import cleanse
from starloom.operators.facts import attach_date_ids, build_new_date_rows
from starloom.operators.keys import issue_ids, select_with_ids
from starloom.operators.ordering import number_by_arrival_order, number_rows
from starloom.operators.planning import repartition_if_small
from starloom.plans import prepare
from starloom.plans.publish import Publisher
from starloom.scratch import new_output_path, stage
from starloom.sinks.registry import KeyRegistry
from starloom.sinks.tables import Table, write_table
from starloom.sources.landing import write_landing_files, restore_landing
from starloom.sources.tables import InputTables
from starloom.sources.topic import FolderTopic, PartitionedFolderTopic
from starloom.streaming.publishing import watch_landing, watch_raw_table
from starloom.streaming.runner import StreamRun


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files into one raw table, mapping columns by each file's own header."""
    work_dir = new_output_path(spark, "scan")
    landing = restore_landing(
        InputTables(spark, data_dir).csv_files(), f"{work_dir}/landing"
    )
    return write_table(landing.scan(spark), f"{work_dir}/raw")


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number raw sales in arrival order, which drives id assignment and last-write-wins updates."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    return number_by_arrival_order(raw_df).select(*ARRIVAL_ORDER, "file_no", "seq")


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five natural keys of each raw sale, normalized as in the key registry."""
    key_columns = (
        natural_key(*dim.key_fields).alias(f"{dim.name}_key") for dim in DIMENSIONS
    )
    return InputTables(spark, data_dir).raw_sales().select(*ARRIVAL_ORDER, *key_columns)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three dates of each raw sale as ISO strings and sortable integers."""
    sales = cleanse.with_date_keys(
        cleanse.normalize_dates(InputTables(spark, data_dir).raw_sales())
    )
    columns = (
        f"{name}_{suffix}" for name in DATE_FIELDS for suffix in ("sql", "number")
    )
    return sales.select(*ARRIVAL_ORDER, *columns)


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven measures of each raw sale to numbers and count the invalid values."""
    sales = cleanse.coerce_numbers(InputTables(spark, data_dir).raw_sales())
    return sales.select(*ARRIVAL_ORDER, *MEASURES, "bad_measures")


def isolate_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each file's rows from its first invalid measure on; return them with the cause."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    rejected_df = prepare.quarantine_bad_rows(raw_df, new_output_path(spark, "isolate"))
    return rejected_df.select(
        *ARRIVAL_ORDER, "reason", "cause_row_no", "cause_column", "cause_value"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return found, sent and lost row counts per file and in total."""
    raw_df = InputTables(spark, data_dir).raw_sales().select(*ARRIVAL_ORDER, *MEASURES)
    return cleanse.with_load_total(cleanse.SalesValidation(raw_df).file_counts())


def dedupe_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, keeping the first occurrence and an occurrence count."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    deduplicated_df = prepare.deduplicate_records(
        raw_df, new_output_path(spark, "dedupe")
    )
    return deduplicated_df.select(*ARRIVAL_ORDER, "copies", "files")


def email_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customer, seller and supplier surrogate keys by email, in first-seen order."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    dimensions = (CUSTOMER, SELLER, SUPPLIER)
    return select_with_ids(
        raw_df, ARRIVAL_ORDER, issue_ids(raw_df, dimensions), dimensions
    )


def composite_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build composite product and store keys, and assign surrogate keys in first-seen order."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    dimensions = (PRODUCT, STORE)
    key_columns = {
        f"{dim.name}_key": natural_key(*dim.key_fields) for dim in dimensions
    }
    sales = select_with_ids(
        raw_df.withColumns(key_columns),
        [*ARRIVAL_ORDER, *key_columns],
        issue_ids(raw_df, dimensions),
        dimensions,
    )
    return sales.select(
        *ARRIVAL_ORDER, "product_key", "product_id", "store_key", "store_id"
    )


def date_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sale dates and assign ids in first-seen order; both are null without a valid date."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    sales = raw_df.select(
        *ARRIVAL_ORDER, parse_feed_date("sale_date").alias("sale_date")
    )
    keyed_df = attach_date_ids(sales, build_new_date_rows(sales, ARRIVAL_ORDER))
    return keyed_df.select(*ARRIVAL_ORDER, "sale_date", "date_id")


def extend_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to new natural keys, continuing from the stored registry, and return all keys."""
    inputs = InputTables(spark, data_dir)
    registry = KeyRegistry(spark, new_output_path(spark, "registry")).create()
    existing_keys = registry.adopt(inputs.key_registry(), inputs.key_counters()).keys()
    registry.extend(inputs.raw_sales(), "sales")
    new_keys = registry.keys("sales").withColumn("is_new", lit(True))
    all_keys = existing_keys.withColumn("is_new", lit(False)).unionByName(new_keys)
    # The counters are small enough to broadcast: one row for each of the five dimensions.
    return all_keys.join(broadcast(registry.counters()), "dim_name")


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed sales table with surrogate keys, dropping only rows with invalid measures."""
    raw_df = InputTables(spark, data_dir).raw_sales()
    sales = prepare.enrich_sales(raw_df, new_output_path(spark, "enrich"))
    iso_date_columns = (f"{name}_sql" for name in DATE_FIELDS)
    return sales.select(
        *ARRIVAL_ORDER, *ID_COLUMNS, *iso_date_columns, *MEASURES, "supplier_email"
    )


def publish_csv_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales files as keyed JSON messages and read them back from the topic."""
    work_dir = new_output_path(spark, "publish")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    landing = restore_landing(
        InputTables(spark, data_dir).csv_files(), f"{work_dir}/landing"
    )
    Publisher(spark, topic, f"{work_dir}/state").publish_folder(landing)
    fields = (*ID_COLUMNS, "sale_date_sql", "sale_quantity", "sale_total_price")
    return _read_published_sales(topic).select(
        *ARRIVAL_ORDER, "msg_key", "msg_value", *fields
    )


def resume_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first half of the raw files, stop, and restart from stored state for the rest."""
    work_dir = new_output_path(spark, "resume-publish")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    source_table = Table(spark, f"{work_dir}/inbox")

    def run_publisher() -> None:
        publisher = Publisher(spark, topic, f"{work_dir}/state")
        watch_raw_table(
            source_table.location(), publisher, StreamRun(f"{work_dir}/progress")
        )

    raw_df = InputTables(spark, data_dir).raw_sales()
    is_first_half = col("file_name") <= _get_median_file_name(raw_df)
    source_table.append(repartition_if_small(raw_df).where(is_first_half), "first")
    run_publisher()
    source_table.append(repartition_if_small(raw_df).where(~is_first_half), "second")
    run_publisher()
    # No new data has arrived, so this run publishes nothing.
    run_publisher()
    return _read_published_sales(topic).select(
        *ARRIVAL_ORDER, "send_no", "msg_key", *ID_COLUMNS
    )


def watch_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch of files in a watched folder, restarting from stored state each time."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_output_path(spark, "watch")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    incoming_files = inputs.csv_arrivals()
    landing = restore_landing(inputs.csv_files(), f"{work_dir}/landing")

    def run_publisher() -> None:
        publisher = Publisher(spark, topic, f"{work_dir}/state")
        watch_landing(landing, publisher, StreamRun(f"{work_dir}/progress"))

    run_publisher()
    for (drop_no,) in sorted(incoming_files.select("drop_no").distinct().collect()):
        write_landing_files(incoming_files.where(col("drop_no") == drop_no), landing)
        run_publisher()
    # No new data has arrived, so this run publishes nothing.
    run_publisher()
    return _read_published_sales(topic).select(
        *ARRIVAL_ORDER, "send_no", "msg_key", "msg_value", *ID_COLUMNS
    )


def publish_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw sales to eight partitions, preserving message order per key."""
    work_dir = new_output_path(spark, "key-order")
    topic = PartitionedFolderTopic(spark, f"{work_dir}/topic", partitions=8)
    Publisher(spark, topic, f"{work_dir}/state").publish(
        InputTables(spark, data_dir).raw_sales()
    )
    metadata_columns = "msg_key", "partition_no", "partition_offset"
    return _read_published_sales(topic).select(
        *ARRIVAL_ORDER, *metadata_columns, *ID_COLUMNS
    )


def _get_median_file_name(raw_df: DataFrame) -> str:
    files = stage(raw_df.select("file_name").distinct())
    numbered_df = number_rows(files, "place", ["file_name"])
    first_half = numbered_df.where(col("place") <= files.count() / 2)
    return first_half.agg(F.max("file_name")).first()[0] or ""


def _read_published_sales(topic: FolderTopic) -> DataFrame:
    """Read the published messages, adding the ids and measures parsed from their JSON payloads."""
    id_ddl = ", ".join(f"{name} bigint" for name in ID_COLUMNS)
    measure_ddl = "sale_date_sql string, sale_quantity int, sale_total_price double"
    sale = from_json("msg_value", f"{id_ddl}, {measure_ddl}")
    return topic.read().withColumn("sale", sale).select("*", "sale.*")

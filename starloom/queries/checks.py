"""Data quality checks for the source files, the topic and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.audits import identity, integrity, messages, raw
from starloom.model import CUSTOMER, ID_COLUMNS, KEY_FIELDS
from starloom.sources.messages import decode_sales
from starloom.sources.tables import InputTables


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five stored dimensions."""
    return integrity.dimension_counts(InputTables(spark, data_dir).dimensions())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that reference a missing dimension or date row."""
    inputs = InputTables(spark, data_dir)
    return integrity.find_orphaned_sales(
        inputs.fact(), inputs.dimensions(), inputs.dates()
    )


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a primary key, sale date uniqueness or a length limit."""
    return integrity.find_constraint_violations(InputTables(spark, data_dir).star())


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each landing file's name and header differ from the expected format."""
    return raw.detect_header_drift(InputTables(spark, data_dir).csv_files())


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and maximum length of each raw column."""
    return raw.profile_columns(InputTables(spark, data_dir).raw_sales())


def check_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales whose total does not match price times quantity."""
    return raw.find_total_mismatches(InputTables(spark, data_dir).raw_sales())


def check_table_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in topic messages that would violate database column limits."""
    return messages.find_limit_violations(InputTables(spark, data_dir).messages())


def lossy_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product values that change or become null when the load casts to decimal or date."""
    return messages.find_lossy_casts(InputTables(spark, data_dir).messages())


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in messages to detect schema drift."""
    return messages.profile_json_fields(InputTables(spark, data_dir).messages())


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each late message's lag behind the latest send time seen so far on the topic."""
    return messages.find_late_messages(InputTables(spark, data_dir).messages())


def find_lost_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the send sequence numbers across all topic partitions."""
    return messages.lost_sends(InputTables(spark, data_dir).partitioned_topic().read())


def erased_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension string attributes overwritten by blanks, with their last non-blank value."""
    return messages.find_erased_attributes(InputTables(spark, data_dir).messages())


def preview_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dimension load and list the attributes it would overwrite for each member."""
    inputs = InputTables(spark, data_dir)
    return messages.preview_changes(inputs.messages(), inputs.dimensions())


def key_separator_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product or store keys that collide only because a field contains the separator."""
    return identity.find_separator_collisions(InputTables(spark, data_dir).raw_sales())


def reused_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that a restarted producer assigned to different members."""
    messages_df = InputTables(spark, data_dir).messages()
    return identity.find_reused_ids(
        decode_sales(messages_df, [*ID_COLUMNS, *KEY_FIELDS])
    )


def reconcile_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the key registry and the stored dimensions."""
    inputs = InputTables(spark, data_dir)
    return identity.reconcile_registry(inputs.key_registry(), inputs.dimensions())


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored customers whose emails have an edit distance of one."""
    return identity.near_duplicate_customers(
        InputTables(spark, data_dir).dimension(CUSTOMER)
    )


def supplier_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster supplier emails into companies: connected components over shared phone numbers."""
    return identity.cluster_suppliers(InputTables(spark, data_dir).raw_sales())

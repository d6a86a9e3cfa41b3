"""Build dimension rows from sales: projection, column limit checks and last-write-wins merge.

A sale with a dimension's id produces a candidate row (an *offer*) for that dimension. The latest
candidate for an id overwrites all of its attributes, including with nulls; ``created_at`` keeps
its original value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    inline,
    length,
    lit,
    max_by,
    min_by,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StructField

from starloom.functions.dates import utc_timestamp_literal, parse_iso_date
from starloom.functions.numbers import round_half_up
from starloom.model import DIMENSIONS, SEND_ORDER, ColumnSpec, Dimension
from starloom.operators.joins import union_all

TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"

# Message ordering columns. The first two are null unless the topic has multiple partitions.
LAST_MESSAGE = (*SEND_ORDER, "last_offset")

# Load metadata stored alongside a dimension's declared columns.
LOAD_COLUMNS = (
    # Position of the member's latest message, if any; retained when a file overwrites the row.
    *(StructField(name, LongType()) for name in LAST_MESSAGE),
    # Number of candidate rows accepted for the member, if the load tracks it.
    StructField("offers", LongType()),
    # True while the row is only a placeholder for an id referenced by sales.
    StructField("is_placeholder", BooleanType()),
)


@cache
def attribute_value(dimension: Dimension, attribute: ColumnSpec) -> Column:
    """Derive an attribute from a decoded sale without enforcing column limits."""
    field = dimension.field_of(attribute)
    if attribute.type == DateType():
        return parse_iso_date(field)
    if isinstance(attribute.type, DecimalType):
        return round_half_up(col(field), attribute.incoming_type)
    return col(field)


@cache
def offered_row(dimension: Dimension) -> Column:
    """Build a struct of all the dimension's attributes from a decoded sale."""
    return struct(
        *(attribute_value(dimension, a).alias(a.name) for a in dimension.attributes)
    )


def filter_with_dimension_id(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return sales with a non-null id for the dimension; 0 is a valid id."""
    return sales.where(col(dimension.id_column).isNotNull())


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Map-side aggregation avoids skew from hot keys."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def _build_violation(
    column_name: str, violation_type: str, text_length: Column
) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        lit(violation_type).alias("problem"),
        text_length.cast("int").alias("text_length"),
    )


@cache
def _build_limit_checks(
    dimension: Dimension, check_id: bool
) -> list[tuple[Column, Column]]:
    """Build a (failure condition, violation struct) pair for each column limit."""
    checks = []
    if check_id:
        out_of_range = col(dimension.id_column).try_cast("int").isNull()
        checks.append(
            (
                out_of_range,
                _build_violation(dimension.id_column, OUT_OF_RANGE, lit(None)),
            )
        )
    for attribute in dimension.attributes:
        value = attribute_value(dimension, attribute)
        if attribute.max_length:
            too_long = length(value) > attribute.max_length
            checks.append(
                (too_long, _build_violation(attribute.name, TOO_LONG, length(value)))
            )
        elif attribute.feed_type:
            out_of_range = value.isNotNull() & value.try_cast(attribute.type).isNull()
            checks.append(
                (
                    out_of_range,
                    _build_violation(attribute.name, OUT_OF_RANGE, lit(None)),
                )
            )
    return checks


@cache
def exceeds_limit(dimension: Dimension, check_id: bool = False) -> Column:
    """Check whether a decoded sale violates any of the dimension's column limits."""
    has_violation = reduce(
        or_, (condition for condition, _ in _build_limit_checks(dimension, check_id))
    )
    return coalesce(has_violation, lit(False))


@cache
def breaks_limit(dimension: Dimension, check_id: bool = False) -> Column:
    """Check whether a decoded sale has an id for the dimension and violates a column limit."""
    return col(dimension.id_column).isNotNull() & exceeds_limit(dimension, check_id)


@cache
def _build_rejection(dimension: Dimension, check_id: bool) -> Column:
    violations = (when(*check) for check in _build_limit_checks(dimension, check_id))
    rejection = struct(
        lit(dimension.name).alias("dim_name"),
        col(dimension.id_column).alias("member_id"),
        array(*violations).alias("violations"),
        to_json(offered_row(dimension)).alias("offer"),
    )
    return when(breaks_limit(dimension, check_id), rejection)


def refused_offers(
    sales: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    check_id: bool = False,
    place: Sequence[str] = ("msg_offset",),
) -> DataFrame:
    """Return the candidate rows that violate a column limit.

    Each has the source position columns in ``place``, its ``violations`` and the ``offer`` as JSON.
    ``check_id`` also rejects ids that overflow 32 bits, for targets with 32-bit keys.
    """
    rejections = array(
        *(_build_rejection(dimension, check_id) for dimension in dimensions)
    )
    return (
        sales.select(*place, inline(rejections))
        .where(col("dim_name").isNotNull())
        .withColumn("violations", array_compact("violations"))
    )


def get_latest_valid_records(
    sales: DataFrame,
    dimension: Dimension,
    include_placeholders: bool = False,
    use_send_order: bool = False,
) -> DataFrame:
    """Return the valid candidate row with the highest offset per id, with the ``LOAD_COLUMNS``.

    With ``include_placeholders``, an id with no valid candidates gets a row of nulls. With
    ``use_send_order``, the producer's run and send number take precedence over the offset.
    """
    send_columns = (
        col(name) if use_send_order else lit(None).cast("long").alias(name)
        for name in SEND_ORDER
    )
    sort_key = struct(*send_columns, col("msg_offset").alias("last_offset"))
    valid_sort_key = when(~breaks_limit(dimension), sort_key)
    candidates = filter_with_dimension_id(sales, dimension).select(
        dimension.id_column,
        offered_row(dimension).alias("row"),
        valid_sort_key.alias("turn"),
    )
    latest_records = candidates.groupBy(dimension.id_column).agg(
        max_by("row", "turn").alias("row"),
        F.max("turn").alias("turn"),
        count("turn").alias("offers"),
        (count("turn") == 0).alias("is_placeholder"),
    )
    if not include_placeholders:
        latest_records = latest_records.where(~col("is_placeholder"))
    return latest_records.select(
        dimension.id_column, "row.*", "turn.*", "offers", "is_placeholder"
    )


def with_created_at(rows: DataFrame, load_time: datetime) -> DataFrame:
    """Set ``created_at`` to the load time, for use if the row is inserted as new."""
    return rows.withColumn("created_at", utc_timestamp_literal(load_time))


def merge_members(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge existing and incoming rows, ordered by ``revision``, into one row per id.

    A message is applied only if it is newer than all of the member's previous messages, so replayed
    or late batches cannot revert updates. Rows from other sources overwrite earlier revisions,
    except for placeholders, which never overwrite. Merging all revisions at once is equivalent to
    merging them incrementally.
    """
    row = struct("revision", *dimension.attribute_names)
    sort_key = struct(*LAST_MESSAGE)
    is_placeholder = coalesce("is_placeholder", lit(False))
    is_message = col("last_offset").isNotNull()
    latest_message = max_by(row, when(is_message, struct(sort_key, -col("revision"))))
    latest_non_message = max_by(
        row, when(~is_message & ~is_placeholder, col("revision"))
    )
    merged = versions.groupBy(dimension.id_column).agg(
        greatest(latest_message, latest_non_message).alias("row"),
        F.max(sort_key).alias("turn"),
        min_by("created_at", "revision").alias("created_at"),
        F.sum("offers").alias("offers"),
        bool_and(is_placeholder).alias("is_placeholder"),
    )
    return merged.select("*", "row.*", "turn.*").drop("row", "turn", "revision")


def compare_members(
    incoming: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compare ``incoming`` to ``existing``, adding sorted ``changed_columns`` and an ``outcome``.

    The outcome is ``inserted``, ``updated`` or ``unchanged``. Comparisons are null-safe.
    """
    attribute_names = sorted(dimension.attribute_names)
    old_values = existing.select(
        dimension.id_column, struct(*attribute_names).alias("_old")
    )
    changed_columns = (
        when(~equal_null(name, f"_old.{name}"), name) for name in attribute_names
    )
    outcome = (
        when(col("_old").isNull(), "inserted")
        .when(size("changed_columns") > 0, "updated")
        .otherwise("unchanged")
    )
    return (
        incoming.join(old_values, dimension.id_column, "left")
        .withColumn("changed_columns", array_compact(array(*changed_columns)))
        .withColumn("outcome", outcome)
        .drop("_old")
    )


def union_dimensions(
    dimensions: Mapping[Dimension, DataFrame], *columns: str
) -> DataFrame:
    """Union all five dimensions into one table, filling missing columns with nulls."""
    members = union_all(
        rows.withColumns({"dim_name": lit(dim.name), "member_id": col(dim.id_column)})
        for dim, rows in dimensions.items()
    )
    return members.select("dim_name", "member_id", *columns)

"""Topic audits that detect data loss from lenient decoding and last-write-wins loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    nullif,
    posexplode,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DecimalType

from starloom.functions.dates import micros_between
from starloom.functions.text import is_blank
from starloom.model import (
    BLANK_ID,
    DIMENSIONS,
    ID_COLUMNS,
    MEMBER_KEY,
    MESSAGE_FIELDS,
    PRODUCT,
    ColumnSpec,
    Dimension,
)
from starloom.operators.dimensions import (
    attribute_value,
    filter_with_dimension_id,
    compare_members,
    refused_offers,
    get_latest_valid_records,
)
from starloom.operators.joins import lookup, union_all
from starloom.operators.ordering import running_max, range_partition_rows
from starloom.operators.planning import select_with_pushdown_barrier
from starloom.scratch import stage
from starloom.sources.messages import (
    NUMBER_FIELDS,
    decode_sales,
    typed_field,
    with_string_fields,
    with_json_object,
)

# Matches a JSON string; group 1 excludes the opening quote. The closing quote may be truncated.
JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# Sequence numbers (send_no) are checked in blocks of 2**12.
SEND_BLOCK_BITS = 12


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that fully or partly fail to decode, with ``reason`` and ``lost_fields``."""
    parsed = with_string_fields(messages, NUMBER_FIELDS).select("*", "body.*")
    invalid_fields = (
        when((col(name) != "") & typed_field(name).isNull(), name)
        for name in sorted(NUMBER_FIELDS)
    )
    checked = select_with_pushdown_barrier(
        parsed,
        *messages.columns,
        isnull("body").alias("is_unreadable"),
        coalesce(*map(typed_field, ID_COLUMNS)).alias("any_id"),
        array_compact(array(*invalid_fields)).alias("lost_fields"),
    )
    reason = (
        when(is_blank("msg_value"), "empty")
        .when(col("is_unreadable"), "unreadable")
        .when(isnull("any_id"), "no_ids")
        .when(size("lost_fields") > 0, "unfit_fields")
    )
    classified = checked.select(
        *messages.columns, reason.alias("reason"), "lost_fields"
    )
    return classified.where(isnotnull("reason"))


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the count and offset range per top-level field and JSON type in parseable messages.

    Values are parsed as strings, which makes ``"1"`` and ``1`` indistinguishable. Each JSON string
    is therefore prefixed with ``s`` before parsing, so a value's first character gives its type.
    """
    prefixed = messages.select(
        "msg_offset", regexp_replace("msg_value", JSON_STRING, '"s$1').alias("marked")
    )
    parsed = with_json_object(prefixed, "fields", col("marked"), "map<string, string>")
    keys = map_keys("fields")
    entries = map_entries("fields")
    # The parsed map retains duplicate keys; keep only the last occurrence of each.
    deduped = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    first_char = substring("value", 1, 1)
    json_type = (
        when(isnull("value"), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    field_name = substr("key", lit(2))
    return (
        parsed.select(
            "msg_offset", inline(when(has_duplicates, deduped).otherwise(entries))
        )
        .groupBy("key", json_type.alias("json_type"))
        .agg(
            field_name.isin(list(MESSAGE_FIELDS)).alias("is_declared"),
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .select(field_name.alias("field_name"), "*")
        .drop("key")
    )


def find_late_messages(messages: DataFrame) -> DataFrame:
    """Return messages sent before ``clock``, the maximum ``sent_at`` at any lower offset."""
    event_times = range_partition_rows(
        messages.select("msg_offset", "sent_at"), ["msg_offset"]
    )
    return (
        event_times.with_preceding(clock=running_max("sent_at"))
        .rows()
        .where(col("sent_at") < col("clock"))
        .withColumn("lag_micros", micros_between(col("sent_at"), col("clock")))
    )


def lost_sends(messages: DataFrame) -> DataFrame:
    """Find gaps in each run's ``send_no`` sequence, up to the highest number received.

    Sequence numbers are first collapsed into contiguous ranges within each block. Only the ranges
    are sorted, so a run with few gaps costs little more than one shuffle of its sequence numbers.
    """
    send_no, sends = col("send_no"), col("sends")

    def get_bounds(step: int) -> Column:
        return F.filter(
            sends, lambda n, i: ~(get(sends, i + step) - n).eqNullSafe(step)
        )

    ranges = (
        messages.where(send_no >= 1)
        .groupBy("run_no", shiftright(send_no, SEND_BLOCK_BITS))
        .agg(sort_array(collect_set(send_no)).alias("sends"))
        .select(
            "run_no",
            inline(arrays_zip(get_bounds(-1), get_bounds(1))).alias("first", "last"),
        )
    )
    ordered = range_partition_rows(stage(ranges), ["first"], ["run_no"]).with_preceding(
        seen=running_max("last")
    )
    gap_start = zeroifnull("seen") + 1
    gap_end = col("first") - 1
    gaps = ordered.rows().where(gap_start <= gap_end)
    return gaps.select(
        "run_no",
        gap_start.alias("first_lost"),
        gap_end.alias("last_lost"),
        (gap_end - gap_start + 1).alias("lost_sends"),
    )


def find_limit_violations(messages: DataFrame) -> DataFrame:
    """Return incoming values that exceed the declared column limits or the 32-bit id range."""
    rejected = refused_offers(decode_sales(messages), check_id=True)
    return rejected.select("msg_offset", "dim_name", inline("violations"))


def find_lossy_casts(messages: DataFrame, dimension: Dimension = PRODUCT) -> DataFrame:
    """Return incoming values altered by casting, which the limit checks do not report.

    The ``problem`` is ``rounded`` or ``overflow`` for decimals and ``invalid_date`` for unparseable
    dates. ``stored_value`` is the value written to the dimension, as a string.
    """

    def check(attribute: ColumnSpec) -> Column:
        source = col(dimension.field_of(attribute))
        stored = attribute_value(dimension, attribute)
        cast_failed = source.isNotNull() & stored.isNull()
        if attribute.type == DateType():
            problem = when(cast_failed, "invalid_date")
        else:
            problem = when(cast_failed, "overflow").when(
                stored.cast("double") != source, "rounded"
            )
        return struct(
            lit(attribute.name).alias("column_name"),
            problem.alias("problem"),
            stored.cast("string").alias("stored_value"),
        )

    attrs = [
        a for a in dimension.attributes if isinstance(a.type, (DateType, DecimalType))
    ]
    updates = filter_with_dimension_id(
        decode_sales(messages, dimension.message_fields), dimension
    )
    checked = updates.select(
        "msg_offset", dimension.id_column, inline(array(*map(check, attrs)))
    )
    return checked.where(isnotnull("problem"))


def preview_changes(
    messages: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the stored members that loading the messages would update, and the changed columns."""
    fields = [field for dimension in dimensions for field in dimension.message_fields]
    sales = stage(decode_sales(messages, fields))
    return union_all(
        compare_members(get_latest_valid_records(sales, dimension), members, dimension)
        .where(col("outcome") == "updated")
        .select(
            lit(dimension.name).alias("dim_name"),
            col(dimension.id_column).alias("member_id"),
            col("last_offset").alias("msg_offset"),
            "changed_columns",
        )
        for dimension, members in dimensions.items()
    )


def find_erased_attributes(messages: DataFrame) -> DataFrame:
    """Find previously populated string attributes that are blank in a member's latest message.

    Returns the last known value and the offset that erased it. The first pass aggregates only
    offsets: the latest per member and the latest non-blank per attribute. Values are then fetched
    only for members where these differ.
    """
    attrs = {
        dim: [column for column in dim.attributes if column.max_length]
        for dim in DIMENSIONS
    }
    fields = {
        dim: [dim.field_of(column) for column in columns]
        for dim, columns in attrs.items()
    }
    sales = stage(decode_sales(messages, [*ID_COLUMNS, *sum(fields.values(), [])]))
    member_structs = (
        struct(
            lit(dimension.name).alias("dim_name"),
            col(dimension.id_column).alias("member_id"),
            array(*fields[dimension]).alias("texts"),
        )
        for dimension in DIMENSIONS
    )
    updates = sales.select("msg_offset", inline(array(*member_structs)))
    updates = updates.where(col("member_id") != BLANK_ID)

    offset = col("msg_offset")
    known_offset = col("known_offset")
    positions = range(max(map(len, attrs.values())))
    known_offsets = (
        F.max(when(~is_blank(get("texts", pos)), offset)) for pos in positions
    )
    erased = stage(
        updates.groupBy(MEMBER_KEY)
        .agg(
            array(*(nullif(known, F.max(offset)) for known in known_offsets)).alias(
                "known"
            )
        )
        .where(array_min("known").isNotNull())
    )
    column_names = coalesce(
        *(
            when(
                col("dim_name") == dimension.name,
                lit([column.name for column in columns]),
            )
            for dimension, columns in attrs.items()
        )
    )
    return (
        lookup(updates, erased, MEMBER_KEY, "inner")
        .select(
            *MEMBER_KEY,
            offset,
            "texts",
            posexplode("known").alias("place", "known_offset"),
        )
        .where(offset >= known_offset)
        .groupBy(*MEMBER_KEY, get(column_names, "place").alias("column_name"))
        .agg(
            F.max(when(offset == known_offset, get("texts", "place"))).alias(
                "last_known"
            ),
            F.min(offset).alias("known_offset"),
            F.min(when(offset > known_offset, offset)).alias("erased_offset"),
        )
    )

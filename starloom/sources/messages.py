"""Serialize and deserialize sales as JSON messages.

Decoding is strict about structure and lenient about values: a message is *valid* only if it is
exactly one JSON object, but a value that does not match its field's type nulls only that field.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_filter,
    regexp_replace,
    rtrim,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from starloom.functions.dates import utc_timestamp_literal
from starloom.functions.numbers import parse_number
from starloom.functions.text import or_empty
from starloom.model import HEADERS, MESSAGE_FIELDS, SEND_ORDER, UNDECLARED

NUMBER_FIELDS = {
    name: dtype for name, dtype in MESSAGE_FIELDS.items() if dtype != StringType()
}

JSON_SPACE = r"[ \t\n\r]*+"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def encode_sales(sales_df: DataFrame, sent_at: datetime) -> DataFrame:
    """Encode each enriched sale as a message keyed by its raw supplier email.

    ``sales_df`` must include the ``HEADERS`` columns. The message value contains all other columns,
    including nulls, plus any undeclared source columns whose names do not collide with them.
    """
    payload_cols = [
        name for name in sales_df.columns if name not in (*HEADERS.names, UNDECLARED)
    ]
    value = to_json(struct(*payload_cols), {"ignoreNullFields": "false"})
    if UNDECLARED in sales_df.columns:
        extra_fields = map_filter(UNDECLARED, lambda name, _: ~name.isin(payload_cols))
        prefix = concat(rtrim(to_json(extra_fields), lit("}")), lit(","))
        suffix = substr(value, lit(2))
        value = when(size(extra_fields) > 0, concat(prefix, suffix)).otherwise(value)
    return sales_df.select(
        col("send_no").alias("msg_offset"),
        utc_timestamp_literal(sent_at).alias("sent_at"),
        or_empty("supplier_email").alias("msg_key"),
        value.alias("msg_value"),
        *HEADERS.names,
    )


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    object_type: str,
    source: Column | None = None,
) -> DataFrame:
    """Add column ``name``: ``text`` parsed as ``object_type``, null unless it is one JSON object.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array and
    followed by a sentinel. Trailing content either displaces the sentinel or makes the array
    malformed. ``object_type`` must be a map of strings or a struct with a string field ``_seal``.
    If ``text`` is expensive, pass the ``source`` column it derives from to evaluate it only once.
    """
    sentinel = xxhash64(text if source is None else source).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))
    envelope = from_json(
        wrapped, f"items array<{object_type}>, corrupt string", STRICT_JSON_OPTIONS
    )

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            get(parsed["items"], 1)["_seal"] == sentinel
        )
        return when(is_valid, get(parsed["items"], 0))

    # The generator blocks predicate pushdown, so downstream filters do not parse the text again.
    return df.withColumn(name, explode(transform(array(envelope), extract_payload)))


def with_string_fields(messages_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add a ``body`` struct with ``fields`` as strings. It is null for malformed messages."""
    fields = list(fields)
    fields_ddl = ", ".join(f"{name}: string" for name in ("_seal", *fields))
    value = _quote_numbers(
        col("msg_value"), [f for f in fields if f not in NUMBER_FIELDS]
    )
    return with_json_object(
        messages_df, "body", value, f"struct<{fields_ddl}>", col("msg_value")
    )


def _quote_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Quote numeric values in ``fields`` so the JSON parser does not reformat them as doubles."""
    if not fields:
        return text
    colon_pattern = f"{JSON_SPACE}:{JSON_SPACE}"
    key_end_pattern = f'"(?={colon_pattern}[-0-9])(?<="(?:{"|".join(fields)})")'
    return regexp_replace(
        text, f"{key_end_pattern}{colon_pattern}({JSON_NUMBER})", '":"$1"'
    )


def typed_field(name: str) -> Column:
    """Cast a field to its declared type. Quoted numbers are accepted; invalid values are null."""
    return (
        parse_number(name, NUMBER_FIELDS[name]) if name in NUMBER_FIELDS else col(name)
    )


def decode_sales(
    messages_df: DataFrame, fields: Iterable[str] = tuple(MESSAGE_FIELDS)
) -> DataFrame:
    """Decode valid messages into ``msg_offset``, ``sent_at`` and the typed ``fields``.

    Any ``SEND_ORDER`` columns are preserved. Supports batch and streaming DataFrames. Request only
    the fields a job needs to avoid materializing the rest.
    """
    fields = list(fields)
    valid_df = with_string_fields(messages_df, fields).where(col("body").isNotNull())
    order_cols = (name for name in SEND_ORDER if name in messages_df.columns)
    flattened_df = valid_df.select("msg_offset", "sent_at", *order_cols, "body.*").drop(
        "_seal"
    )
    return flattened_df.withColumns(
        {name: typed_field(name) for name in fields if name in NUMBER_FIELDS}
    )

"""Pack multiple string columns into one to reduce shuffle size.

Spark uses eight bytes for every field of a shuffled row and pads string data to a multiple of eight
bytes, which roughly doubles the size of a row of short strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    is_valid_utf8,
    split,
    when,
)

SEPARATOR = "\x1f"
NULL_SENTINEL = "\x1e"


def pack(df: DataFrame, columns: Sequence[str], packed_col: str) -> DataFrame:
    """Replace the string ``columns`` with a single delimited column, ``packed_col``.

    Rows that would not round-trip exactly keep their values in the array ``<packed_col>_apart``.
    """
    fields = array(*map(quoted, columns)).cast("array<string>")
    packed_df = df.withColumns(
        {
            packed_col: array_join(fields, SEPARATOR, NULL_SENTINEL),
            "_content": concat_ws("", fields),
        }
    )
    has_reserved_chars = col("_content").contains(SEPARATOR) | col("_content").contains(
        NULL_SENTINEL
    )
    flagged_df = packed_df.withColumn(
        "_splits", is_valid_utf8(packed_col) & ~has_reserved_chars
    )
    can_split = col("_splits")
    output_columns = {
        packed_col: when(can_split, col(packed_col)),
        f"{packed_col}_apart": when(~can_split, fields),
    }
    return flagged_df.withColumns(output_columns).drop(*columns, "_content", "_splits")


def unpack(df: DataFrame, columns: Sequence[str], packed_col: str) -> DataFrame:
    """Reverse ``pack``, restoring ``columns`` at the end of the schema."""
    split_df = df.withColumn(
        "_fields", coalesce(split(packed_col, SEPARATOR), f"{packed_col}_apart")
    )
    fields = {
        column: expr(
            f"if({packed_col} IS NULL OR _fields[{i}] != '{NULL_SENTINEL}', _fields[{i}], NULL)"
        )
        for i, column in enumerate(columns)
    }
    return split_df.withColumns(fields).drop(
        packed_col, f"{packed_col}_apart", "_fields"
    )


def quoted(column: str) -> str:
    """Quote a column name with backticks so it can be selected despite any special characters."""
    return "`" + column.replace("`", "``") + "`"

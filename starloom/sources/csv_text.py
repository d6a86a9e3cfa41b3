"""Parse CSV text into records and fields using built-in Spark expressions.

Spark's CSV reader is unsuitable for this feed: it applies one header to all files, does not
distinguish empty fields from missing ones, does not number records, and reads a file with quoted
line breaks in a single task regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

# A quote is special only at the start of a field, and only if it is eventually closed. Inside a
# quoted field, a doubled quote is an escaped literal quote.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}")?+[^,\n]*+'
RECORD = rf"{FIELD}(?:,{FIELD})*+"
CLOSED_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\n]*+'
CLOSED_RECORD = rf"\A{CLOSED_FIELD}(?:,{CLOSED_FIELD})*+\z"

# Lines are split on LF, so an empty line in a CRLF file is a single CR.
EMPTY_LINES = ["", "\r"]

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def extract_first_record(text: Column) -> Column:
    return regexp_extract(text, rf"\A{RECORD}", 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. An empty line yields an empty array."""
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({FIELD})"), 1)
    return when(record.isin(EMPTY_LINES), array()).otherwise(
        transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({QUOTED_TEXT})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def split_records(text: Column) -> Column:
    """Split a file's full text into records, including the header and empty lines."""
    return regexp_extract_all(text, lit(rf"({RECORD})\n?"), 1)


def filter_data_records(records: Column) -> Column:
    """Remove the header and empty lines from the output of ``split_records``."""
    return F.filter(
        records, lambda record, index: (index > 0) & ~record.isin(EMPTY_LINES)
    )


def assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign each line its record's ``row_no`` (0 for the header); drop lines outside any record.

    ``lines_df`` has ``file_name``, ``file_bytes``, ``block`` (the file split read by one task),
    ``line_no`` (increasing within the block) and ``line``. In the output, ``is_whole`` flags
    single-line records.

    Whether a block starts inside a quoted field depends on the preceding blocks. Each block
    therefore counts its records for both cases, and a pass over the block summaries selects one.
    """
    block_keys = ["file_name", "block"]
    line = col("line")
    is_non_empty = col("is_filled")
    block_window = Window.partitionBy(*block_keys).orderBy("line_no")
    is_header = (col("block") == 0) & (row_number().over(block_window) == 1)
    line_states_df = _track_quote_state(
        lines_df.withColumns(
            {
                "opens": ~line.rlike(CLOSED_RECORD),
                "stays_open": ~concat(lit('"'), line).rlike(CLOSED_RECORD),
                "is_filled": is_header | ~line.isin(EMPTY_LINES),
            }
        ),
        block_window,
    ).withColumns(
        {
            "filled": count_if(is_non_empty).over(block_window),
            **{
                f"records_{start_state}": count_if(
                    is_non_empty & ~col(f"open_{start_state}")
                ).over(block_window)
                for start_state in ("outside", "inside")
            },
        }
    )
    is_continuation = _choose_column("begins_inside", "open_inside", "open_outside")
    # Lines after an unclosed quote are separate records, not part of the quoted field.
    lines_since_quote = col("filled") - col("unclosed_at")
    follows_unclosed_quote = coalesce(
        (lines_since_quote > 0) | (lines_since_quote == 0) & ~is_non_empty, lit(False)
    )
    row_no = (
        col("earlier") + _block_record_count() - 1 + greatest(lines_since_quote, lit(0))
    )
    needs_bom = col("lost_mark") & is_non_empty & (col("filled") == 1)
    return (
        line_states_df.join(_compute_block_context(line_states_df), block_keys)
        .where(is_continuation & ~follows_unclosed_quote | is_non_empty)
        .select(
            *block_keys,
            "line_no",
            concat(when(needs_bom, BYTE_ORDER_MARK).otherwise(""), line).alias("line"),
            row_no.alias("row_no"),
            (~is_continuation & ~col("opens") | follows_unclosed_quote).alias(
                "is_whole"
            ),
        )
    )


def _compute_block_context(line_states_df: DataFrame) -> DataFrame:
    """Compute the file-level context needed to parse each block.

    ``begins_inside`` flags blocks that start inside a quoted field. ``earlier`` counts the records
    in preceding blocks. ``unclosed_at`` is the position of an unclosed quote, in non-empty lines
    from the block's start. ``lost_mark`` flags a byte order mark stripped by Spark's text reader,
    detected by comparing the total line bytes with the file size.
    """

    def ends_in_quote(start_state: str) -> Column:
        return max_by(
            _choose_column(f"open_{start_state}", "stays_open", "opens"), "line_no"
        )

    has_unescaped_quote = ~col("line").rlike(rf"\A{QUOTED_TEXT}\z")
    summaries_df = line_states_df.groupBy("file_name", "block", "file_bytes").agg(
        ends_in_quote("outside").alias("opens"),
        ends_in_quote("inside").alias("stays_open"),
        *(
            F.max(name).alias(name)
            for name in ("records_outside", "records_inside", "filled")
        ),
        F.max(when(has_unescaped_quote, col("filled"))).alias("last_quote"),
        F.sum(octet_length("line") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("block")
    preceding_line_count = F.sum("filled").over(running_window) - col("filled")
    has_unclosed_quote = max_by(
        _choose_column("begins_inside", "stays_open", "opens"), "block"
    ).over(file_window)
    last_quote_line = F.max(col("filled_before") + col("last_quote")).over(file_window)
    has_missing_bytes = F.sum("bytes").over(file_window) < col("file_bytes")
    return (
        _track_quote_state(summaries_df, running_window)
        .withColumns(
            {
                "begins_inside": col("open_outside"),
                "filled_before": preceding_line_count,
            }
        )
        .select(
            "file_name",
            "block",
            "begins_inside",
            (
                F.sum(_block_record_count()).over(running_window)
                - _block_record_count()
            ).alias("earlier"),
            when(has_unclosed_quote, last_quote_line - col("filled_before")).alias(
                "unclosed_at"
            ),
            (has_missing_bytes & (col("block") == 0)).alias("lost_mark"),
        )
    )


def _block_record_count() -> Column:
    return _choose_column("begins_inside", "records_inside", "records_outside")


def assemble_records(numbered_df: DataFrame) -> DataFrame:
    """Build ``file_name``, ``row_no`` and ``record`` rows from ``assign_record_numbers`` output."""
    single_line_df = numbered_df.where("is_whole").select(
        "file_name", "row_no", col("line").alias("record")
    )
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))["line"]
    multiline_groups = numbered_df.where(~col("is_whole")).groupBy(
        "file_name", "row_no"
    )
    return single_line_df.unionByName(
        multiline_groups.agg(array_join(sorted_lines, "\n").alias("record"))
    )


def _choose_column(condition: str, if_true: str, if_false: str) -> Column:
    return when(col(condition), col(if_true)).otherwise(col(if_false))


def _track_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether a quote is open before each row, for both possible initial quote states.

    Each row is a line or a block. ``opens`` means it ends inside a quote when it starts outside
    one; ``stays_open`` means it does so when it starts inside one. If the two are equal, the row
    resets the state regardless of earlier rows. Otherwise, it toggles or preserves the state.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    reset_state = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(preceding_window)
    return (
        df.withColumn(
            "flipped", count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
        )
        .withColumns(
            {
                "open_outside": coalesce(reset_state, lit(False)) != flipped,
                "open_inside": coalesce(reset_state, lit(True)) != flipped,
            }
        )
        .drop("flipped")
    )

"""Cast raw sales to typed columns and reject rows affected by invalid measures."""

from __future__ import annotations

from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.dates import to_date_key, parse_feed_date
from starloom.functions.numbers import (
    parse_number,
    build_safe_number_pattern,
    sum_or_zero,
)
from starloom.functions.text import or_empty
from starloom.model import DATE_FIELDS, MEASURES, MESSAGE_FIELDS, RAW_FIELDS
from starloom.operators.joins import lookup, union_all
from starloom.operators.planning import fits_broadcast
from starloom.scratch import stage

BAD_MEASURE = "bad_measure"
UNREAD = "unread"

ROW_COUNTS = ("rows_found", "rows_sent", "rows_lost")


class OnBadMeasure(str, Enum):
    """Whether a non-numeric measure rejects only its row or also the rest of its file."""

    CUT_FILE = "cut-file"
    SKIP_ROW = "skip-row"


def fill_missing_columns(raw: DataFrame) -> DataFrame:
    """Add missing sale columns as nulls, which are treated as blank keys or zero measures."""
    existing_columns = set(raw.columns)
    null_string = lit(None).cast("string")
    return raw.withColumns(
        {name: null_string for name in RAW_FIELDS if name not in existing_columns}
    )


@cache
def measure(name: str) -> Column:
    """Parse a raw measure as a number, returning 0 if it is null or empty and null if invalid."""
    number_type = MEASURES[name]
    zero = lit(0).cast(number_type)
    return when(or_empty(name) == "", zero).otherwise(parse_number(name, number_type))


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Cast the seven measures to numeric types and count parse failures in ``bad_measures``."""
    typed = raw.withColumns({name: measure(name) for name in MEASURES})
    return typed.withColumn(
        "bad_measures", sum(isnull(name).cast("int") for name in MEASURES)
    )


def normalize_dates(raw: DataFrame) -> DataFrame:
    """Add each date field as an ISO string in ``<field>_sql``, or null if it cannot be parsed."""
    return raw.withColumns(
        {f"{name}_sql": parse_feed_date(name).cast("string") for name in DATE_FIELDS}
    )


def with_date_keys(raw: DataFrame) -> DataFrame:
    """Add each date field as a ``yyyyMMdd`` integer key in ``<field>_number``."""
    parsed_dates = {f"{name}_number": parse_feed_date(name) for name in DATE_FIELDS}
    return raw.withColumns(parsed_dates).withColumns(
        {name: to_date_key(col(name)) for name in parsed_dates}
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Cast measures to numeric types and add ISO dates, leaving other columns unchanged."""
    return normalize_dates(coerce_numbers(raw).drop("bad_measures"))


def cast_to_decoded_types(raw: DataFrame) -> DataFrame:
    """Cast raw sale attributes to the types used in decoded topic messages."""
    age = parse_number("customer_age", MESSAGE_FIELDS["customer_age"])
    return clean_sales(raw).withColumn("customer_age", age)


def with_rejection_cause(raw: DataFrame) -> DataFrame:
    """Add ``_cause`` if missing, so that sales can be validated without their measure columns."""
    if "_cause" in raw.columns:
        return raw
    return fill_missing_columns(raw).withColumn("_cause", _cause())


@cache
def _cause() -> Column:
    """Build a struct describing a row's first invalid measure, or null if all are valid."""
    causes = (
        when(
            measure(name).isNull(),
            struct(
                col("row_no").alias("cause_row_no"),
                lit(name).alias("cause_column"),
                col(name).alias("cause_value"),
            ),
        )
        for name in MEASURES
    )
    # Fast path: one regex match accepts rows whose measures are all empty or simple numbers.
    safe_pattern = ";".join(
        f"(?:{build_safe_number_pattern(number_type)})?"
        for number_type in MEASURES.values()
    )
    is_safe = concat_ws(";", *map(or_empty, MEASURES)).rlike(rf"\A{safe_pattern}\z")
    return when(~is_safe, coalesce(*causes))


class SalesValidation:
    """Split raw sales into accepted and rejected rows.

    A row with an invalid measure is rejected after it is read, so its keys still get surrogate
    ids. Under ``CUT_FILE``, subsequent rows in the same file are rejected as unread.
    """

    def __init__(self, raw: DataFrame, policy: OnBadMeasure = OnBadMeasure.CUT_FILE):
        marked = with_rejection_cause(raw)
        if policy == OnBadMeasure.CUT_FILE:
            invalid_rows = marked.where(col("_cause").isNotNull())
            first_errors = stage(
                invalid_rows.groupBy("file_name").agg(F.min("_cause").alias("_cause"))
            )
            marked = lookup(marked.drop("_cause"), first_errors, "file_name")
            if not fits_broadcast(first_errors):
                # Stage the join result so that downstream consumers don't each repeat the shuffle.
                marked = stage(marked)
        self._marked = marked
        self._bad_row_no = col("_cause.cause_row_no")
        self._is_kept = coalesce(col("row_no") < self._bad_row_no, lit(True))
        self._reads_all = policy == OnBadMeasure.SKIP_ROW

    def read(self) -> DataFrame:
        """Return the rows whose keys get ids: those accepted or rejected as ``BAD_MEASURE``."""
        return self.read_with_outcome().drop("_is_kept")

    def read_with_outcome(self) -> DataFrame:
        """Return the same rows as ``read``, with ``_is_kept`` flagging the accepted ones."""
        is_read = coalesce(col("row_no") <= self._bad_row_no, lit(True))
        read_rows = self._marked if self._reads_all else self._marked.where(is_read)
        return read_rows.withColumn("_is_kept", self._is_kept).drop("_cause")

    def kept(self) -> DataFrame:
        return self._marked.where(self._is_kept).drop("_cause")

    def rejected(self) -> DataFrame:
        """Return rejected rows with all their columns, a ``reason`` and the offending value."""
        reason = when(col("row_no") == self._bad_row_no, BAD_MEASURE).otherwise(UNREAD)
        rejected = self._marked.where(col("row_no") >= self._bad_row_no)
        return rejected.select("*", reason.alias("reason"), "_cause.*").drop("_cause")

    def file_counts(self) -> DataFrame:
        """Return each file's found, sent and lost row counts and its first invalid row number."""
        return self._marked.groupBy("file_name").agg(
            count("*").alias("rows_found"),
            count_if(self._is_kept).alias("rows_sent"),
            count_if(~self._is_kept).alias("rows_lost"),
            F.min(self._bad_row_no).alias("first_bad_row_no"),
        )


def with_load_total(file_counts: DataFrame) -> DataFrame:
    """Label per-file counts with scope ``file`` and append a totals row with scope ``total``."""
    totals = (sum_or_zero(name).alias(name) for name in ROW_COUNTS)
    return union_all(
        [
            file_counts.select(lit("file").alias("scope"), "*"),
            file_counts.agg(lit("total").alias("scope"), *totals),
        ]
    )

"""Jobs that validate, enrich and deduplicate raw sales before loading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starloom.functions.dates import parse_feed_date
from starloom.functions.text import fingerprint
from starloom.model import ARRIVAL_ORDER, RAW_FIELDS
from starloom.operators.cleanse import OnBadMeasure, SalesValidation, clean_sales
from starloom.operators.facts import build_new_date_rows
from starloom.operators.keys import attach_ids, issue_ids, join_by_arrival
from starloom.session import run_concurrently
from starloom.sinks.tables import write_table


def quarantine_bad_rows(
    raw_df: DataFrame, output_path: str, policy: OnBadMeasure = OnBadMeasure.CUT_FILE
) -> DataFrame:
    """Split raw sales into the tables ``kept`` and ``quarantine``, and return the latter."""
    validation = SalesValidation(raw_df, policy)
    _, quarantine_df = _write_with_quarantine(
        validation.kept(), f"{output_path}/kept", validation, output_path
    )
    return quarantine_df


def enrich_sales(
    raw_df: DataFrame, output_path: str, policy: OnBadMeasure = OnBadMeasure.SKIP_ROW
) -> DataFrame:
    """Write and return the ``sales`` table with five dimension IDs, typed measures and ISO dates."""
    validation = SalesValidation(raw_df, policy)
    enriched_df = clean_sales(
        attach_ids(validation.kept(), issue_ids(validation.read()))
    )
    sales, _ = _write_with_quarantine(
        enriched_df, f"{output_path}/sales", validation, output_path
    )
    return sales


def deduplicate_records(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write and return each record's first occurrence, with its ``copies`` and ``files`` counts.

    Records are grouped by a fingerprint of their fields, so the wide rows are shuffled only once.
    """
    first_occurrences = (
        raw_df.groupBy(fingerprint(*RAW_FIELDS).alias("record"), "file_name")
        .agg(F.min("row_no").alias("row_no"), count("*").alias("copies"))
        .groupBy("record")
        .agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("first"),
            F.sum("copies").alias("copies"),
            count("*").alias("files"),
        )
        .select("first.*", "copies", "files")
    )
    return write_table(join_by_arrival(raw_df, first_occurrences), output_path)


def build_dim_date(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write and return the date dimension for raw sales, with IDs assigned in first-seen order."""
    sale_dates = raw_df.select(
        *ARRIVAL_ORDER, parse_feed_date("sale_date").alias("sale_date")
    )
    return write_table(build_new_date_rows(sale_dates, ARRIVAL_ORDER), output_path)


def _write_with_quarantine(
    df: DataFrame, table_path: str, validation: SalesValidation, output_path: str
) -> list[DataFrame]:
    return run_concurrently(
        df.sparkSession,
        [
            partial(write_table, df, table_path),
            partial(write_table, validation.rejected(), f"{output_path}/quarantine"),
        ],
    )

"""Denormalize the star schema into wide sales records in the feed's CSV format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from starloom.functions.dates import format_feed_date
from starloom.model import RAW_FIELDS, ColumnSpec, Dimension
from starloom.operators.joins import lookup_all
from starloom.operators.packing import pack, unpack
from starloom.operators.planning import fits_broadcast
from starloom.scratch import stage

# Quote every field and disable trimming to preserve commas, quotes, line breaks and whitespace.
CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keeps files small, as most readers cannot split one that has quoted line breaks.
RECORDS_PER_FILE = 20_000


def denormalize_sales(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], dates: DataFrame
) -> DataFrame:
    """Return ``sale_id`` and each sale's feed fields as strings, empty where a value is missing."""
    date_lookup = dates.select(
        "date_id", format_feed_date(col("sale_date")).alias("sale_date")
    )
    broadcast_tables = [(date_lookup, "date_id")]
    shuffle_tables = []
    packed_columns = {}
    for dimension in sorted(
        dimensions, key=lambda dimension: len(dimension.attributes)
    ):
        fields = (
            _format_attribute(attr).alias(f"{dimension.name}_{attr.name}")
            for attr in dimension.attributes
        )
        members = dimensions[dimension].select(dimension.id_column, *fields)
        if fits_broadcast(members):
            broadcast_tables.append((members, dimension.id_column))
        else:
            packed_col = f"_{dimension.name}"
            packed_columns[packed_col] = members.columns[1:]
            # Stage the table, or the planner would underestimate its size from its few columns.
            shuffle_tables.append(
                (
                    stage(pack(members, packed_columns[packed_col], packed_col)),
                    dimension.id_column,
                )
            )
    # Each shuffle join also shuffles the columns added by earlier joins, so join the large tables
    # first, from narrowest to widest, and the broadcast tables last.
    tables = [*shuffle_tables, *broadcast_tables]
    sales = fact.select(
        "sale_id",
        *(join_key for _, join_key in tables),
        col("quantity").cast("string").alias("sale_quantity"),
        col("total_price").cast("string").alias("sale_total_price"),
    )
    wide_df = lookup_all(sales, tables)
    for packed_col, columns in packed_columns.items():
        wide_df = unpack(wide_df, columns, packed_col)
    available_columns = set(wide_df.columns)
    return wide_df.select(
        "sale_id", *(name for name in RAW_FIELDS if name in available_columns)
    ).fillna("")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory of CSV files and return the records read back from it."""
    df.write.options(maxRecordsPerFile=RECORDS_PER_FILE, **CSV_WRITE_OPTIONS).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        multiLine=True, **CSV_WRITE_OPTIONS
    )
    return reader.csv(path).fillna("")


def _format_attribute(attribute: ColumnSpec) -> Column:
    value = col(attribute.name)
    return (
        format_feed_date(value)
        if attribute.type == DateType()
        else value.cast("string")
    )

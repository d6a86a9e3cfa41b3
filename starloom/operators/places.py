"""Encode a raw sale's file name and row number as a single value that sorts in arrival order.

Spark computes the min or max of a numeric column with a hash aggregate. A struct of file name and
row number requires a sort aggregate, which spills once a partition outgrows the task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    isnotnull,
    shiftleft,
    shiftright,
    struct,
)

from starloom.model import ARRIVAL_ORDER
from starloom.operators.ordering import can_broadcast_blocks, number_rows


@dataclass(frozen=True)
class RowPositionEncoder:
    """Encodes a position as a file number followed by a ``row_bits``-bit offset from ``first_row``.

    Falls back to a struct if that does not fit in 64 bits or ``files`` is too large to broadcast.
    """

    files: DataFrame | None = None
    first_row: int = 0
    row_bits: int = 0

    @classmethod
    def of(cls, sales: DataFrame) -> RowPositionEncoder:
        file_bounds = sales.groupBy("file_name").agg(
            F.min("row_no").alias("first"),
            F.max("row_no").alias("last"),
            bool_and(isnotnull("file_name") & isnotnull("row_no")).alias("is_placed"),
        )
        files = number_rows(file_bounds, "_file_no", ["file_name"])
        num_files, min_row, max_row, all_have_positions = files.agg(
            count("*"), F.min("first"), F.max("last"), bool_and("is_placed")
        ).first()
        files = files.select("file_name", "_file_no")
        if not all_have_positions or not can_broadcast_blocks(files):
            return cls()
        row_bits = (max_row - min_row).bit_length()
        return (
            cls(files, min_row, row_bits)
            if num_files.bit_length() + row_bits < 64
            else cls()
        )

    def attach(self, sales: DataFrame) -> DataFrame:
        """Add each sale's encoded position as ``place``, without a shuffle."""
        if self.files is None:
            return sales.withColumn("place", struct(*ARRIVAL_ORDER))
        row_offset = col("row_no").cast("long") - self.first_row
        numbered_df = sales.join(broadcast(self.files), "file_name")
        position = shiftleft("_file_no", self.row_bits) + row_offset
        return numbered_df.withColumn("place", position).drop("_file_no")

    def resolve(self, df: DataFrame) -> DataFrame:
        """Replace ``place`` with the ``file_name`` and ``row_no`` that it encodes."""
        other_columns = [name for name in df.columns if name != "place"]
        if self.files is None:
            return df.select("place.*", *other_columns)
        row_no = col("place").bitwiseAND(2**self.row_bits - 1) + self.first_row
        numbered_df = df.withColumn("_file_no", shiftright("place", self.row_bits))
        joined_df = numbered_df.join(broadcast(self.files), "_file_no")
        return joined_df.select("file_name", row_no.alias("row_no"), *other_columns)

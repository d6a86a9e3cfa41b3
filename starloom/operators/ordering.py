"""Row numbers and running aggregates over ordered data too large for a single task.

A window function sends each of its groups to a single task. Here the rows are first
range-partitioned into evenly sized partitions. Windows run within a partition, and the contribution
of the group's earlier partitions is carried over from a summary with one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.planning import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from starloom.scratch import stage

# A file's row positions are grouped into blocks of 64, so any subset of a block is one 64-bit mask.
BLOCK_BITS = 6
BLOCK = ["file_name", "_block"]

# Caps the memory used by block summaries that are broadcast despite exceeding the threshold.
BROADCAST_BLOCKS = 1 << 20

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
PLACE_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value``, with a ``combine`` function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 for an empty frame."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b, lit(0)))


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum, which is null for an empty frame.

    For a struct that starts with the sort key, this gives the latest value.
    """
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum, which is null for an empty frame."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``range_partition_rows``. Add running aggregates, then call ``rows``."""

    sliced: DataFrame
    order_by: Sequence[str]
    several_slices: bool

    def with_preceding(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add aggregates over the rows of the group that come strictly before each row."""
        return self._scan(asc, aggregates)

    def with_following(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add aggregates over the rows of the group that come strictly after each row."""
        return self._scan(desc, aggregates)

    def where(self, condition: Column, drop: Sequence[str] = ()) -> OrderedRows:
        """Filter rows within their range partitions and stage the result for later scans."""
        return replace(self, sliced=stage(self.sliced.where(condition).drop(*drop)))

    def rows(self) -> DataFrame:
        return self.sliced.drop("_group", "_slice")

    def _scan(
        self,
        direction: Callable[[str], Column],
        aggregates: dict[str, RunningAggregate],
    ) -> OrderedRows:
        window = _preceding_rows_window(
            ["_slice", "_group"], map(direction, self.order_by)
        )
        df, carry_values = self.sliced, dict.fromkeys(aggregates, lit(None))
        if self.several_slices:
            df = df.join(
                self._carry(direction, aggregates), ["_slice", "_group"], "left"
            )
            # One range partition per task. Hashing the partition IDs would collide and cause skew.
            df = df.repartitionById(get_shuffle_partitions(df), "_slice")
            carry_values = {name: col("_carry")[name] for name in aggregates}
        results = {
            name: agg.combine(agg.aggregate(agg.value).over(window), carry_values[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(results).drop("_carry"))

    def _carry(
        self,
        direction: Callable[[str], Column],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Return the partial aggregates that each group carries over from earlier partitions.

        Only one group can cross each boundary, so there are fewer result rows than partitions.
        """
        partial_aggs = self.sliced.groupBy("_slice", "_group").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        window = _preceding_rows_window(["_group"], [direction("_slice")])
        carry = struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        has_carry = count("*").over(window) > 0
        carry_df = partial_aggs.select(
            "_slice", "_group", when(has_carry, carry).alias("_carry")
        )
        return broadcast(carry_df.where(col("_carry").isNotNull()))


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Iterable[Column]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def range_partition_rows(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> OrderedRows:
    """Range-partition ``df`` by ``partition_by`` and ascending ``order_by``.

    ``order_by`` must be unique within a ``partition_by`` group. The range boundaries are sampled,
    so the result is staged: every later step, and every retry, must see the same partitioning.
    """
    group_key = struct(*partition_by) if partition_by else lit(0)
    partitioned_df = stage(
        df.repartitionByRange(*partition_by, *order_by).withColumns(
            {"_group": group_key, "_slice": spark_partition_id()}
        )
    )
    return OrderedRows(
        partitioned_df, order_by, several_slices=len(partitioned_df.inputFiles()) > 1
    )


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers from ``after`` + 1. The result is staged.

    No window is needed: a row's number is its position in its sorted partition plus the row counts
    of the preceding partitions. Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = stage(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, PLACE_BITS).cast("int")
    row_number = col(name).bitwiseAND(2**PLACE_BITS - 1) + 1 + after
    if len(indexed_df.inputFiles()) > 1:
        counts = dict(indexed_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
        )
        row_number += lit(list(offsets))[partition_id]
    return indexed_df.withColumn(name, row_number)


def with_block_id(df: DataFrame) -> DataFrame:
    """Add ``_block``, the index of each raw sale's 64-row block within its file."""
    return df.withColumn("_block", shiftright("row_no", BLOCK_BITS))


def block_mask() -> Column:
    """Aggregate the row positions present in a block into the bitmask ``_mask``."""
    return bit_or(expr("shiftleft(1L, int(row_no & 63))")).alias("_mask")


def mask_up_to_row() -> Column:
    """Shift ``_mask`` to keep the bits up to the current row's bit, which becomes the sign bit."""
    return expr("shiftleft(_mask, 63 - int(row_no & 63))")


def can_broadcast_blocks(summaries: DataFrame) -> bool:
    """Return whether a staged table with one row per block is small enough to broadcast.

    Each row avoids shuffling a whole block, so the threshold is multiplied by the block size.
    """
    size = estimate_size_bytes(summaries)
    threshold = get_broadcast_threshold(summaries.sparkSession)
    if size <= threshold:
        return True
    return size <= threshold << BLOCK_BITS and summaries.count() <= BROADCAST_BLOCKS


def number_by_arrival_order(df: DataFrame, reread: bool = False) -> DataFrame:
    """Add ``file_no`` and ``seq``, which number files and rows from 1 in arrival order.

    Only the block summaries are sorted, and a block's bitmask gives each row its rank in the block.
    The rows, however wide, are therefore not shuffled as long as the summaries can be broadcast.
    If they are shuffled and ``reread`` is set, the result is staged so that all readers see the
    same numbers.
    """
    df_with_blocks = with_block_id(df)
    # A file's subtotal row has a null block, so it sorts first and is used to count the file.
    summaries = df_with_blocks.groupingSets([BLOCK, ["file_name"]], *BLOCK).agg(
        count("*").alias("_size"), block_mask()
    )
    is_subtotal = col("_block").isNull()
    running_totals = range_partition_rows(summaries, BLOCK).with_preceding(
        file_no=total(is_subtotal.cast("long")),
        seq=total(when(~is_subtotal, col("_size"))),
    )
    offsets = stage(running_totals.rows().where(~is_subtotal))
    rank = bit_count(mask_up_to_row())
    # A bitmask cannot distinguish rows with duplicate positions.
    has_duplicates = offsets.agg(bool_or(col("_size") > bit_count("_mask"))).first()[0]
    if has_duplicates:
        rank = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("row_no"))
    can_broadcast = can_broadcast_blocks(offsets)
    joined_df = df_with_blocks.join(
        broadcast(offsets) if can_broadcast else offsets, BLOCK
    )
    numbered_df = joined_df.withColumn("seq", col("seq") + rank).drop(
        "_block", "_size", "_mask"
    )
    return (
        stage(numbered_df)
        if reread and (has_duplicates or not can_broadcast)
        else numbered_df
    )


def split_into_ranges(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` on a numeric column into ``num_ranges`` consecutive ranges of similar size."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = df.agg(percentile_approx(column, quantiles)).first()[0] or [0] * len(
        quantiles
    )
    lower_filters = [lit(True), *(col(column) > boundary for boundary in boundaries)]
    upper_filters = [*(col(column) <= boundary for boundary in boundaries), lit(True)]
    return [
        df.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]

"""Build star schema rows from raw sales in only two passes.

The first pass stages a narrow projection of each sale: its keys, measures and validation errors.
File cutoffs, surrogate IDs, sale numbers and each member's latest record are all determined from
that table. The second pass fetches the few sales whose other fields are needed: the latest for each
dimension member, and those to quarantine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    struct,
    when,
)

from starloom.functions.dates import parse_feed_date
from starloom.model import ARRIVAL_ORDER, DIMENSIONS, ID_COLUMNS, MEMBER_KEY, Dimension
from starloom.operators.cleanse import (
    OnBadMeasure,
    SalesValidation,
    cast_to_decoded_types,
    fill_missing_columns,
    with_rejection_cause,
)
from starloom.operators.dimensions import (
    filter_with_dimension_id,
    exceeds_limit,
    offered_row,
    refused_offers,
)
from starloom.operators.joins import union_all
from starloom.operators.keys import (
    FIRST_PLACE,
    KEY,
    IdLookup,
    group_by_id_request,
    join_by_arrival,
    key_column,
    unpivot_natural_keys,
    select_numbered_with_ids,
    select_with_ids,
    with_natural_keys,
)
from starloom.operators.ordering import (
    BLOCK,
    block_mask,
    can_broadcast_blocks,
    with_block_id,
    mask_up_to_row,
    number_by_arrival_order,
)
from starloom.operators.places import RowPositionEncoder
from starloom.operators.planning import fits_broadcast, repartition_if_small
from starloom.scratch import stage
from starloom.session import run_concurrently

SALE_COLUMNS = ("sale_date", "sale_quantity", "sale_total_price")
REJECTION = ("reason", "cause_row_no", "cause_column", "cause_value")


class NarrowSales:
    """A narrow projection of the raw sales, staged as ``rows``.

    If ``limits`` is set, a sale that exceeds a dimension's column limits cannot supply that
    dimension's attributes.
    """

    def __init__(self, raw_df: DataFrame, policy: OnBadMeasure, limits: bool):
        self._raw = fill_missing_columns(raw_df)
        self._limits = limits
        rejection_mask = sum(
            shiftleft(_is_rejected(dimension, limits).cast("int"), bit)
            for bit, dimension in enumerate(DIMENSIONS)
        )
        self.rows = stage(
            cast_to_decoded_types(
                with_natural_keys(with_rejection_cause(repartition_if_small(self._raw)))
            )
            .withColumns(
                {"sale_date": parse_feed_date("sale_date"), "refusals": rejection_mask}
            )
            .select(
                *ARRIVAL_ORDER,
                *map(key_column, DIMENSIONS),
                *SALE_COLUMNS,
                "refusals",
                "_cause",
            )
        )
        self.screening = SalesValidation(self.rows, policy)

    def star_rows(
        self, assign_ids: Callable[[DataFrame], IdLookup], last_sale_id: int = 0
    ) -> StarRows:
        """Build the star schema rows. ``assign_ids`` receives the natural keys that need IDs."""
        spark = self.rows.sparkSession

        def resolve_keys() -> tuple[RowPositionEncoder, DataFrame, IdLookup]:
            encoder = RowPositionEncoder.of(self.rows)
            key_bounds = stage(
                _get_key_position_bounds(
                    encoder.attach(
                        repartition_if_small(self.screening.read_with_outcome())
                    )
                )
            )
            return encoder, key_bounds, assign_ids(key_bounds.select(*KEY, FIRST_PLACE))

        (encoder, key_bounds, ids), numbered_df = run_concurrently(
            spark,
            [
                resolve_keys,
                lambda: number_by_arrival_order(self.screening.kept(), reread=True),
            ],
        )
        # Only sales rejected by at least one dimension are later looked up by their own position.
        rejected_position = when(col("refusals") != 0, col("place"))
        numbered_df = encoder.attach(numbered_df).withColumns(
            {"sale_id": col("seq") + last_sale_id, "place": rejected_position}
        )
        columns = ["place", *SALE_COLUMNS, "refusals"]
        sales, members = run_concurrently(
            spark,
            [
                lambda: stage(
                    select_numbered_with_ids(numbered_df, "sale_id", columns, ids)
                ),
                lambda: stage(_get_last_positions(key_bounds, ids)),
            ],
        )

        position_dfs = [members.dropna(subset="place"), _get_rejected_positions(sales)]
        id_columns = (
            F.max(when(col("dim_name") == dim.name, col("member_id"))).alias(
                dim.id_column
            )
            for dim in DIMENSIONS
        )
        member_positions = encoder.resolve(
            union_all(position_dfs).groupBy("place").agg(*id_columns)
        )
        positions = stage(
            union_all(
                [
                    member_positions,
                    self.screening.rejected().select(*ARRIVAL_ORDER, *REJECTION),
                ]
            )
        )
        fetched_df = stage(_fetch_by_position(self._raw, positions))
        return StarRows(
            ids, sales, fetched_df, members.where(isnull("place")), self._limits
        )


@dataclass(frozen=True)
class StarRows:
    """The rows from which the fact, dimension and quarantine tables are built.

    ``sales`` holds the ``sale_id``, five dimension IDs, date and measures of each valid sale.
    A ``fetched`` sale has IDs only for the dimensions where it is the member's latest valid record
    or is rejected.
    """

    ids: IdLookup
    sales: DataFrame
    fetched: DataFrame
    without_row: DataFrame
    limits: bool

    def members(self, dimension: Dimension) -> DataFrame:
        """Return each ID with the attributes of its latest valid sale, or else a placeholder."""
        candidates = filter_with_dimension_id(
            cast_to_decoded_types(self.fetched), dimension
        )
        latest_df = candidates.where(~_is_rejected(dimension, self.limits)).select(
            dimension.id_column, offered_row(dimension).alias("row")
        )
        placeholders = self.without_row.where(col("dim_name") == dimension.name).select(
            col("member_id").alias(dimension.id_column),
            lit(True).alias("is_placeholder"),
        )
        return union_all([latest_df.select(dimension.id_column, "row.*"), placeholders])

    def refused(self) -> DataFrame:
        """Return the dimension rows that exceed a limit, with their source file and row number."""
        return refused_offers(cast_to_decoded_types(self.fetched), place=ARRIVAL_ORDER)

    def rejected(self) -> DataFrame:
        """Return the sales rejected due to a bad measure, as in ``SalesValidation.rejected``."""
        return self.fetched.where(isnotnull("reason")).drop(*ID_COLUMNS)


def _fetch_by_position(raw_df: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the raw sales at ``positions``, along with that table's other columns.

    A position list that is too large to broadcast may still fit as a bitmask with one bit per sale.
    The other sales are then filtered out as they are read, and only matching rows are shuffled.
    """
    if fits_broadcast(positions):
        return raw_df.join(broadcast(positions), list(ARRIVAL_ORDER))
    masks = stage(with_block_id(positions).groupBy(BLOCK).agg(block_mask()))
    if can_broadcast_blocks(masks):
        raw_with_masks = with_block_id(raw_df).join(broadcast(masks), BLOCK)
        raw_df = raw_with_masks.where(mask_up_to_row() < 0).drop("_block", "_mask")
    return join_by_arrival(raw_df, positions)


def _is_rejected(dimension: Dimension, limits: bool) -> Column:
    return exceeds_limit(dimension) if limits else lit(False)


def _has_rejection_bit() -> Column:
    """Check whether the ``refusals`` bit is set for the dimension in ``dim_name``."""
    bits = (
        when(col("dim_name") == dim.name, 1 << bit)
        for bit, dim in enumerate(DIMENSIONS)
    )
    return col("refusals").bitwiseAND(coalesce(*bits)) != 0


def _get_key_position_bounds(df: DataFrame) -> DataFrame:
    """Return each ID request's ``FIRST_PLACE`` and the ``place`` of its latest valid row, if any.

    A single aggregation computes both. Map-side aggregation becomes less effective as the number of
    members grows, so each aggregation over all sales scales superlinearly across a wide size range.
    """
    position = col("place")
    is_sale = col("_is_kept") & isnotnull("file_name") & isnotnull("row_no")
    keys = unpivot_natural_keys(
        df.withColumn("is_sale", is_sale), "place", "is_sale", "refusals"
    )
    key_bounds = group_by_id_request(keys, position).agg(
        F.min(position).alias(FIRST_PLACE),
        F.max(when(col("is_sale") & ~_has_rejection_bit(), position)).alias("place"),
        bool_or("is_sale").alias("has_sale"),
    )
    return key_bounds.drop("blank_row")


def _get_last_positions(key_bounds: DataFrame, ids: IdLookup) -> DataFrame:
    """Return each member with the ``place`` of its latest valid row, or null if it has none.

    Blank emails map to the same member, and other keys in a stored registry may share one too.
    """

    def lookup_member_ids(dimension: Dimension) -> DataFrame:
        dim_bounds = key_bounds.where(
            col("has_sale") & (col("dim_name") == dimension.name)
        )
        keyed_df = dim_bounds.withColumnRenamed("natural_key", key_column(dimension))
        member_df = select_with_ids(keyed_df, ["dim_name", "place"], ids, [dimension])
        return member_df.withColumnRenamed(dimension.id_column, "member_id")

    member_dfs = run_concurrently(
        key_bounds.sparkSession, (partial(lookup_member_ids, dim) for dim in DIMENSIONS)
    )
    return union_all(member_dfs).groupBy(MEMBER_KEY).agg(F.max("place").alias("place"))


def _get_rejected_positions(sales: DataFrame) -> DataFrame:
    """Return the member key and ``place`` of each candidate dimension row that exceeds a limit."""
    member_keys = (
        struct(lit(dim.name).alias("dim_name"), col(dim.id_column).alias("member_id"))
        for dim in DIMENSIONS
    )
    rejected_df = sales.where(col("refusals") != 0).select(
        "*", inline(array(*member_keys))
    )
    return rejected_df.where(_has_rejection_bit()).select(*MEMBER_KEY, "place")

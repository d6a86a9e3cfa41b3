"""Assign surrogate ids in first-seen order without sending all rows through a single process.

An id request is a row that consumes a sequence number, and a key's id is the rank of its first
occurrence among all requests. Keys are deduplicated to their first occurrence and ranked, and the
resulting ids are joined back to the sales.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from starloom.functions.numbers import sum_or_zero
from starloom.functions.text import natural_key
from starloom.model import ARRIVAL_ORDER, BLANK_ID, DIMENSIONS, ID_COLUMNS, Dimension
from starloom.operators.joins import lookup_all, union_all
from starloom.operators.ordering import BLOCK, with_block_id, number_rows
from starloom.operators.packing import pack, quoted, unpack
from starloom.operators.planning import (
    get_broadcast_threshold,
    fits_broadcast,
    repartition_if_small,
)
from starloom.scratch import stage
from starloom.session import run_concurrently

KEY = ["dim_name", "natural_key"]

# A staged table with ``KEY`` and this column holds precomputed id requests, and can be passed in
# place of the sales it was derived from.
FIRST_PLACE = "_first_place"

# Shuffle numbered sales in blocks of 4,096 consecutive rows for better compression.
RUN_BITS = 12


@dataclass(frozen=True)
class IdLookup:
    """Key registry rows with the estimated size in bytes of each dimension's lookup table.

    The planner only knows the combined size of all five, so it would broadcast all or none. Joins
    use key hashes, except for the ``clashing`` dimensions, which have hash collisions.
    """

    keys: DataFrame
    sizes: Mapping[str, int]
    clashing: frozenset[str]

    @classmethod
    def measure(cls, keys: DataFrame) -> IdLookup:
        return cls.from_summary(keys, _collect_key_stats(keys))

    @classmethod
    def from_summary(cls, keys: DataFrame, summary: Sequence[Row]) -> IdLookup:
        sizes = {
            row.dim_name: row.text_bytes if row.clash else row.hash_bytes
            for row in summary
        }
        return cls(keys, sizes, frozenset(row.dim_name for row in summary if row.clash))

    def is_small(self, dimension: Dimension) -> bool:
        return self.sizes.get(dimension.name, 0) <= get_broadcast_threshold(
            self.keys.sparkSession
        )

    def join_key(self, dimension: Dimension, column: str) -> Column:
        """Build a natural key's join key, aliased to ``key_column``; null for a shared blank."""
        key = col(column) if dimension.name in self.clashing else _key_hash(column)
        if dimension.shares_blank:
            key = when(col(column) != "", key)
        return key.alias(key_column(dimension))

    def of(self, dimension: Dimension) -> DataFrame:
        """Return the lookup table from ``join_key`` to id for one dimension."""
        dimension_keys = self.keys.where(
            (col("dim_name") == dimension.name) & isnotnull("natural_key")
        )
        return dimension_keys.select(
            self.join_key(dimension, "natural_key"),
            col("member_id").alias(dimension.id_column),
        )


def _key_hash(column: str) -> Column:
    return xxhash64(column)


def _collect_key_stats(keys: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect each dimension's hash collision flag and byte sizes with string and hashed keys."""
    key_count = count("natural_key")
    hash_count = count_distinct(
        when(isnotnull("natural_key"), _key_hash("natural_key"))
    )
    summary = keys.groupBy("dim_name").agg(
        (hash_count < key_count).alias("clash"),
        sum_or_zero(octet_length("natural_key") + 8).alias("text_bytes"),
        (key_count * 16).alias("hash_bytes"),
        *extra_aggs,
    )
    return summary.collect()


def key_column(dimension: Dimension) -> str:
    return f"_{dimension.name}_key"


def with_natural_keys(
    sales: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add the natural key of each dimension, unless the sales already have its ``key_column``."""
    missing_dims = [
        dimension
        for dimension in dimensions
        if key_column(dimension) not in sales.columns
    ]
    return sales.withColumns(
        {key_column(dim): natural_key(*dim.key_fields) for dim in missing_dims}
    )


def unpivot_natural_keys(
    sales: DataFrame, *keep: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Unpivot to one row per sale and dimension with ``dim_name``, ``natural_key`` and ``keep``."""
    keys = (
        struct(
            lit(dimension.name).alias("dim_name"),
            col(key_column(dimension)).alias("natural_key"),
        )
        for dimension in dimensions
    )
    return with_natural_keys(sales, dimensions).select(*keep, inline(array(*keys)))


def group_by_id_request(keys: DataFrame, place: Column) -> GroupedData:
    """Group ``unpivot_natural_keys`` output by id request; each blank email is its own group."""
    shared_blank_dims = [
        dimension.name for dimension in DIMENSIONS if dimension.shares_blank
    ]
    is_blank = (col("natural_key") == "") & col("dim_name").isin(shared_blank_dims)
    return keys.groupBy(
        when(~is_blank, col("natural_key")).alias("natural_key"),
        "dim_name",
        when(is_blank, place).alias("blank_row"),
    )


def get_first_id_requests(
    raw: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return an id request for each key's first occurrence and for every row with a blank email.

    The result has ``dim_name``, the row's arrival position and ``natural_key`` (null for a blank
    email). Input that already has a ``FIRST_PLACE`` column is returned unchanged.
    """
    if FIRST_PLACE in raw.columns:
        return raw
    arrival_order = struct(*ARRIVAL_ORDER)
    return (
        group_by_id_request(
            unpivot_natural_keys(
                repartition_if_small(raw), *ARRIVAL_ORDER, dimensions=dimensions
            ),
            arrival_order,
        )
        .agg(F.min(arrival_order).alias("first_row"))
        .select(*KEY, "first_row.*")
    )


def split_registered_keys(
    id_requests: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the registry rows that match ``id_requests``, and the requests that still need an id.

    A small set of requests is broadcast, so a large registry is scanned but not shuffled.
    Otherwise a single join produces both results, so each side is shuffled only once.
    """
    id_requests = (
        id_requests if FIRST_PLACE in id_requests.columns else stage(id_requests)
    )
    is_blank = isnull("natural_key")
    # Exclude blank keys to avoid skew: there may be many, and all would land in one join task.
    keyed_requests = id_requests.where(~is_blank)
    if fits_broadcast(keyed_requests.select(*KEY)):
        registered = stage(registry.join(keyed_requests, KEY, "left_semi"))
        unregistered = keyed_requests.join(registered, KEY, "left_anti")
    else:
        joined = stage(
            keyed_requests.join(
                registry.withColumn("_is_known", lit(True)), KEY, "left"
            )
        )
        registered = joined.where("_is_known").select(registry.columns)
        unregistered = joined.where(isnull("_is_known")).select(id_requests.columns)
    return registered, union_all([unregistered, id_requests.where(is_blank)])


def allocate_member_ids(
    id_requests: DataFrame, last_ids: Mapping[str, int]
) -> IdLookup:
    """Assign sequential ``member_id`` values per dimension, after ``last_ids`` (default 0)."""
    order_columns = (
        [FIRST_PLACE] if FIRST_PLACE in id_requests.columns else ARRIVAL_ORDER
    )
    numbered = number_rows(id_requests, "number", ["dim_name", *order_columns])
    key_stats = _collect_key_stats(numbered, F.min("number").alias("first"))
    id_offsets = [
        when(
            col("dim_name") == row.dim_name,
            last_ids.get(row.dim_name, 0) + 1 - row.first,
        )
        for row in key_stats
    ]
    member_id = (col("number") + coalesce(*id_offsets, lit(0))).alias("member_id")
    return IdLookup.from_summary(numbered.select(*KEY, member_id), key_stats)


def issue_ids(raw: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS) -> IdLookup:
    """Build the key registry for an initial load, with a null key for each skipped id."""
    return allocate_member_ids(get_first_id_requests(raw, dimensions), last_ids={})


def attach_ids(sales: DataFrame, ids: IdLookup) -> DataFrame:
    """Add the five dimension ids to raw sales. All their keys must exist in ``ids``.

    Small dimensions use broadcast joins. Large dimensions are joined to a narrow projection of the
    keys, so the wide rows are shuffled at most once.
    """
    small_dims = [dimension for dimension in DIMENSIONS if ids.is_small(dimension)]
    large_dims = [dimension for dimension in DIMENSIONS if dimension not in small_dims]
    keyed_sales = (
        join_by_arrival(sales, select_with_ids(sales, ARRIVAL_ORDER, ids, large_dims))
        if large_dims
        else sales
    )
    return select_with_ids(keyed_sales, keyed_sales.columns, ids, small_dims).select(
        *sales.columns, *ID_COLUMNS
    )


def join_by_arrival(sales: DataFrame, derived: DataFrame) -> DataFrame:
    """Inner-join separately derived columns back to raw sales on arrival position.

    Both sides are large. Sales are packed and shuffled in blocks of consecutive rows, which
    compress better than scattered rows. Each block joins to one row holding all its derived values.
    """
    string_columns = [
        f.name
        for f in sales.schema
        if f.dataType == StringType() and f.name not in ARRIVAL_ORDER
    ]
    derived_columns = [name for name in derived.columns if name not in ARRIVAL_ORDER]
    # The derived rows are scattered across partitions, so map-side aggregation would not help.
    by_block = with_block_id(derived).repartition(*BLOCK).groupBy(BLOCK)
    blocks = by_block.agg(
        collect_list(struct("row_no", *derived_columns)).alias("_run")
    )
    blocks = blocks.withColumn("_places", col("_run.row_no"))
    joined = with_block_id(pack(sales, string_columns, "_texts")).join(
        blocks.hint("merge"), BLOCK
    )
    position = array_position("_places", col("row_no")).cast("int")
    matched = joined.where(position > 0).withColumn("_own", get("_run", position - 1))
    return unpack(matched, string_columns, "_texts").select(
        *ARRIVAL_ORDER,
        *(quoted(name) for name in sales.columns if name not in ARRIVAL_ORDER),
        *(col("_own")[name].alias(name) for name in derived_columns),
    )


def select_with_ids(
    sales: DataFrame,
    keep: Sequence[str],
    ids: IdLookup,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Select the ``keep`` columns and dimension ids for raw sales whose keys are all in ``ids``."""
    join_keys = (
        ids.join_key(dimension, key_column(dimension)) for dimension in dimensions
    )
    rows = with_natural_keys(sales, dimensions).select(*keep, *join_keys)
    large_lookups = [
        (ids.of(dim), key_column(dim)) for dim in dimensions if not ids.is_small(dim)
    ]
    rows = lookup_all(rows, large_lookups)
    id_columns = []
    for dimension in dimensions:
        key = key_column(dimension)
        member_id = col(dimension.id_column)
        if ids.is_small(dimension):
            rows = rows.join(broadcast(ids.of(dimension)), key, "left")
        if dimension.shares_blank:
            member_id = when(isnull(key), BLANK_ID).otherwise(member_id)
        id_columns.append(member_id.alias(dimension.id_column))
    return rows.select(*keep, *id_columns)


def select_numbered_with_ids(
    sales: DataFrame, row_id_column: str, keep: Sequence[str], ids: IdLookup
) -> DataFrame:
    """Like ``select_with_ids``, for sales that have a unique row id and are cheap to rescan.

    Chained joins shuffle every column once per large dimension. Here each join carries only its
    key and ``row_id_column``, and a single shuffle combines the ids with the other columns. That
    final aggregation needs no sort if the columns are fixed-width.
    """
    small_dims = [dimension for dimension in DIMENSIONS if ids.is_small(dimension)]
    large_dims = [dimension for dimension in DIMENSIONS if dimension not in small_dims]
    if len(large_dims) <= 1:
        return select_with_ids(sales, [row_id_column, *keep], ids)
    lookups = (
        partial(select_with_ids, sales, [row_id_column], ids, [dimension])
        for dimension in large_dims
    )
    lookup_results = run_concurrently(sales.sparkSession, lookups)
    partial_rows = union_all(
        [
            select_with_ids(sales, [row_id_column, *keep], ids, small_dims),
            *lookup_results,
        ]
    )
    block_id = shiftright(row_id_column, RUN_BITS)
    output_columns = [*keep, *ID_COLUMNS]
    by_sale = partial_rows.repartition(block_id).groupBy(block_id, row_id_column)
    return by_sale.agg(*(F.max(name).alias(name) for name in output_columns)).select(
        row_id_column, *output_columns
    )

"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.functions.numbers import approx_most_frequent
from starloom.operators.planning import fits_broadcast, get_shuffle_partitions
from starloom.scratch import stage

# Keys with at least this fraction of the rows are eligible for salting. This caps them at 200
# regardless of data size; adaptive query execution handles the remaining skew.
HOT_KEY_FRACTION = 0.005

# Counters per sketch, enough to estimate a key's share of the rows to within 0.2%.
MAX_TRACKED_KEYS = 1024

JoinKeys = str | Sequence[str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prune_to_batch_range(
    history: DataFrame, batch: DataFrame, timestamp_column: str
) -> DataFrame:
    """Filter ``history`` to the time range of ``batch`` on a ``timestamp_ntz`` column.

    The bounds are literals, so predicate pushdown skips files and row groups outside the range.
    """
    min_ts, max_ts = batch.agg(
        F.min(timestamp_column).cast("string"), F.max(timestamp_column).cast("string")
    ).first()
    bounds = (lit(bound).cast("timestamp_ntz") for bound in (min_ts, max_ts))
    return history.where(col(timestamp_column).between(*bounds))


def prune_to_batch_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the keys in ``rows`` without shuffling it.

    The table is returned unchanged if it is small enough to broadcast, or if the keys are not.
    """
    if fits_broadcast(table):
        return table
    keys = stage(rows.select(*on).distinct())
    if not fits_broadcast(keys):
        return table
    return stage(table.join(broadcast(keys), list(on), "left_semi"))


def unseen(rows: DataFrame, history: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``rows``, assumed unique by ``on``, against a much larger ``history``."""
    return rows.join(
        prune_to_batch_keys(history.select(*on), rows, on), list(on), "left_anti"
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has few rows per key; see ``lookup_all``."""
    return lookup_all(rows, [(table, on)], how)


def lookup_all(
    rows: DataFrame, tables: Sequence[tuple[DataFrame, JoinKeys]], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to each lookup table in order. All join keys must already exist in ``rows``.

    Small tables are broadcast. For larger ones, a single pass over the join keys detects hot keys;
    their rows are then salted and the matching lookup rows replicated once per salt. That pass
    evaluates ``rows``, so stage it first if it is expensive to compute. ``how`` may be ``left``,
    ``inner``, ``left_semi`` or ``left_anti``.
    """
    joins = [(table, [on] if isinstance(on, str) else list(on)) for table, on in tables]
    shuffle_keys = {
        index: keys
        for index, (table, keys) in enumerate(joins)
        if not fits_broadcast(table)
    }
    salt_counts = (
        dict(zip(shuffle_keys, _compute_salt_counts(rows, list(shuffle_keys.values()))))
        if shuffle_keys
        else {}
    )
    for index, (table, keys) in enumerate(joins):
        if index in shuffle_keys:
            rows = _salted_join(rows, table, keys, salt_counts[index], how)
        else:
            rows = rows.join(broadcast(table), keys, how)
    return rows


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash join keys as strings so that both sides match even if their integer types differ."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def _compute_salt_counts(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Return a mapping of hot key hash to salt count for each set of join keys."""
    sketches = (
        approx_most_frequent(
            _key_hash(keys), int(1 / HOT_KEY_FRACTION), MAX_TRACKED_KEYS
        )
        for keys in key_sets
    )
    row_count, *key_frequencies = rows.agg(F.count("*"), *sketches).first()
    # Size each salt bucket to add at most a quarter of an average partition to its task.
    rows_per_salt = row_count / get_shuffle_partitions(rows) / 4
    skew_threshold = max(rows_per_salt, row_count * HOT_KEY_FRACTION)
    return [
        {
            key: math.ceil(count / rows_per_salt)
            for key, count in top_keys
            if count > skew_threshold
        }
        for top_keys in key_frequencies
    ]


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_counts: Mapping[int, int],
    how: str,
) -> DataFrame:
    if not salt_counts:
        return rows.join(table, list(keys), how)
    key_hash = _key_hash(keys)
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    num_salts = when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    # Every salt matches the same lookup row. Salting by input partition id also spreads exact
    # duplicates, needs no extra input column, and is deterministic across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

"""Exact deduplication: group texts by a 128-bit hash, then compare bytes to rule out collisions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    md5,
    struct,
    unhex,
)

from starloom.operators.joins import lookup
from starloom.scratch import stage


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    carry: Sequence[Column | str] = (),
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept`` per row.

    Among byte-identical texts, ``keep`` selects the smallest or largest id. Only texts with a
    repeated hash are compared. Duplicates are combined map-side before that shuffle, and large
    groups are salted when the results are joined back to their rows.

    Null and empty texts are equal. Every row counts towards ``group_size``, and all rows of a group
    with the selected id are ``kept``. A null id is selected only if the group has no other id.
    """
    keep_id = {"smallest": F.min, "largest": F.max}[keep]("row.doc_id").alias("keep_id")
    group_size = count("*").alias("group_size")
    content = coalesce(col("text").cast("binary"), lit(b""))
    hashed = docs.select(
        struct("doc_id", *carry).alias("row"),
        content_hash(content).alias("hash"),
        content.alias("content"),
    )
    hash_groups = stage(
        hashed.groupBy("hash").agg(any_value("row").alias("row"), keep_id, group_size)
    )
    duplicate_hashes = stage(hash_groups.where(col("group_size") > 1).select("hash"))
    candidates = stage(lookup(hashed, duplicate_hashes, "hash", "left_semi"))
    content_groups = stage(
        candidates.groupBy("hash", "content").agg(keep_id, group_size)
    )
    verified = lookup(candidates, content_groups, ["hash", "content"], "inner").drop(
        "content"
    )
    result_columns = {
        "keep_id": col("keep_id"),
        "group_size": col("group_size"),
        "kept": col("row.doc_id").eqNullSafe(col("keep_id")),
    }
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    result = hash_groups.where(col("group_size") == 1).unionByName(verified)
    return result.select(row.alias("row")).select("row.*")

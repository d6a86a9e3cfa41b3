"""Identity audits: ids shared by several dimension members, and members with several ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from starloom.functions.text import KEY_SEPARATOR, is_blank_key, natural_key, normalized
from starloom.model import BLANK_ID, DIMENSIONS, MEMBER_KEY, Dimension
from starloom.operators.components import connected_components, link_by_shared_value
from starloom.operators.joins import lookup, lookup_all, union_all
from starloom.operators.typos import find_one_edit_pairs
from starloom.scratch import stage


def extract_member_keys(sales: DataFrame) -> DataFrame:
    """Return the ``member_id`` and ``natural_key`` for each decoded sale and dimension.

    Rows whose key fields are all blank do not identify a member and are excluded.
    """
    member_structs = (
        struct(
            lit(dimension.name).alias("dim_name"),
            col(dimension.id_column).alias("member_id"),
            natural_key(*dimension.key_fields).alias("natural_key"),
            lit(len(dimension.identity)).alias("parts"),
        )
        for dimension in DIMENSIONS
    )
    member_keys = sales.select("msg_offset", inline(array(*member_structs)))
    return member_keys.where(~is_blank_key(col("natural_key"), col("parts"))).drop(
        "parts"
    )


def find_reused_ids(sales: DataFrame) -> DataFrame:
    """Return the natural keys of ids that have more than one; ``is_latest`` flags the latest."""
    key_stats = stage(
        extract_member_keys(sales)
        .where(isnotnull("member_id"))
        .groupBy(*MEMBER_KEY, "natural_key")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    conflicts = (
        key_stats.groupBy(MEMBER_KEY)
        .agg(F.max("last_offset").alias("latest"), count("*").alias("keys"))
        .where(col("keys") > 1)
    )
    is_latest = (col("last_offset") == col("latest")).alias("is_latest")
    return lookup(key_stats, conflicts, MEMBER_KEY, "inner").select(
        *key_stats.columns, is_latest
    )


def find_separator_collisions(raw: DataFrame) -> DataFrame:
    """Find natural keys shared by different field values because a field contains the separator.

    Every colliding row has a separator in some field, so the scan is filtered to those rows.
    """

    def select_candidates(dimension: Dimension) -> DataFrame:
        fields = dimension.key_fields
        has_separator = reduce(
            or_, (col(field).contains(KEY_SEPARATOR) for field in fields)
        )
        return raw.where(has_separator).select(
            lit(dimension.name).alias("dim_name"),
            array(*map(normalized, fields)).alias("parts"),
        )

    return (
        union_all(select_candidates(dim) for dim in DIMENSIONS if len(dim.identity) > 1)
        .groupBy("dim_name", array_join("parts", KEY_SEPARATOR).alias("natural_key"))
        .agg(count_distinct("parts").alias("variants"), count("*").alias("sales"))
        .where(col("variants") > 1)
    )


def reconcile_registry(
    registry: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return mismatches between the key registry and the dimension tables.

    The ``problem`` is ``not_stored``, ``not_registered`` or ``overwritten`` (by another member).
    """
    shared_blank_dims = [
        dimension.name for dimension in dimensions if dimension.shares_blank
    ]
    in_scope = col("dim_name").isin([dimension.name for dimension in dimensions]) & ~(
        col("dim_name").isin(shared_blank_dims) & (col("member_id") == BLANK_ID)
    )
    registered = registry.select(
        *MEMBER_KEY, col("natural_key").alias("registry_key")
    ).where(in_scope)
    stored = union_all(
        df.select(
            lit(dimension.name).alias("dim_name"),
            col(dimension.id_column).alias("member_id"),
            natural_key(*dimension.identity).alias("stored_key"),
        )
        for dimension, df in dimensions.items()
    ).where(in_scope)
    # Use two joins because a full outer join cannot split a skewed id with many natural keys.
    unregistered = stored.join(
        registered.select(MEMBER_KEY).distinct(), MEMBER_KEY, "left_anti"
    )
    problem = (
        when(isnull("stored_key"), "not_stored")
        .when(isnull("registry_key"), "not_registered")
        .when(col("stored_key") != col("registry_key"), "overwritten")
    )
    key_pairs = union_all([lookup(registered, stored, MEMBER_KEY), unregistered])
    return key_pairs.withColumn("problem", problem).where(isnotnull("problem"))


def near_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return all pairs of stored customers whose emails are one edit apart, lower id first."""
    candidates = customers.select(
        "customer_id",
        normalized("email").alias("email_key"),
        array(normalized("first_name"), normalized("last_name")).alias("name"),
    ).where(col("email_key") != "")
    candidates = stage(candidates).select("email_key", struct("*").alias("person"))
    email_pairs = stage(
        find_one_edit_pairs(candidates.select(col("email_key").alias("text")))
    )

    # One email can map to many ids. Join the more frequent email of each pair last, on the side
    # that can be split across partitions, so neither join has a hot key in its lookup table.
    ordered = stage(
        _order_pairs_by_frequency(email_pairs, candidates.groupBy("email_key").count())
    )
    partial_pairs = lookup(candidates, ordered, "email_key", "inner").select(
        col("commoner").alias("email_key"), col("person").alias("partner")
    )
    pairs = lookup(candidates, partial_pairs, "email_key", "inner")
    low = least("person", "partner")
    high = greatest("person", "partner")
    return pairs.select(
        low["customer_id"].alias("customer_id"),
        high["customer_id"].alias("other_id"),
        low["email_key"].alias("email_key"),
        high["email_key"].alias("other_email_key"),
        (low["name"] == high["name"]).alias("same_name"),
    )


def _order_pairs_by_frequency(email_pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each pair's less frequent email as ``email_key`` and the other as ``commoner``."""
    lookups = [(counts.toDF(key, f"{key}_uses"), key) for key in ("text", "other_text")]
    sides = [
        struct(col(f"{key}_uses").alias("uses"), col(key).alias("text"))
        for _, key in lookups
    ]
    return lookup_all(email_pairs, lookups).select(
        least(*sides)["text"].alias("email_key"),
        greatest(*sides)["text"].alias("commoner"),
    )


def cluster_suppliers(raw: DataFrame) -> DataFrame:
    """Cluster supplier emails transitively by shared phone number, keyed by the minimum email."""
    contacts = stage(
        raw.select(
            normalized("supplier_email").alias("node"),
            nullif(regexp_replace("supplier_phone", "[^0-9]+", ""), lit("")).alias(
                "phone"
            ),
        )
        .distinct()
        .where(col("node") != "")
    )
    roots = connected_components(link_by_shared_value(contacts.dropna(), "phone"))
    # The root node has no row of its own, so the cluster size is this count plus one.
    sizes = roots.groupBy(col("root").alias("cluster_key")).agg(
        count("*").alias("others")
    )
    emails = contacts.select("node").distinct().join(roots, "node", "left")
    clustered = emails.select(
        col("node").alias("email_key"), coalesce("root", "node").alias("cluster_key")
    )
    return lookup(clustered, sizes, "cluster_key").select(
        "email_key",
        "cluster_key",
        (coalesce("others", lit(0)) + 1).alias("cluster_size"),
    )

"""Row count, constraint and foreign key checks for a loaded star schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from starloom.functions.numbers import sum_money
from starloom.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    MEMBER_KEY,
    Dimension,
    TableSpec,
)
from starloom.operators.joins import lookup, union_all
from starloom.scratch import stage
from starloom.sinks.star import Star


class OrphanError(ValueError):
    """A sale refers to a dimension or date row that does not exist."""


def dimension_counts(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return the name ``t`` and row ``count`` of each dimension table."""
    return union_all(
        df.agg(lit(dimension.table.name).alias("t"), count("*").alias("count"))
        for dimension, df in dimensions.items()
    )


def summarize_star_schema(star: Star) -> DataFrame:
    """Return row and placeholder counts for all seven tables, plus the fact table's revenue."""
    placeholder_count = count_if("is_placeholder").alias("placeholders")
    extra_aggs = {DIM_DATE: [], FACT_SALES: [sum_money("total_price").alias("revenue")]}
    return union_all(
        table.read().agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            *extra_aggs.get(spec, [placeholder_count]),
        )
        for spec, table in star.tables().items()
    ).fillna(0, ["placeholders"])


def find_constraint_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find stored values that violate database constraints, which Parquet does not enforce.

    Returns one row per table, ``row_id`` and column. The ``problem`` is ``too_long`` for an
    oversized string, ``missing`` for a null key, or ``repeated`` for a duplicate in a unique
    column. Duplicates are reported under their lowest row id.
    """
    violations = []
    for spec, df in tables.items():
        table_name = lit(spec.name).alias("table_name")
        row_id = col(spec.key).alias("row_id")
        checks = [_flag_violation(isnull(spec.key), spec.key, "missing")] + [
            _flag_violation(
                length(column.name) > column.max_length, column.name, "too_long"
            )
            for column in spec.columns
            if column.max_length
        ]
        violations.append(df.select(table_name, row_id, inline(array(*checks))))
        for name in (
            spec.key,
            *(column.name for column in spec.columns if column.unique),
        ):
            groups = df.where(isnotnull(name)).groupBy(name)
            uniqueness_checks = groups.agg(
                F.min(spec.key).alias("row_id"),
                _flag_violation(count("*") > 1, name, "repeated").alias("finding"),
            )
            violations.append(
                uniqueness_checks.select(table_name, "row_id", "finding.*")
            )
    return union_all(violations).where(isnotnull("problem"))


def _flag_violation(is_violated: Column, column_name: str, problem: str) -> Column:
    violation = struct(
        lit(column_name).alias("column_name"), lit(problem).alias("problem")
    )
    return when(is_violated, violation)


def find_missing_members(
    fact: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    dates: DataFrame | None = None,
) -> DataFrame:
    """Return foreign keys with no dimension row, along with their sale count and earliest sale.

    The fact table is aggregated by id before the join, so hot keys do not cause skew.
    """
    tables = _index_tables_by_name(dimensions, dates)
    stored_keys = union_all(
        df.select(lit(name).alias("dim_name"), col(f"{name}_id").alias("member_id"))
        for name, df in tables.items()
    )
    return count_sales_per_member(fact, tables).join(
        stored_keys, MEMBER_KEY, "left_anti"
    )


def count_sales_per_member(
    fact: DataFrame,
    dim_names: Iterable[str] = tuple(dimension.name for dimension in DIMENSIONS),
) -> DataFrame:
    """Return the ``sales`` count and earliest sale for each id in the given dimensions."""
    sales_by_member = _unpivot_foreign_keys(fact, dim_names).groupBy(MEMBER_KEY)
    return sales_by_member.agg(
        count("*").alias("sales"),
        F.min("sale_id").alias("first_sale_id"),
        F.min("created_at").alias("created_at"),
    )


def find_orphaned_sales(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], dates: DataFrame
) -> DataFrame:
    """Return one row per sale and unmatched foreign key.

    Sales rows are not shuffled as long as the set of missing ids is small.
    """
    missing = stage(find_missing_members(fact, dimensions, dates).select(MEMBER_KEY))
    keys = _unpivot_foreign_keys(fact, _index_tables_by_name(dimensions, dates)).drop(
        "created_at"
    )
    orphans = lookup(keys, missing, MEMBER_KEY, "left_semi")
    return orphans.select("sale_id", "dim_name", col("member_id").alias("missing_id"))


def verify_foreign_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], dates: DataFrame
) -> None:
    """Raise ``OrphanError`` if any non-null foreign key has no matching row."""
    missing = (
        find_missing_members(fact, dimensions, dates)
        .select(*MEMBER_KEY, "first_sale_id")
        .first()
    )
    if missing:
        raise OrphanError(
            f"sale {missing.first_sale_id} refers to {missing.dim_name} {missing.member_id}, "
            "which does not exist"
        )


def _index_tables_by_name(
    dimensions: Mapping[Dimension, DataFrame], dates: DataFrame | None
) -> dict[str, DataFrame]:
    tables = {dimension.name: df for dimension, df in dimensions.items()}
    return tables if dates is None else {**tables, "date": dates}


def _unpivot_foreign_keys(fact: DataFrame, dim_names: Iterable[str]) -> DataFrame:
    key_structs = (
        struct(lit(name).alias("dim_name"), col(f"{name}_id").alias("member_id"))
        for name in dim_names
    )
    keys = fact.select("sale_id", "created_at", inline(array(*key_structs)))
    return keys.where(isnotnull("member_id"))

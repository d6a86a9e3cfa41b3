"""A materialized summary of sales per month and store, refreshed incrementally per fact load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, trunc
from pyspark.sql.types import StructType

from starloom.files import Folder
from starloom.functions.dates import date_literal
from starloom.operators.facts import sales_totals, with_sale_date
from starloom.operators.joins import union_all
from starloom.operators.totals import add_up
from starloom.scratch import cached
from starloom.sinks.tables import Table

SUMMARY_SCHEMA = "store_id bigint, sales bigint, units bigint, revenue decimal(22,2), month_start date"
GROUP_KEYS = ("month_start", "store_id")


class MonthlySummary:
    """Monthly sales totals. Each refresh writes only the month partitions affected by its load.

    Reads use the latest version of each partition. A refresh is committed atomically under its
    load name, which is also used to detect and skip loads that were already applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = Table(spark, path, ["month_start"]).create(
            StructType.fromDDL(SUMMARY_SCHEMA)
        )

    def apply(self, fact_batch: DataFrame, dates: DataFrame, load: str) -> None:
        """Add one load's sales to the monthly totals; undated sales go to the null partition."""
        refreshes = self._table.loads()
        if load in (name.partition("-")[2] for name in refreshes):
            return
        month = trunc("sale_date", "month").alias("month_start")
        totals = (
            with_sale_date(fact_batch, dates)
            .groupBy(month, "store_id")
            .agg(*sales_totals())
        )
        with cached(totals) as batch_totals:
            # Collect just one value per month, to enable partition pruning in the scan.
            months = [
                row.month_start
                for row in batch_totals.select("month_start").distinct().collect()
            ]
            is_affected_month = col("month_start").isin(*map(date_literal, months))
            if None in months:
                is_affected_month |= isnull("month_start")
            merged_df = add_up(
                union_all([self.read().where(is_affected_month), batch_totals]),
                GROUP_KEYS,
            )
            self._table.append(merged_df, f"{len(refreshes):08d}-{load}")

    def read(self) -> DataFrame:
        table, latest_partitions = self._table, {}
        for refresh in table.loads():
            folder = Folder(self._spark, table.location(refresh))
            latest_partitions.update(
                {name: folder / name for name in folder.names() if "=" in name}
            )
        if latest_partitions:
            reader = self._spark.read.schema(table.schema).option(
                "basePath", table.location()
            )
            summary_df = reader.parquet(*latest_partitions.values())
        else:
            summary_df = table.read()
        return summary_df.select(*GROUP_KEYS, "sales", "units", "revenue")

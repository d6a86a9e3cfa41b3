"""Backfill and incrementally load raw sales directly into the star schema, bypassing the topic.

A backfill rejects no dimension rows. An incremental load quarantines those that exceed a limit and
adds a placeholder for any ID without a valid row. Both preserve referential integrity between the
fact table and its dimensions.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.audits.integrity import verify_foreign_keys
from starloom.model import DIMENSIONS, Dimension
from starloom.operators.cleanse import OnBadMeasure
from starloom.operators.dimensions import with_created_at
from starloom.operators.facts import build_fact_rows, get_max_id, build_new_date_rows
from starloom.operators.joins import union_all
from starloom.operators.keys import issue_ids
from starloom.operators.outline import NarrowSales, StarRows
from starloom.scratch import scratch_scope, stage
from starloom.session import run_concurrently
from starloom.sinks.ledger import FileLedger
from starloom.sinks.registry import KeyRegistry
from starloom.sinks.star import Star
from starloom.sources.landing import Landing


class FileLoader:
    """Loads raw sales into a star schema and maintains its key registry and file ledger."""

    def __init__(
        self,
        star: Star,
        load_time: datetime,
        policy: OnBadMeasure = OnBadMeasure.CUT_FILE,
    ):
        self.star = star.create(limits=False)
        self.load_time = load_time
        self.policy = policy
        self.registry = KeyRegistry(star.spark, f"{star.path}/registry").create()
        self._ledger = FileLedger(star.spark, f"{star.path}/files", job="load")

    def backfill(self, raw_df: DataFrame) -> None:
        """Rebuild the entire star schema from ``raw_df``, restarting all IDs at 1.

        Messages that were published with the old IDs must not be loaded into it afterwards.
        """
        star = self.star
        with scratch_scope(star.spark):
            narrow_sales = NarrowSales(raw_df, self.policy, limits=False)
            load, star_rows = run_concurrently(
                star.spark,
                [
                    lambda: self._ledger.start_over(narrow_sales.rows),
                    lambda: narrow_sales.star_rows(issue_ids),
                ],
            )

            def overwrite_dimension(dimension: Dimension) -> None:
                star.dimensions[dimension].replace(self._members(star_rows, dimension))

            run_concurrently(
                star.spark,
                [
                    lambda: star.dates.replace(
                        build_new_date_rows(star_rows.sales, ["sale_id"])
                    ),
                    lambda: self.registry.replace(star_rows.ids.keys),
                    lambda: star.rejected_rows.replace(star_rows.rejected()),
                    *(
                        partial(overwrite_dimension, dimension)
                        for dimension in DIMENSIONS
                    ),
                ],
            )
            star.fact.replace(
                build_fact_rows(star_rows.sales, star.dates.read(), self.load_time)
            )
            verify_foreign_keys(
                star.fact.read(), star.read_dimensions(), star.dates.read()
            )
            self._ledger.finish(narrow_sales.screening.file_counts(), load)

    def append_folder(self, landing_zone: Landing) -> list[str]:
        """Run ``append`` on the files in a landing zone."""
        with scratch_scope(self.star.spark):
            raw_df, files = landing_zone.scan_recent(
                self.star.spark, self._ledger.done()
            )
            return self.append(stage(raw_df), files)

    def append(self, raw_df: DataFrame, files: DataFrame | None = None) -> list[str]:
        """Load the unprocessed files in ``raw_df`` and return the names of the loads that ran."""
        loads = []
        with scratch_scope(self.star.spark):
            for load, batch_df in self._ledger.pending(raw_df, files):
                self._append_load(NarrowSales(batch_df, self.policy, limits=True), load)
                loads.append(load)
        return loads

    def _append_load(self, narrow_sales: NarrowSales, load: str) -> None:
        star = self.star
        assign_ids = partial(self.registry.extend, load=load, taken=self._ids_used())
        star_rows = narrow_sales.star_rows(
            assign_ids, get_max_id(star.fact.read(), "sale_id")
        )

        def upsert_dimension(dimension: Dimension) -> None:
            star.dimensions[dimension].merge(self._members(star_rows, dimension), load)

        def append_dates() -> None:
            star.dates.append(
                build_new_date_rows(star_rows.sales, ["sale_id"], star.dates.read()),
                load,
            )

        run_concurrently(
            star.spark,
            [
                append_dates,
                lambda: star.rejected_rows.append(star_rows.rejected(), load),
                lambda: star.refused_rows.append(star_rows.refused(), load),
                *(partial(upsert_dimension, dimension) for dimension in DIMENSIONS),
            ],
        )
        star.fact.append(
            build_fact_rows(star_rows.sales, star.dates.read(), self.load_time), load
        )
        self._ledger.finish(narrow_sales.screening.file_counts(), load)

    def _members(self, star_rows: StarRows, dimension: Dimension) -> DataFrame:
        """Return the dimension rows to write. Weights that overflow the target type become null."""
        target_schema = self.star.dimensions[dimension].schema
        cast_columns = {
            column.name: col(column.name).try_cast(target_schema[column.name].dataType)
            for column in dimension.attributes
            if column.feed_type
        }
        return with_created_at(
            star_rows.members(dimension).withColumns(cast_columns), self.load_time
        )

    def _ids_used(self) -> DataFrame:
        return union_all(
            df.select(
                lit(dim.name).alias("dim_name"), col(dim.id_column).alias("last_id")
            )
            for dim, df in self.star.read_dimensions().items()
        )

"""Load decoded sales into the star schema. Streaming jobs run these steps on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from starloom.functions.dates import parse_iso_date, utc_now
from starloom.model import DIMENSIONS, ID_COLUMNS, Dimension
from starloom.operators.dimensions import (
    refused_offers,
    with_created_at,
    get_latest_valid_records,
)
from starloom.operators.facts import build_fact_rows, build_new_date_rows
from starloom.operators.ordering import number_rows
from starloom.operators.planning import repartition_if_small
from starloom.scratch import cached
from starloom.session import run_concurrently
from starloom.sinks.star import Star
from starloom.sinks.tables import MANY_LOADS
from starloom.sources.messages import decode_sales

FACT_FIELDS = (*ID_COLUMNS, "sale_date_sql", "sale_quantity", "sale_total_price")


@dataclass(frozen=True)
class DimensionLoader:
    """Upserts dimensions and quarantines updates that violate a column limit.

    New members are timestamped with ``load_time``, which defaults to the time of their load.
    ``placeholders`` adds a placeholder row for ids whose updates were all rejected.
    ``count_offers`` tracks an update count per member, which is unchanged by a retry but
    increases when the topic is replayed.
    """

    star: Star
    dimensions: Sequence[Dimension] = DIMENSIONS
    load_time: datetime | None = None
    placeholders: bool = False
    count_offers: bool = False

    def load_messages(self, messages: DataFrame, load: str) -> None:
        """Decode and cache the messages, then upsert them into the dimensions."""
        fields = [
            field for dimension in self.dimensions for field in dimension.message_fields
        ]
        with cached(decode_sales(repartition_if_small(messages), fields)) as sales:
            self.load(sales, load)

    def load(self, sales: DataFrame, load: str, order_by_send: bool = False) -> None:
        """Upsert decoded sales, skipping tables that already contain ``load``.

        See ``get_latest_valid_records`` for how each member's record is selected.
        """
        run_concurrently(self.star.spark, self.writes(sales, load, order_by_send))

    def writes(
        self, sales: DataFrame, load: str, order_by_send: bool = False
    ) -> list[Callable]:
        """Return a load's independent write tasks: one per dimension and one for the quarantine."""
        load_time = self.load_time or utc_now()

        def upsert_dimension(dimension: Dimension) -> None:
            latest_df = get_latest_valid_records(
                sales, dimension, self.placeholders, order_by_send
            )
            updates_df = latest_df if self.count_offers else latest_df.drop("offers")
            self.star.dimensions[dimension].merge(
                with_created_at(updates_df, load_time), load
            )

        def quarantine_rejected_updates() -> None:
            self.star.refused_offers.merge(refused_offers(sales, self.dimensions), load)

        return [
            *(partial(upsert_dimension, dimension) for dimension in self.dimensions),
            quarantine_rejected_updates,
        ]


class FactLoader:
    """Appends decoded sales to the fact table after adding new dates to the date dimension.

    Each message with at least one id becomes one fact row. Its offset is stored with the row
    and used to deduplicate messages when the topic is replayed.
    """

    def __init__(self, star: Star, load_time: datetime | None = None):
        self.star = star
        self.load_time = load_time
        self._last_sale_id: int | None = None
        self._last_offset: int | None = None
        # Scan the full fact table once; after that, scan only the rows this loader appended.
        self._unscanned = star.fact.read()

    def load(self, sales: DataFrame, load: str) -> None:
        star = self.star
        if star.fact.holds(load):
            return
        self._catch_up()
        star.dates.compact(beyond=MANY_LOADS)
        star.fact.fold(beyond=MANY_LOADS)
        sales = self._not_stored(
            sales.where(coalesce(*ID_COLUMNS).isNotNull())
            .select(
                "msg_offset",
                *FACT_FIELDS,
                parse_iso_date("sale_date_sql").alias("sale_date"),
            )
            .drop("sale_date_sql")
        )
        order_by = ["msg_offset"]
        last_id = self._last_sale_id or 0
        numbered_df, _ = run_concurrently(
            star.spark,
            [
                lambda: number_rows(
                    sales.distinct(), "sale_id", order_by, after=last_id
                ),
                lambda: star.dates.append(
                    build_new_date_rows(sales, order_by, star.dates.read()), load
                ),
            ],
        )
        load_time = self.load_time or utc_now()
        star.fact.append(
            build_fact_rows(numbered_df, star.dates.read(), load_time, "msg_offset"),
            load,
        )
        self._unscanned = star.fact.read(load)

    def _catch_up(self) -> None:
        self._last_sale_id, self._last_offset = self._unscanned.agg(
            greatest(F.max("sale_id"), lit(self._last_sale_id)),
            greatest(F.max("msg_offset"), lit(self._last_offset)),
        ).first()

    def _not_stored(self, sales: DataFrame) -> DataFrame:
        """Filter out sales whose offsets are already loaded.

        The fact table is read only if the batch has offsets at or below the high-water mark.
        """
        if self._last_offset is None:
            return sales
        min_offset, max_offset = sales.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset is None or min_offset > self._last_offset:
            return sales
        existing_df = self.star.fact.read().where(
            col("msg_offset").between(min_offset, max_offset)
        )
        return sales.join(existing_df.select("msg_offset"), "msg_offset", "left_anti")

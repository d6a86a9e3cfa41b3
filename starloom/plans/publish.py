"""Publish raw sales as keyed JSON messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.functions.dates import utc_now
from starloom.functions.numbers import sum_or_zero
from starloom.operators.cleanse import (
    OnBadMeasure,
    SalesValidation,
    clean_sales,
    with_load_total,
)
from starloom.operators.keys import attach_ids
from starloom.operators.ordering import number_by_arrival_order
from starloom.operators.planning import get_batch_bytes
from starloom.scratch import scratch_scope, stage
from starloom.session import run_concurrently
from starloom.sinks.ledger import FileLedger
from starloom.sinks.registry import KeyRegistry
from starloom.sinks.tables import Table
from starloom.sources.landing import Landing
from starloom.sources.messages import encode_sales
from starloom.sources.topic import Topic

log = logging.getLogger(__name__)


class Publisher:
    """Publishes raw sales to a topic in size-limited loads.

    The ``state`` directory stores the key registry, quarantined rows and per-file row counts,
    so surrogate keys and send sequence numbers continue across loads and restarts. If it is a
    star schema's directory, this state is shared with that schema's file loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        state: str,
        policy: OnBadMeasure = OnBadMeasure.CUT_FILE,
    ):
        self.spark = spark
        self.topic = topic
        self.policy = policy
        self.registry = KeyRegistry(spark, f"{state}/registry").create()
        self.quarantine = Table(spark, f"{state}/quarantine/rows")
        self._ledger = FileLedger(spark, f"{state}/files", job="publish")

    def publish_folder(self, landing: Landing) -> None:
        """Publish the landing zone files that have not been published yet."""
        with scratch_scope(self.spark):
            raw_df, files = landing.scan_recent(self.spark, self._ledger.done())
            for load, batch_df in self._ledger.pending(
                raw_df, files, get_batch_bytes(self.spark)
            ):
                with scratch_scope(self.spark):
                    self._publish_load(stage(batch_df), load)

    def publish(self, raw_df: DataFrame) -> None:
        """Resume any failed load, then publish new files. ``raw_df`` must hold complete files."""
        with scratch_scope(self.spark):
            for load, batch_df in self._ledger.pending(
                raw_df, load_bytes=get_batch_bytes(self.spark)
            ):
                with scratch_scope(self.spark):
                    self._publish_load(batch_df, load)

    def report(self) -> DataFrame:
        """Return found, sent and lost row counts per file and in total.

        Truncated files also report their first invalid row.
        """
        processed_files = self._ledger.done()
        if processed_files is None:
            raise FileNotFoundError("no load has been published yet")
        return with_load_total(processed_files)

    def _publish_load(self, raw_df: DataFrame, load: str) -> None:
        validation = SalesValidation(raw_df, self.policy)
        ids, numbered_df, previously_sent, _ = run_concurrently(
            self.spark,
            [
                lambda: self.registry.extend(validation.read(), load),
                lambda: number_by_arrival_order(validation.kept()),
                self._sent_so_far,
                lambda: self.quarantine.append(validation.rejected(), load),
            ],
        )
        sequence_columns = {
            "run_no": lit(self._ledger.opened_at()),
            "send_no": col("seq") + previously_sent,
        }
        sales = attach_ids(
            numbered_df.withColumns(sequence_columns).drop("file_no", "seq"), ids
        )
        self.topic.publish(encode_sales(clean_sales(sales), utc_now()), load)
        self._log_load(self._ledger.finish(validation.file_counts(), load), load)

    def _sent_so_far(self) -> int:
        processed_files = self._ledger.done()
        return (
            0
            if processed_files is None
            else processed_files.agg(sum_or_zero("rows_sent")).first()[0]
        )

    def _log_load(self, file_counts: DataFrame, load: str) -> None:
        num_files, rows_sent, num_bad_files, rows_lost = file_counts.agg(
            count("*"),
            sum_or_zero("rows_sent"),
            count("first_bad_row_no"),
            F.sum("rows_lost"),
        ).first()
        level = logging.INFO if num_files else logging.WARNING
        report_path = self._ledger.location(load)
        log.log(
            level,
            "%d messages from %d files; each is listed in %s",
            rows_sent,
            num_files,
            report_path,
        )
        if num_bad_files:
            log.warning(
                "bad measures cost %d rows in %d files; see %s",
                rows_lost,
                num_bad_files,
                report_path,
            )

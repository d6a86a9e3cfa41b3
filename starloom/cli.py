"""Load wide sales records into a star schema, and check and report on it."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starloom.audits.integrity import (
    OrphanError,
    summarize_star_schema,
    verify_foreign_keys,
)
from starloom.functions.dates import utc_now
from starloom.model import CUSTOMER, PRODUCT, STAR_TABLES
from starloom.operators.cleanse import OnBadMeasure
from starloom.plans.database import DatabaseLoader, copy_star
from starloom.plans.load import FileLoader
from starloom.plans.publish import Publisher
from starloom.plans.upsert import DimensionLoader
from starloom.queries import discover_queries
from starloom.scratch import stage
from starloom.session import build_session
from starloom.sinks.catalog import list_columns, register_star
from starloom.sinks.database import Database
from starloom.sinks.star import Star
from starloom.sources.landing import SALES_FILES, Landing
from starloom.sources.tables import InputTables
from starloom.sources.topic import Topic, open_topic
from starloom.streaming import events, loads, totals
from starloom.streaming.publishing import watch_landing
from starloom.streaming.runner import StreamRun

# Read from the environment because command-line arguments are visible to other users on the host.
PASSWORD_VARIABLE = "STARLOOM_JDBC_PASSWORD"

# Maps each streaming output table to its job and the dimensions that job needs for lookups.
STREAM_CONSUMERS = {
    "decoded": (events.store_decoded, ()),
    "dead-letters": (events.store_dead_letters, ()),
    "without-retries": (events.store_without_retries, ()),
    "price-changes": (events.track_prices, (PRODUCT,)),
    "message-counts": (totals.hourly_message_counts, ()),
    "store-revenue": (totals.daily_store_revenue, ()),
    "country-revenue": (totals.country_revenue, (CUSTOMER, PRODUCT)),
    "visits": (totals.customer_visits, ()),
    "closed-hours": (totals.closed_hours, ()),
}


def create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the seven star schema tables if they do not exist, and list their columns."""
    register_star(Star(spark, args.star).create())
    return list_columns(spark)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a folder of CSV files and stream the messages into the dimensions."""
    star = Star(spark, args.star)
    publisher = _build_publisher(spark, args, state=args.star)
    stream_run = _build_stream_run(args, f"{args.star}/progress/dimensions")
    loads.load_csv_folder(_build_landing(args), publisher, star, stream_run)
    return summarize_star_schema(star)


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish new CSV files in a folder as keyed JSON messages."""
    publisher = _build_publisher(spark, args, args.state)
    if args.every:
        watch_landing(
            _build_landing(args),
            publisher,
            _build_stream_run(args, f"{args.state}/progress/files"),
        )
    else:
        publisher.publish_folder(_build_landing(args))
    return publisher.report().orderBy(desc("scope"), desc("rows_lost"), "file_name")


def consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the topic into the five dimensions, or into the full star schema."""
    topic = _open_topic_from_args(spark, args)
    star = Star(spark, args.star)
    # Each mode has its own checkpoint, so enabling facts later still processes the whole topic.
    job = "star" if args.with_facts else "dimensions"
    stream_run = _build_stream_run(args, f"{args.star}/progress/{job}")
    if args.with_facts:
        loads.stream_star(topic, star, stream_run)
    else:
        loads.stream_dimensions(topic, DimensionLoader(star), stream_run)
    return summarize_star_schema(star)


def consume_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create missing star schema tables in a database, and stream the topic into the dimensions."""
    database = _build_database(spark, args)
    for spec in STAR_TABLES:
        database.create_table(spec)
    topic = _open_topic_from_args(spark, args)
    loader = DatabaseLoader(database, args.state)
    loads.stream_to_database(
        topic, loader, _build_stream_run(args, f"{args.state}/progress/jdbc")
    )
    counts = [(spec.name, database.count(spec)) for spec in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def copy_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy all seven star schema tables into a database, quarantining rows it would reject."""
    return copy_star(
        InputTables(spark, args.star).star(), _build_database(spark, args), args.state
    )


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update an event or aggregate table from the topic."""
    job, required_dims = STREAM_CONSUMERS[args.table]
    if required_dims and not args.lookup_in:
        raise SystemExit(f"starloom: {args.table} needs --lookup-in")
    lookups = [
        InputTables(spark, args.lookup_in).dimension(dim) for dim in required_dims
    ]
    stream_run = _build_stream_run(args, f"{args.state}/progress/{args.table}")
    return job(
        _open_topic_from_args(spark, args),
        *lookups,
        f"{args.state}/{args.table}",
        stream_run,
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new CSV files in a folder directly into the full star schema."""
    star = Star(spark, args.star)
    loader = FileLoader(star, utc_now(), OnBadMeasure(args.on_bad_measure))
    if args.backfill:
        loader.backfill(stage(_build_landing(args).scan(spark)))
    else:
        loader.append_folder(_build_landing(args))
    return summarize_star_schema(star)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge pending changes into the dimensions for external readers. Stop all loads first."""
    star = Star(spark, args.star)
    for table in star.dimensions.values():
        table.compact()
    locations = [
        (spec.name, table.plain_location()) for spec, table in star.tables().items()
    ]
    return spark.createDataFrame(locations, "table_name string, parquet_folder string")


def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report row counts for the star schema, and fail on any foreign key violation."""
    star = Star(spark, args.star)
    verify_foreign_keys(star.fact.read(), star.read_dimensions(), star.dates.read())
    return summarize_star_schema(star)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the tables in the 'star' schema."""
    register_star(Star(spark, args.star))
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a folder of input tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _build_landing(args: Namespace) -> Landing:
    return Landing(args.csv_dir, args.pattern)


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, args.partitions)


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    properties = dict(setting.split("=", 1) for setting in args.jdbc_property)
    if PASSWORD_VARIABLE in os.environ:
        properties["password"] = os.environ[PASSWORD_VARIABLE]
    return Database(spark, args.jdbc_url, properties)


def _build_publisher(spark: SparkSession, args: Namespace, state: str) -> Publisher:
    return Publisher(
        spark,
        _open_topic_from_args(spark, args),
        state,
        OnBadMeasure(args.on_bad_measure),
    )


def _build_stream_run(args: Namespace, default_checkpoint: str) -> StreamRun:
    return StreamRun(
        args.checkpoint or default_checkpoint, getattr(args, "every", None)
    )


def _build_argument_specs() -> dict[str, dict]:
    csv_dir, broker, name = map(
        os.environ.get, ("CSV_DATA_DIR", "KAFKA_BROKER", "KAFKA_TOPIC")
    )
    topic = f"kafka://{broker}/{name}" if broker and name else None
    return {
        "--csv-dir": {
            "default": csv_dir,
            "required": not csv_dir,
            "help": "the landing folder",
        },
        "--pattern": {
            "default": SALES_FILES,
            "help": "names to read (default: %(default)s)",
        },
        "--on-bad-measure": {
            "choices": [policy.value for policy in OnBadMeasure],
            "default": OnBadMeasure.CUT_FILE.value,
            "help": "what a measure that is not a number costs (default: %(default)s)",
        },
        "--topic": {
            "default": topic,
            "required": not topic,
            "help": "kafka://host:port/name, or a folder that stands in for a topic",
        },
        "--partitions": {
            "type": int,
            "default": 1,
            "help": "of the topic (default: %(default)s)",
        },
        "--state": {
            "required": True,
            "help": "folder in which the job keeps its state",
        },
        "--star": {"required": True, "help": "folder of the star's tables"},
        "--checkpoint": {
            "help": "folder of the stream's progress; a new one rereads everything"
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every '30 seconds'",
        },
        "--with-facts": {
            "action": "store_true",
            "help": "also load the dates and the fact",
        },
        "--backfill": {
            "action": "store_true",
            "help": "replace the star and count ids from 1",
        },
        "--jdbc-url": {
            "required": True,
            "help": f"the password comes from ${PASSWORD_VARIABLE}",
        },
        "--jdbc-property": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
        "--data-dir": {
            "required": True,
            "help": "folder of the input tables, or of a star",
        },
        "--lookup-in": {
            "metavar": "STAR",
            "help": "folder of the stored customers and products",
        },
        "table": {"choices": STREAM_CONSUMERS},
        "statement": {"help": "such as 'SELECT count(*) FROM star.dim_customer'"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 100,
            "help": "rows to print (default: %(default)s)",
        },
    }


def build_parser() -> argparse.ArgumentParser:
    file_args = ("--csv-dir", "--pattern", "--on-bad-measure")
    stream_args = ("--topic", "--partitions", "--checkpoint", "--every")
    commands = {
        create: ("--star",),
        run: (*file_args, "--topic", "--partitions", "--checkpoint", "--star"),
        publish: (*file_args, *stream_args, "--state"),
        consume: (*stream_args, "--star", "--with-facts"),
        consume_jdbc: (*stream_args, "--state", "--jdbc-url", "--jdbc-property"),
        copy_jdbc: ("--star", "--state", "--jdbc-url", "--jdbc-property"),
        follow: ("table", *stream_args, "--state", "--lookup-in"),
        load: (*file_args, "--star", "--backfill"),
        compact: ("--star",),
        verify: ("--star",),
        sql: ("--star", "statement"),
        query: ("name", "--data-dir"),
    }
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_specs = _build_argument_specs()
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in (*arg_names, "--output", "--show"):
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, FileNotFoundError, OrphanError) as exc:
        raise SystemExit(f"starloom: {exc}") from exc
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.sinks.tables import MergeTable
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_SCALE_CONF, data_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def deferred_merges(monkeypatch) -> None:
    """Force small tables to use merge-on-read, as large tables do."""
    monkeypatch.setattr(MergeTable, "rewrite_below_bytes", 0)
    monkeypatch.setattr(MergeTable, "max_pending_share", 100)


@pytest.fixture
def eager_compaction(monkeypatch) -> None:
    """Make jobs compact their state as soon as it has two loads."""
    for module in (
        "plans.upsert",
        "sinks.registry",
        "streaming.events",
        "streaming.totals",
    ):
        monkeypatch.setattr(f"starloom.{module}.MANY_LOADS", 1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")

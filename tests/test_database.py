from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starloom.model import DIM_DATE, FACT_SALES, STAR_TABLES, STORE
from starloom.sinks.database import Database, embedded_database
from starloom.sinks.tables import Table
from tests.support import make_df, messages, values

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded:
        yield embedded


def stores(spark, *rows: dict):
    return make_df(spark, list(rows), STORE.table.schema())


def test_late_batch_does_not_overwrite_newer_rows(spark, database, tmp_path):
    database.create_table(STORE.table)
    for offsets in ([9, -5], [-3, -4, 0], [8, -9, 2**40]):
        batch_df = stores(
            spark, *({"store_id": n, "name": str(o)} for n, o in enumerate(offsets))
        )
        versioned_df = batch_df.withColumn("offset", col("name").cast("long"))
        database.upsert(versioned_df, STORE.table, newest_by=["offset"])
    stored = values(database.read(STORE.table), "store_id", "name")
    assert stored == [(0, "9"), (1, "-4"), (2, str(2**40))]


def test_upsert_deduplicates_rows_staged_by_task_retry(spark, database):
    database.create_table(STORE.table)
    database.upsert(stores(spark, {"store_id": 1}, {"store_id": 1}), STORE.table)
    assert database.count(STORE.table) == 1


def test_read_partitions_are_balanced_despite_outlier_ids(spark, database):
    ids = [*range(11), 2**50]
    database.create_table(STORE.table)
    database.upsert(stores(spark, *({"store_id": n} for n in ids)), STORE.table)
    df = replace(database, connections=3, rows_per_connection=1).read(STORE.table)
    assert values(df, "store_id") == ids
    assert values(df.groupBy(spark_partition_id()).count(), "count") == [4, 4, 4]


def test_database_enforces_fact_table_foreign_keys(spark, database):
    for spec in STAR_TABLES * 2:
        database.create_table(spec)
    sale = make_df(spark, [{"sale_id": 1, "store_id": 1}], FACT_SALES.schema())
    with pytest.raises(Exception, match="foreign key"):
        database.upsert(sale, FACT_SALES)
    database.upsert(stores(spark, {"store_id": 1}), STORE.table)
    database.upsert(sale, FACT_SALES)
    assert database.count(FACT_SALES) == 1


def test_reads_connection_settings_from_session_and_hides_password_in_repr(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # Dummy connection settings.
    session.conf.set("spark.starloom.jdbc.url", "jdbc:postgresql://db.example/shop")
    session.conf.set("spark.starloom.jdbc.password", "not-a-real-password")
    database = Database.from_settings(session)
    assert database.properties == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(database)

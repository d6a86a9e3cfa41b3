"""JDBC sink for relational tables with primary keys.

Spark's JDBC writer only supports inserts. To upsert, all tasks insert into a staging table, which
is then applied with one ``MERGE`` inside the database, in a single transaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lpad, zeroifnull
from pyspark.sql.types import StringType, TimestampNTZType

from starloom.model import CREATED_AT, ColumnSpec, TableSpec

SETTINGS_PREFIX = "spark.starloom.jdbc."

# An order-preserving string encoding of up to three integers.
VERSION = ColumnSpec("version", StringType(), max_length=48)


@dataclass(frozen=True)
class Database:
    """A schema in a database that supports SQL ``MERGE``, such as PostgreSQL 15 or Derby.

    ``properties`` are JDBC connection properties such as ``user`` and ``password``. At most
    ``connections`` tasks read or write a table at a time.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "star"
    connections: int = 8
    rows_per_connection: int = 50_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database that ``spark.starloom.jdbc.url`` names, if it is set.

        Other settings with that prefix, such as ``spark.starloom.jdbc.user``, are its properties.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    def create_table(self, spec: TableSpec) -> None:
        """Create the schema and table if missing, including key constraints and length limits."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema = normalize_case(self.schema)
            table = normalize_case(spec.name)
            with closing(metadata.getSchemas(None, schema)) as result_set:
                has_schema = result_set.next()
            with closing(metadata.getTables(None, schema, table, None)) as result_set:
                if result_set.next():
                    return
        if not has_schema:
            self._execute(f"CREATE SCHEMA {self.schema}")
        clauses = [self._column_definitions(spec), f'PRIMARY KEY ("{spec.key}")']
        clauses += [
            f'UNIQUE ("{column.name}")' for column in spec.columns if column.unique
        ]
        foreign_keys = [column for column in spec.columns if column.points_to]
        clauses += [
            f'FOREIGN KEY ("{c.name}") REFERENCES {self.schema}.{c.points_to}'
            for c in foreign_keys
        ]
        self._execute(f"CREATE TABLE {self._name(spec)} ({', '.join(clauses)})")
        for column in foreign_keys:
            index = f"{spec.name}_by_{column.name}"
            self._execute(
                f'CREATE INDEX {index} ON {self._name(spec)} ("{column.name}")'
            )

    def upsert(
        self, df: DataFrame, spec: TableSpec, newest_by: Sequence[str] = ()
    ) -> None:
        """Upsert ``df``, which must have one row per key. Updates preserve ``created_at``.

        With ``newest_by``, those columns form a version, and a row is applied only if it is newer
        than the last one applied. Versions live in a separate table to avoid altering the target.
        """
        # Derby rejects the way Spark binds a null string, so nulls are staged as a random token.
        null_token = uuid.uuid4().hex
        staging_spec = spec
        targets = [spec]
        if newest_by:
            df = df.withColumn(VERSION.name, _encode_sort_key(newest_by))
            staging_spec = TableSpec(spec.name, (*spec.columns, VERSION))
            targets.append(
                TableSpec(f"{spec.name}_versions", (spec.columns[0], VERSION))
            )
            self.create_table(targets[-1])
        with ExitStack() as stack:
            staging = stack.enter_context(
                self._staging_table(staging_spec, len(null_token))
            )
            writer = df.select(staging_spec.column_names).fillna(null_token).write
            writer.options(numPartitions=self.connections, batchsize=10_000).jdbc(
                self.url, staging, "append", dict(self.properties)
            )
            # Deduplicate: a task lost just after its commit is retried and inserts its rows twice.
            if self._number(
                f'SELECT COUNT(*) - COUNT(DISTINCT "{spec.key}") FROM {staging}'
            ):
                raw_staging = staging
                staging = stack.enter_context(
                    self._staging_table(staging_spec, len(null_token))
                )
                self._execute(
                    f"INSERT INTO {staging} SELECT DISTINCT * FROM {raw_staging}"
                )
            self._execute(
                *(
                    self._stale_rows_statement(staging, version_spec)
                    for version_spec in targets[1:]
                ),
                *(
                    self._merge_statement(staging, target, null_token)
                    for target in targets
                ),
            )

    def count(self, spec: TableSpec) -> int:
        return self._number(f"SELECT COUNT(*) FROM {self._name(spec)}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table in key-range partitions of equal row count. Every action re-reads it."""
        key = f'"{spec.key}"'
        row_count = self.count(spec)
        num_partitions = min(
            self.connections,
            row_count // self.rows_per_connection + 1,
            max(row_count, 1),
        )
        bounds = [
            self._number(
                f"SELECT {key} FROM {self._name(spec)} ORDER BY {key} "
                f"OFFSET {row_count * i // num_partitions} ROWS FETCH FIRST 1 ROWS ONLY"
            )
            for i in range(1, num_partitions)
        ]
        lower = ["1 = 1", *(f"{key} >= {bound}" for bound in bounds)]
        upper = [*(f"{key} < {bound}" for bound in bounds), "1 = 1"]
        return self.spark.read.options(preferTimestampNTZ=True, fetchsize=10_000).jdbc(
            self.url,
            self._name(spec),
            predicates=[f"{low} AND {high}" for low, high in zip(lower, upper)],
            properties=dict(self.properties),
        )

    @contextmanager
    def _staging_table(self, spec: TableSpec, extra_length: int) -> Iterator[str]:
        name = f"{self.schema}.staging_{uuid.uuid4().hex}"
        self._execute(
            f"CREATE TABLE {name} ({self._column_definitions(spec, extra_length)})"
        )
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _stale_rows_statement(self, staging: str, version_spec: TableSpec) -> str:
        key = f'"{version_spec.key}"'
        version = f'"{VERSION.name}"'
        return (
            f"DELETE FROM {staging} WHERE {version} <= "
            f"(SELECT v.{version} FROM {self._name(version_spec)} v WHERE v.{key} = {staging}.{key})"
        )

    def _merge_statement(self, staging: str, spec: TableSpec, null_token: str) -> str:
        values = {}
        for column in spec.columns:
            name = f'"{column.name}"'
            values[name] = (
                f"NULLIF(s.{name}, '{null_token}')"
                if column.max_length
                else f"s.{name}"
            )
        immutable_cols = (f'"{spec.key}"', f'"{CREATED_AT.name}"')
        updates = (
            f"{name} = {value}"
            for name, value in values.items()
            if name not in immutable_cols
        )
        return (
            f'MERGE INTO {self._name(spec)} t USING {staging} s ON t."{spec.key}" = s."{spec.key}" '
            f"WHEN MATCHED THEN UPDATE SET {', '.join(updates)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(values)}) "
            f"VALUES ({', '.join(values.values())})"
        )

    def _column_definitions(self, spec: TableSpec, extra_length: int = 0) -> str:
        # Length limits are in code points. Derby counts UTF-16 code units, up to two per code point.
        units_per_char = 2 if self.url.startswith("jdbc:derby:") else 1

        def to_sql_type(column: ColumnSpec) -> str:
            if column.max_length:
                return f"VARCHAR({column.max_length * units_per_char + extra_length})"
            if column.type == TimestampNTZType():
                return "TIMESTAMP"
            return column.type.simpleString().upper()

        return ", ".join(
            f'"{column.name}" {to_sql_type(column)}' for column in spec.columns
        )

    def _name(self, spec: TableSpec) -> str:
        return f"{self.schema}.{spec.name}"

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _number(self, sql: str) -> int:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return result_set.getLong(1)

    def _connect(self):
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Make a driver class from --jars or --packages visible to DriverManager.
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        jdbc_properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        )


def _encode_sort_key(columns: Sequence[str]) -> Column:
    """Encode signed integers as order-preserving, fixed-width hexadecimal. Nulls sort first."""
    unsigned = (zeroifnull(col(name).bitwiseXOR(-(2**63))) for name in columns)
    return concat(*(lpad(F.hex(value), 16, "0") for value in unsigned))


@contextmanager
def open_database(
    spark: SparkSession, given: Database | None = None
) -> Iterator[Database]:
    """Yield ``given``, falling back to the session's configured database, then an embedded one."""
    with ExitStack() as stack:
        database = given or Database.from_settings(spark)
        yield database or stack.enter_context(embedded_database(spark))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. It is process-local, so it needs local mode."""
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("executors cannot reach an embedded database; pass a JDBC URL")
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")

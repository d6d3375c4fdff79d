"""Read and write relational database tables over JDBC."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comeback.schema import create_empty_df
from comeback.workspace import is_local_mode, generate_unique_name

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.comeback.jdbc."
LOAD_ATTEMPTS = 3
MAX_KEY_BYTES = 750

_DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `repr` omits the URL and properties to keep them out of logs."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by `spark.comeback.jdbc.url`, or None if it is unset.

        Under the same prefix, `maxConnections` caps parallelism and other keys are JDBC properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        max_connections = int(settings.pop("maxConnections", cls.max_connections))
        return (
            cls(settings.pop("url"), settings, max_connections)
            if "url" in settings
            else None
        )


def execute(spark: SparkSession, database: Database, statement: str) -> None:
    """Execute a statement that returns no rows in its own transaction."""
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()


def _quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
    return dialect.quoteIdentifier(column)


def create_table(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    key: str | None = None,
) -> None:
    """Create an empty table, mapping `schema` to native database types. It must not exist yet.

    The string column `key` is limited to `MAX_KEY_BYTES` and indexed for range scans.
    """
    writer = create_empty_df(spark, schema).write
    if key:
        writer = writer.option(
            "createTableColumnTypes", f"{key} VARCHAR({MAX_KEY_BYTES})"
        )
    writer.jdbc(database.url, table, "error", dict(database.properties))
    if key:
        column = _quote_identifier(spark, database, key)
        execute(
            spark,
            database,
            f"CREATE INDEX {generate_unique_name('key')} ON {table} ({column})",
        )


def _count_rows(spark: SparkSession, database: Database, table: str) -> int:
    return read_table(
        spark, database, f"(SELECT COUNT(*) AS n FROM {table}) counted"
    ).first()[0]


def _stage(rows: DataFrame, database: Database, table: str) -> None:
    writer = rows.write.options(
        numPartitions=database.max_connections, batchsize=10_000
    )
    writer.jdbc(database.url, table, "append", dict(database.properties))


def append_rows(rows: DataFrame, database: Database, table: str) -> None:
    """Atomically append `rows` to an existing table exactly once, matching columns by position.

    A task that fails just after committing is retried and inserts duplicates. Tasks therefore
    write to a staging table, which is copied into `table` in one statement if its row count
    matches. Otherwise the load is retried.
    """
    spark = rows.sparkSession
    rows = rows.toDF(*read_table(spark, database, table).columns)
    expected_count = rows.count()
    for _ in range(LOAD_ATTEMPTS):
        staging_table = f"{table}_{uuid4().hex[:12]}"
        create_table(spark, database, staging_table, rows.schema)
        try:
            _stage(rows, database, staging_table)
            staged_count = _count_rows(spark, database, staging_table)
            if staged_count == expected_count:
                execute(
                    spark,
                    database,
                    f"INSERT INTO {table} SELECT * FROM {staging_table}",
                )
                return
            logger.warning(
                "Staged %d rows for %s instead of %d",
                staged_count,
                table,
                expected_count,
            )
        finally:
            execute(spark, database, f"DROP TABLE {staging_table}")
    raise RuntimeError(
        f"Could not stage exactly {expected_count} rows for {table}; it is unchanged"
    )


def read_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a whole table.

    With `split_by`, a VARCHAR column of mostly hexadecimal identifiers, the read is partitioned
    into `max_connections` range scans, which can use an index. The outer ranges are unbounded and
    the first also includes nulls, so every row is read by exactly one task.
    """
    predicates = None
    num_partitions = min(database.max_connections, 256)
    if split_by and num_partitions > 1:
        column = _quote_identifier(spark, database, split_by)
        bounds = [
            f"'{256 * i // num_partitions:02x}'" for i in range(1, num_partitions)
        ]
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
    properties = dict(database.properties)
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=properties
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for trial runs, and drop it on exit.

    It does not listen on a port, so tasks can only reach it in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database: set {SETTINGS_PREFIX}url"
        )
    url = f"jdbc:derby:memory:{generate_unique_name('trial')}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop by raising an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise

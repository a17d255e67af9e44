"""Relational serving tables over JDBC.

Spark's JDBC writer commits per task, so readers can see a partial load, and a task that is
retried after its commit inserts duplicate rows. Executors therefore write to a staging table, and
a single database transaction copies one row per key to the target table.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cabtally.session import is_local

# Spark config key for the JDBC URL of the serving database used by the bundled queries.
SERVING_URL_SETTING = "spark.cabtally.serving.url"

_EMBEDDED_URL = "jdbc:derby:memory:cabtally;create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def create_if_absent(self, template_df: DataFrame, table: str) -> None:
        """Create an empty table with the schema of ``template_df`` if it does not exist."""
        self._write(template_df.limit(0), table, "ignore")

    def replace(self, df: DataFrame, table: str, key: Sequence[str]) -> int:
        """Atomically overwrite the table with ``df``, unique on ``key``; return the row count.

        Exact duplicates from task retries are dropped; conflicting rows for a key raise ValueError.
        If the schema is unchanged, the table keeps its grants and indexes. Otherwise it is
        recreated, in the same transaction if the database supports transactional DDL.
        """
        self.create_if_absent(df, table)
        schema_matches = self.read(df.sparkSession, table).dtypes == df.dtypes
        with self._staged(df, table) as (connection, staging):
            if schema_matches:
                _execute(connection, f"DELETE FROM {table}")
            else:
                _execute(connection, f"DROP TABLE {table}")
                schema_query = f"SELECT * FROM {staging} WITH NO DATA"
                _execute(connection, f"CREATE TABLE {table} AS {schema_query}")
            has_unique_keys = _is_unique(connection, staging, key)
            projection = "*" if has_unique_keys else "DISTINCT *"
            row_count = _execute(
                connection, f"INSERT INTO {table} SELECT {projection} FROM {staging}"
            )
            if not has_unique_keys and not _is_unique(connection, table, key):
                raise ValueError(
                    f"Different rows for {table} share their {', '.join(key)}"
                )
            return row_count

    def append_missing(self, df: DataFrame, table: str, key: str) -> int:
        """Atomically insert rows whose ``key`` is not in an existing table; return their count."""
        with self._staged(df, table) as (connection, staging):
            quoted = {name: _quote_identifier(connection, name) for name in df.columns}
            return _execute(
                connection,
                f"INSERT INTO {table} ({', '.join(quoted.values())}) "
                f"SELECT DISTINCT * FROM {staging} offered WHERE NOT EXISTS "
                f"(SELECT 1 FROM {table} held WHERE held.{quoted[key]} = offered.{quoted[key]})",
            )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table, mode=mode, properties=dict(self.properties))

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[tuple[object, str]]:
        """Load ``df`` into a staging table, run the block in a transaction, then drop the table."""
        staging = unique_table_name(table)
        self._write(df.limit(0), staging, "error")
        with closing(self._connect(df.sparkSession)) as connection:
            connection.setAutoCommit(False)
            try:
                self._write(df, staging, "append")
                yield connection, staging
                connection.commit()
            finally:
                connection.rollback()
                _execute(connection, f"DROP TABLE {staging}")
                connection.commit()

    def _connect(self, spark: SparkSession):
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)


def get_serving_database(spark: SparkSession) -> Database:
    """Return the configured serving database, falling back to embedded in-memory Derby.

    Executors in other processes cannot reach the embedded database, so a cluster must set a URL.
    """
    url = spark.conf.get(SERVING_URL_SETTING, None)
    if url:
        return Database(url)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SERVING_URL_SETTING} to a database that every executor can reach"
        )
    # Prevent Derby from leaving a log file in the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return Database(_EMBEDDED_URL)


def unique_table_name(prefix: str) -> str:
    """Return a table name with a random suffix to avoid collisions between jobs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _quote_identifier(connection, column: str) -> str:
    """Quote a column name as Spark does, so the database does not case-fold it."""
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"


def _is_unique(connection, table: str, key: Sequence[str]) -> bool:
    columns = ", ".join(_quote_identifier(connection, name) for name in key)
    duplicates_query = f"SELECT 1 FROM {table} GROUP BY {columns} HAVING COUNT(*) > 1"
    with closing(connection.createStatement()) as cursor:
        return not cursor.executeQuery(duplicates_query).next()


def _execute(connection, statement: str) -> int:
    with closing(connection.createStatement()) as cursor:
        return cursor.executeUpdate(statement)

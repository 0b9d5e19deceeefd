"""JDBC sinks. The database's JDBC driver must be on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, sha2, to_json, unix_micros

from tideline.functions.columns import Keys, column, normalize_keys, quoted
from tideline.sinks.base import BatchSink

# SQLSTATE codes for a missing table: ODBC and MySQL, PostgreSQL, Derby (table and schema), DB2.
_TABLE_NOT_FOUND_SQLSTATES = {"42S02", "42P01", "42X05", "42Y07", "42704"}

# Databases cannot index unbounded text, so index a hash of the key instead.
KEY_DIGEST_COL = "key_digest"
# Distinguishes duplicate staging rows written when a task is retried after committing.
_COPY_ID_COL = "copy_id"
_RANDOM_UUID_SQL = "reflect('java.util.UUID', 'randomUUID')"
# Column metadata key under which Spark records bounded string types, such as varchar(255).
_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# Without a binary collation, MySQL treats "The" and "the" as the same key.
_MYSQL_TABLE_OPTIONS = "CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of write connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    rows_per_insert: int = 10_000

    @property
    def is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    def quote(self, name: str) -> str:
        quote_char = "`" if self.is_mysql else '"'
        return quote_char + name.replace(quote_char, 2 * quote_char) + quote_char

    def read(
        self, spark: SparkSession, table: str, **partition_options: Any
    ) -> DataFrame:
        """Read a table. For large tables, pass Spark's JDBC partitioning options."""
        return spark.read.options(**partition_options).jdbc(
            self.url, table, properties=dict(self.properties)
        )

    def per_connection(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to one partition per connection.

        On its own, ``write`` coalesces partitions, which also limits upstream parallelism.
        """
        return df.repartition(self.connections)

    def write(self, df: DataFrame, table: str, mode: str, **options: Any) -> None:
        """Write ``df`` from the executors in batches. Spark creates the table if it is missing."""
        if self.is_mysql:
            options = {"createTableOptions": _MYSQL_TABLE_OPTIONS, **options}
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.rows_per_insert
        )
        writer.options(**options).jdbc(self.url, table, mode, dict(self.properties))

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def has_table(self, spark: SparkSession, table: str) -> bool:
        try:
            self.execute(spark, f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                raise
            return False
        return True

    def upsert_statements(
        self, target: str, source: str, keys: Sequence[str], columns: Sequence[str]
    ) -> list[str]:
        """Build the SQL to upsert staged rows from ``source`` into ``target`` on ``keys``."""
        value_cols = [self.quote(name) for name in columns if name not in keys]
        keys, columns = [self.quote(name) for name in keys], [
            self.quote(name) for name in columns
        ]
        digest_col = self.quote(KEY_DIGEST_COL)
        copy_id_col = self.quote(_COPY_ID_COL)
        insert_sql = (
            f"INSERT INTO {target} ({', '.join(columns)})"
            f" SELECT {', '.join(f's.{name}' for name in columns)} FROM {source} s"
        )
        if self.is_mysql:
            assignments = ", ".join(f"{name} = s.{name}" for name in value_cols)
            return [f"{insert_sql} ON DUPLICATE KEY UPDATE {assignments}"]
        duplicate_condition = (
            f"t.{digest_col} = s.{digest_col} AND t.{copy_id_col} < s.{copy_id_col}"
        )
        insert_sql += (
            f" WHERE NOT EXISTS (SELECT 1 FROM {source} t WHERE {duplicate_condition})"
        )
        if self.url.startswith("jdbc:postgresql:"):
            assignments = ", ".join(f"{name} = EXCLUDED.{name}" for name in value_cols)
            return [
                f"{insert_sql} ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {assignments}"
            ]
        join_condition = " AND ".join(f"{target}.{name} = s.{name}" for name in keys)
        delete_condition = f"EXISTS (SELECT 1 FROM {source} s WHERE {join_condition})"
        return [f"DELETE FROM {target} WHERE {delete_condition}", insert_sql]

    def _connect(self, spark: SparkSession) -> Any:
        """Connect via Spark's connection factory, which also finds drivers added with --packages."""
        jvm = spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.properties))
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.createConnectionFactory(options).apply(-1)


class JdbcSnapshot(BatchSink):
    """Overwrite a table with the latest batch, which is the full result in complete mode.

    ``truncate`` preserves the table's keys, indexes and grants, if the database supports it.
    """

    def __init__(
        self, spark: SparkSession, database: Database, table: str, truncate: bool = True
    ):
        self.spark = spark
        self.database = database
        self.table = table
        self.truncate = truncate

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        repartitioned_df = self.database.per_connection(batch_df)
        self.database.write(
            repartitioned_df, self.table, "overwrite", truncate=self.truncate
        )

    def read(self, **partition_options: Any) -> DataFrame:
        return self.database.read(self.spark, self.table, **partition_options)


class JdbcUpsert(BatchSink):
    """Upsert each batch into a table, matching rows on ``keys``.

    Executors load ``<table>_staging`` in parallel, then a single transaction merges it into the
    target, so batch writes are atomic and idempotent.

    Tables created by this sink accept unbounded text and have a unique index on ``key_digest``.
    Existing tables without that column are matched directly on ``keys``, using their own types.
    """

    def __init__(self, spark: SparkSession, database: Database, table: str, keys: Keys):
        self.spark = spark
        self.database = database
        self.table = table
        self.staging = f"{table}_staging"
        self.keys = normalize_keys(keys)

    def load(self, df: DataFrame) -> None:
        """Create the table if it is missing, and seed it with ``df`` only if it is empty."""
        self._create_if_missing(df)
        if self.read().isEmpty():
            self._merge(df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._create_if_missing(batch_df)
        self._merge(batch_df)

    def read(self) -> DataFrame:
        """Read the table, in 16 partitions by digest prefix if it has a key digest column."""
        df = self.database.read(self.spark, self.table)
        if KEY_DIGEST_COL not in df.columns:
            return df
        predicates = [
            f"{self.database.quote(KEY_DIGEST_COL)} LIKE '{digit:x}%'"
            for digit in range(16)
        ]
        url = self.database.url
        properties = dict(self.database.properties)
        df = self.spark.read.jdbc(
            url, self.table, predicates=predicates, properties=properties
        )
        return df.drop(KEY_DIGEST_COL)

    def _merge(self, df: DataFrame) -> None:
        target_schema = self.database.read(self.spark, self.table).schema
        staging_df = self.database.per_connection(self._with_digest(df))
        staging_df = staging_df.withColumn(_COPY_ID_COL, expr(_RANDOM_UUID_SQL))
        varchar_types = {
            f.name: f.metadata[_VARCHAR_METADATA_KEY]
            for f in target_schema
            if _VARCHAR_METADATA_KEY in f.metadata
        }
        varchar_types = {
            name: sql_type
            for name, sql_type in varchar_types.items()
            if name in df.columns
        }
        self._store(
            staging_df,
            self.staging,
            "overwrite",
            varchar_types | {_COPY_ID_COL: "VARCHAR(36)"},
        )
        self._index_digests(self.staging, "INDEX")
        keys = [KEY_DIGEST_COL] if KEY_DIGEST_COL in target_schema.names else self.keys
        columns = list(dict.fromkeys([*df.columns, *keys]))
        statements = self.database.upsert_statements(
            self.table, self.staging, keys, columns
        )
        self.database.execute(self.spark, *statements)

    def _create_if_missing(self, df: DataFrame) -> None:
        if not self.database.has_table(self.spark, self.table):
            self._store(self._with_digest(df).limit(0), self.table, "errorifexists", {})
            self._index_digests(self.table, "UNIQUE INDEX")

    def _with_digest(self, df: DataFrame) -> DataFrame:
        # Hash timestamps as epoch microseconds; their string form depends on the session time zone.
        timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
        key_cols = [
            unix_micros(column(k)) if k in timestamp_cols else column(k)
            for k in self.keys
        ]
        key_json = to_json(array(*(key_col.cast("string") for key_col in key_cols)))
        return df.withColumn(KEY_DIGEST_COL, sha2(key_json, 256))

    def _index_digests(self, table: str, index_type: str) -> None:
        index_name = f"{table.rpartition('.')[2]}_key"
        digest_col = self.database.quote(KEY_DIGEST_COL)
        self.database.execute(
            self.spark, f"CREATE {index_type} {index_name} ON {table} ({digest_col})"
        )

    def _store(
        self, df: DataFrame, table: str, mode: str, type_overrides: Mapping[str, str]
    ) -> None:
        column_defs = {**type_overrides, KEY_DIGEST_COL: "VARCHAR(64)"}.items()
        column_types = ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in column_defs
        )
        self.database.write(df, table, mode, createTableColumnTypes=column_types)

"""Read and write relational database tables over JDBC."""

import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, reflect, when

from rentspark.functions.numbers import is_finite
from rentspark.schemas import conform_to_schema
from rentspark.session import ConfigurationError

# JDBC URL sources, in order of precedence. The URL contains credentials, so it is never hard-coded.
URL_SETTING = "spark.rentspark.database.url"
URL_ENV_VAR = "JDBC_DATABASE_URL"

MAX_CONNECTIONS = 18

_JDBC_BATCH_SIZE = "10000"
_TEXT_KEY_TYPE = "VARCHAR(64)"


@dataclass(frozen=True)
class Database:
    """JDBC client that uses at most MAX_CONNECTIONS connections, provided reads and writes run sequentially."""

    spark: SparkSession
    url: str = field(repr=False)

    @classmethod
    def from_configuration(cls, spark: SparkSession) -> "Database":
        """Create a client from the JDBC URL in the session config or the environment."""
        url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_ENV_VAR)
        if not url:
            raise ConfigurationError(
                f"no database is configured: set {URL_SETTING} or {URL_ENV_VAR} to a JDBC url"
            )
        return cls(spark, url)

    def columns(self, table: str) -> dict[str, str]:
        """Return the table's column names and Spark types, as reported by the database."""
        return dict(self.spark.read.jdbc(self.url, table).dtypes)

    def id_range(self, table: str, column: str) -> tuple[int, int]:
        """Return the minimum and maximum of an integer column, or (0, 0) for an empty table."""
        bounds_query = f'(SELECT MIN("{column}") AS lowest, MAX("{column}") AS highest FROM {table}) bounds'
        min_id, max_id = self.spark.read.jdbc(self.url, bounds_query).first()
        return min_id or 0, max_id or 0

    def read(
        self, table: str, partition_column: str, bounds: tuple[int, int]
    ) -> DataFrame:
        """Read the table in parallel, partitioned on an integer column. `bounds` sets the stride, not a row filter."""
        reader = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        return reader.jdbc(
            self.url, table, partition_column, *bounds, self._connections
        )

    def create(self, table: str, df: DataFrame, index_columns: Sequence[str]) -> None:
        """Create a table from `df`, with an index on `index_columns`."""
        dtypes = dict(df.dtypes)
        options = {
            "numPartitions": str(self._connections),
            "batchsize": _JDBC_BATCH_SIZE,
        }
        if type_overrides := [
            f"{name} {_TEXT_KEY_TYPE}"
            for name in index_columns
            if dtypes[name] == "string"
        ]:
            options["createTableColumnTypes"] = ", ".join(type_overrides)
        _nullify_non_finite(df, dtypes).write.options(**options).jdbc(self.url, table)
        self.execute(
            f"CREATE INDEX {table}_key ON {table} ({_quote_columns(index_columns)})"
        )

    def insert_missing(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> int:
        """Atomically insert rows whose key is not already in the table, and return the number inserted.

        Spark commits each partition independently, so task retries can write duplicates. Rows are therefore written
        to a staging table with a token unique to each row and attempt. A single statement then deduplicates them by
        key and inserts them into the target table.
        """
        target_schema = self.columns(table)
        df = conform_to_schema(
            df,
            {
                name: dtype
                for name, dtype in target_schema.items()
                if name in df.columns
            },
        )
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        # Spark's built-in `uuid` would generate the same values on a task retry.
        token = reflect(lit("java.util.UUID"), lit("randomUUID"))
        self.create(
            staging_table, df.withColumn("token", token), [*key_columns, "token"]
        )
        join_condition = " AND ".join(
            f'other."{name}" = staged."{name}"' for name in key_columns
        )
        try:
            return self.execute(
                f"""INSERT INTO {table} ({_quote_columns(df.columns)})
                SELECT {_quote_columns(df.columns)} FROM {staging_table} staged
                WHERE NOT EXISTS (SELECT 1 FROM {staging_table} other WHERE {join_condition} AND other."token" < staged."token")
                  AND NOT EXISTS (SELECT 1 FROM {table} other WHERE {join_condition})"""
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, statement: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        connection = getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(
            self.url
        )
        try:
            return connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    @property
    def _connections(self) -> int:
        return min(MAX_CONNECTIONS, self.spark.sparkContext.defaultParallelism)


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _nullify_non_finite(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Replace NaN and infinity with null, since standard SQL supports neither."""
    double_columns = [name for name, dtype in dtypes.items() if dtype == "double"]
    return df.withColumns(
        {name: when(is_finite(name), col(name)) for name in double_columns}
    )

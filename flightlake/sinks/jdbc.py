"""The warehouse table in a database, accessed over JDBC."""

import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, from_json, to_json, translate
from pyspark.sql.types import StructField

from flightlake.functions.clock import start_of_utc_day, in_date_range
from flightlake.operators.pruning import TimeRangeSet
from flightlake.schema import (
    STATE_SCHEMA,
    STATE_KEY,
    MAX_TEXT_LENGTHS,
    WAREHOUSE_ROW_SCHEMA,
)
from flightlake.sinks.warehouse import ParquetWarehouse, Warehouse
from flightlake.storage import checkpointed

log = logging.getLogger(__name__)

_ADDRESS_PREFIX = "postgres:"

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "SMALLINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
}
_CONSTRAINTS = {
    "icao24": " NOT NULL",
    "time_position": " NOT NULL",
    "on_ground": " DEFAULT FALSE NOT NULL",
    "ingestion_time": " DEFAULT CURRENT_TIMESTAMP",
}
# Indexes for recent-row queries, callsign lookups and deduplication. The primary key covers icao24 lookups.
_INDEXED_COLUMNS = ("ingestion_time", "callsign", "time_position")

# Rows per round trip. Without a fetch size, PostgreSQL sends a task its whole partition at once.
_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class ConnectionConfig:
    """Database connection settings, including the limit on concurrent connections from Spark."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Self:
        """Build a PostgreSQL config from POSTGRES_HOST, _PORT (default 5432), _DB, _USER and _PASSWORD."""
        required_vars = (
            "POSTGRES_HOST",
            "POSTGRES_DB",
            "POSTGRES_USER",
            "POSTGRES_PASSWORD",
        )
        if missing := [name for name in required_vars if not environment.get(name)]:
            raise ValueError(f"the environment lacks {', '.join(missing)}")
        host, database, user, password = (environment[name] for name in required_vars)
        port = environment.get("POSTGRES_PORT") or "5432"
        properties = {
            "user": user,
            "password": password,
            "driver": "org.postgresql.Driver",
        }
        return cls(f"jdbc:postgresql://{host}:{port}/{database}", properties)

    @property
    def is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")


class JdbcWarehouse(Warehouse):
    """The warehouse table in PostgreSQL. Other databases use standard SQL types, with `sensors` as JSON text."""

    def __init__(
        self,
        spark: SparkSession,
        connection: ConnectionConfig,
        table: str = "flights_raw",
    ):
        self.spark = spark
        self.connection = connection
        self.table = table

    def create(self) -> None:
        try:
            self.ping()
        except ConnectionError:
            for statement in self.definition():
                self._execute(statement)

    def definition(self) -> list[str]:
        """Return the DDL statements that create the table and its indexes."""
        types = {column.name: self._sql_type(column) for column in WAREHOUSE_ROW_SCHEMA}
        columns = ", ".join(
            f'"{name}" {sql_type}{_CONSTRAINTS.get(name, "")}'
            for name, sql_type in types.items()
        )
        indexed = (name for name in _INDEXED_COLUMNS if types[name] != "CLOB")
        return [
            f'CREATE TABLE {self.table} ({columns}, PRIMARY KEY ("icao24", "time_position"))',
            *(
                f'CREATE INDEX {self.table.replace(".", "_")}_{name} ON {self.table} ("{name}")'
                for name in indexed
            ),
        ]

    def ping(self) -> None:
        try:
            self._reader(
                query=f"SELECT 1 AS answer FROM {self.table} WHERE 1 = 0"
            ).load().isEmpty()
        except (Py4JJavaError, PySparkException) as error:
            raise ConnectionError(
                f"{self.table} at {self.connection.url} doesn't answer"
            ) from error

    def read(self) -> DataFrame:
        bounds_query = f'SELECT MIN("time_position") AS low, MAX("time_position") AS high FROM {self.table}'
        lower_bound, upper_bound = self._reader(query=bounds_query).load().first()
        return self._scan("time_position", lower_bound or 0, upper_bound or 0)

    def read_days(self, first_day: date, last_day: date) -> DataFrame:
        rows = self._scan(
            "ingestion_time",
            start_of_utc_day(first_day),
            start_of_utc_day(last_day + timedelta(days=1)),
        )
        return rows.filter(in_date_range("ingestion_time", first_day, last_day))

    def append(self, rows: DataFrame) -> int:
        rows = rows.select(*WAREHOUSE_ROW_SCHEMA.names)
        if not self.connection.is_postgres:
            rows = rows.withColumn("sensors", to_json("sensors"))
        # The rows may be derived from this same table, so materialize them before modifying it.
        rows = checkpointed(rows)
        rows.write.format("jdbc").options(**self._options(), dbtable=self.table).mode(
            "append"
        ).save()
        return rows.count()

    def append_unseen(self, rows: DataFrame, order_by: Sequence[str]) -> int:
        """Append rows with new keys. A failed write is retried once, skipping rows that were already committed.

        The retry is needed because a task lost just after its commit is rerun and violates the primary key.
        """
        # PostgreSQL can't store U+0000 in text, and one such message would block the consumer permanently.
        rows = rows.withColumns(
            {
                name: translate(name, "\0", "\N{REPLACEMENT CHARACTER}")
                for name in MAX_TEXT_LENGTHS
            }
        )
        try:
            return super().append_unseen(rows, order_by)
        except (Py4JJavaError, PySparkException):
            log.warning(
                "writing to %s failed; looking again at what it lacks",
                self.table,
                exc_info=True,
            )
            return super().append_unseen(rows, order_by)

    def _rows_within(self, time_ranges: TimeRangeSet) -> DataFrame:
        """Read rows in the time ranges. Each range is split across all connections so outliers don't cause skew."""
        num_splits = self.connection.max_connections
        predicates = []
        for split in range(num_splits):
            bounds = (
                [low + (high + 1 - low) * i // num_splits for i in (split, split + 1)]
                for low, high in time_ranges.ranges
            )
            predicates.append(
                " OR ".join(
                    f'"time_position" BETWEEN {start} AND {end - 1}'
                    for start, end in bounds
                )
            )
        return self._typed(
            self._reader().jdbc(self.connection.url, self.table, predicates=predicates)
        )

    def _scan(
        self, partition_column: str, lower_bound: object, upper_bound: object
    ) -> DataFrame:
        """Read the whole table in parallel by `partition_column`. The bounds set the stride and don't filter rows."""
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return self._typed(self._reader(dbtable=self.table, **partition_options).load())

    def _typed(self, rows: DataFrame) -> DataFrame:
        if not self.connection.is_postgres:
            rows = rows.withColumn(
                "sensors", from_json("sensors", STATE_SCHEMA["sensors"].dataType)
            )
        return rows.select(
            *(col(column.name).cast(column.dataType) for column in WAREHOUSE_ROW_SCHEMA)
        )

    def _execute(self, statement: str) -> None:
        """Execute a statement through a dummy read, since Spark runs arbitrary SQL only as a sessionInitStatement."""
        self._reader(
            query="SELECT one FROM (VALUES (1)) AS t (one)",
            sessionInitStatement=statement,
        ).load().first()

    def _options(self) -> dict[str, object]:
        return {
            "url": self.connection.url,
            "numPartitions": self.connection.max_connections,
            "fetchsize": _JDBC_BATCH_SIZE,
            "batchsize": _JDBC_BATCH_SIZE,
            **self.connection.properties,
        }

    def _reader(self, **options: object) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options(), **options)

    def _sql_type(self, column: StructField) -> str:
        if sql_type := _SQL_TYPES.get(column.dataType.simpleString()):
            return sql_type
        if not self.connection.is_postgres and column.name not in STATE_KEY:
            return "CLOB"
        return (
            f"VARCHAR({MAX_TEXT_LENGTHS[column.name]})"
            if column.name in MAX_TEXT_LENGTHS
            else "INTEGER[]"
        )


def is_database_address(address: str) -> bool:
    """Whether the address refers to a PostgreSQL table rather than a path."""
    return address.startswith(_ADDRESS_PREFIX)


def open_warehouse(spark: SparkSession, address: str) -> Warehouse:
    """Open `postgres:NAME` with connection settings from the environment, or any other address as a Parquet path."""
    if is_database_address(address):
        return JdbcWarehouse(
            spark,
            ConnectionConfig.from_environment(),
            address.removeprefix(_ADDRESS_PREFIX),
        )
    return ParquetWarehouse(spark, address)

"""The warehouse table of state vectors, with primary key (icao24, time_position).

Neither Parquet nor Spark's JDBC writer can skip existing keys, so `append_unseen` filters them out
with an anti-join. This also makes it idempotent: any rows of a batch that were written before a crash
are skipped on retry.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, when
from pyspark.sql.types import DateType, StructType

from flightlake.functions.clock import (
    DAY,
    epoch_to_utc_date,
    is_valid_epoch,
    start_of_utc_day,
    in_date_range,
    utc_day,
)
from flightlake.operators.picks import first_per_key
from flightlake.operators.pruning import TimeRangeSet, compute_time_ranges
from flightlake.schema import STATE_KEY, WAREHOUSE_ROW_SCHEMA, build_struct_type
from flightlake.session import use_prunable_timestamps
from flightlake.sinks.days import DayPartitions
from flightlake.sinks.parquet import write_parquet
from flightlake.storage import Folder, MetadataStore

# A key is at most 10 characters plus a bigint, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

# Small row groups, each with a Bloom filter, let a lookup skip nearly all of a compacted file.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.bloom.filter.enabled#callsign": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}

_PARTITION_COLUMNS = ("position_day", "generation", "ingestion_day")


class Warehouse(ABC):
    """Storage-independent interface to the warehouse table. Supports one writer at a time."""

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def ping(self) -> None:
        """Raise ConnectionError if the table is unreachable."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all stored rows."""

    @abstractmethod
    def append(self, rows: DataFrame) -> int:
        """Append rows whose keys are known to be new and return the number written."""

    @abstractmethod
    def _rows_within(self, time_ranges: TimeRangeSet) -> DataFrame:
        """Return a superset of the stored rows whose time_position is within `time_ranges`."""

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows ingested from `start_date` to `end_date` (UTC, inclusive)."""
        return self.read().filter(in_date_range("ingestion_time", start_date, end_date))

    def read_since(self, start_time: datetime) -> DataFrame:
        """Return the rows ingested at or after `start_time`."""
        return self.read().filter(col("ingestion_time") >= start_time)

    def append_unseen(self, rows: DataFrame, order: Sequence[str]) -> int:
        """Append the first row by `order` for each new key and return the number written.

        Only stored rows within the batch's time ranges are checked. For a small batch, these are filtered
        against its broadcast keys, so a micro-batch shuffles neither the table nor its own already-stored rows.
        """
        time_ranges = compute_time_ranges(rows, "time_position")
        if time_ranges.rows == 0:
            return 0
        key_cols = list(STATE_KEY)
        existing_keys_df = (
            self._rows_within(time_ranges)
            .filter(time_ranges.holds("time_position"))
            .select(key_cols)
        )
        if time_ranges.rows <= MAX_BROADCAST_KEYS:
            # Keys are unique in the table, so the number of matches cannot exceed the batch's row count.
            existing_keys_df = broadcast(
                existing_keys_df.join(
                    broadcast(rows.select(key_cols)), key_cols, "left_semi"
                )
            )
            return self.append(
                first_per_key(
                    rows.join(existing_keys_df, key_cols, "left_anti"), key_cols, order
                )
            )
        # This join shuffles, so deduplicate first to limit skew from hot keys.
        return self.append(
            first_per_key(rows, key_cols, order).join(
                existing_keys_df, key_cols, "left_anti"
            )
        )


class ParquetWarehouse(Warehouse):
    """A Parquet warehouse table, partitioned by the UTC date of time_position and then by ingestion date.

    The first partition level prunes lookups of existing keys, and the second prunes reads by ingestion time.
    Unpartitioned Parquet files directly under `path` are also read as part of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = WAREHOUSE_ROW_SCHEMA
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.days = DayPartitions(spark, path, "position_day")
        self._folder = Folder(spark, path)
        self._compacted_sizes = MetadataStore(spark, path, "compacted-sizes")

    def create(self) -> None:
        self._folder.create()

    def ping(self) -> None:
        if not self._folder.exists():
            raise ConnectionError(f"there is no table at {self.path}")

    def read(self) -> DataFrame:
        return self._rows().select(*self.schema.names)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        return self._ingested_on(start_date, end_date).filter(
            in_date_range("ingestion_time", start_date, end_date)
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        return self._ingested_on(start_time.astimezone(UTC).date(), date.max).filter(
            col("ingestion_time") >= start_time
        )

    def append(self, rows: DataFrame) -> int:
        observation = Observation()
        output_df = self._with_days(rows).withColumn(
            "generation", self.days.generation()
        )
        sorted_df = output_df.observe(
            observation, count("*").alias("rows")
        ).sortWithinPartitions(*_PARTITION_COLUMNS, "time_position")
        with use_prunable_timestamps(rows.sparkSession):
            write_parquet(sorted_df, self.path, _PARTITION_COLUMNS, mode="append")
        return observation.get["rows"]

    def compact(self, before: date = date.max) -> list[str]:
        """Compact partitions earlier than `before` that have grown since their last compaction; return their dates.

        The new files are large, range-partitioned by ICAO address, and have Bloom filters on callsign. They replace
        the old files atomically. The old files are retained for running queries and listed by `days.superseded`.
        """
        previous_sizes = self._compacted_sizes.read()
        live_partitions = self.days.live(lambda day: day < before)
        to_compact = {
            day: path
            for day, path in live_partitions.items()
            if Folder(self.spark, path).size() != previous_sizes.get(day)
        }
        if to_compact:
            df = self._with_days(self.days.read(to_compact.values(), self.schema))
            output_df = df.withColumn("generation", self.days.generation() + 1)
            sort_cols = (*_PARTITION_COLUMNS, *STATE_KEY)
            sorted_df = output_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
            write_parquet(
                sorted_df,
                self.path,
                _PARTITION_COLUMNS,
                mode="overwrite",
                options=_PARQUET_WRITE_OPTIONS,
            )
            self.days.advance(to_compact)
            new_sizes = {
                day: Folder(self.spark, path).size()
                for day, path in self.days.live().items()
                if day in to_compact
            }
            self._compacted_sizes.write(previous_sizes | new_sizes)
        return list(to_compact)

    def _rows_within(self, time_ranges: TimeRangeSet) -> DataFrame:
        def overlaps_time_ranges(day: date) -> bool:
            day_start = int(start_of_utc_day(day).timestamp())
            return time_ranges.overlaps(day_start, day_start + DAY - 1)

        return self._rows(overlaps_time_ranges)

    def _ingested_on(self, start_date: date, end_date: date) -> DataFrame:
        day = col("ingestion_day")
        return (
            self._rows()
            .filter(day.between(start_date, end_date) | day.isNull())
            .select(*self.schema.names)
        )

    def _rows(
        self, partition_filter: Callable[[date], bool] = lambda _: True
    ) -> DataFrame:
        """Read matching partitions by explicit path, because Spark would list the whole table before pruning."""
        df = self.days.read(
            self.days.live(partition_filter).values(),
            build_struct_type(self.schema, ingestion_day=DateType()),
        )
        names = (
            name
            for name in self._folder.children()
            if not name.startswith(("_", ".", "position_day="))
        )
        if unpartitioned_paths := (
            [self.path]
            if self._folder.is_file()
            else [f"{self.path}/{name}" for name in names]
        ):
            df = df.unionByName(
                self.spark.read.schema(self.schema).parquet(*unpartitioned_paths),
                allowMissingColumns=True,
            )
        return df

    def _with_days(self, rows: DataFrame) -> DataFrame:
        ingestion_time = (
            col("ingestion_time")
            if "ingestion_time" in self.schema.names
            else lit(None).cast("timestamp")
        )
        position_day = when(
            is_valid_epoch("time_position"), epoch_to_utc_date("time_position")
        )
        return rows.select(*self.schema.names).withColumns(
            {"position_day": position_day, "ingestion_day": utc_day(ingestion_time)}
        )

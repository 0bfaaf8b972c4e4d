"""Parquet tables partitioned by UTC day, whose partitions can be rewritten or truncated atomically."""

import json
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at
from pyspark.sql.types import DateType, IntegerType, StringType, StructType

from flightlake.functions.clock import utc_day
from flightlake.schema import ARCHIVE_ROW_SCHEMA, build_struct_type
from flightlake.sinks.parquet import write_parquet
from flightlake.sources.tables import create_empty_df, read_parquet
from flightlake.storage import Folder, MetadataStore

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DayPartitions:
    """A table's `<column>=<day>/generation=<number>` partitions, with one live generation per day.

    Table metadata tracks the live generations. Others are superseded or uncommitted, and invisible to readers.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self._spark = spark
        self._path = path
        self._column = column
        self._folder = Folder(spark, path)
        self._generations = MetadataStore(spark, path, "generations")

    def exist(self) -> bool:
        """Whether the path uses this partition layout, based on checking a single day."""
        day_folders = (
            Folder(self._spark, f"{self._path}/{self._column}={day}")
            for day in self._days()[-1:]
        )
        return any(
            name.startswith("generation=")
            for folder in day_folders
            for name in folder.children()
        )

    def generation(self) -> Column:
        """Return the live generation of each row's day partition."""
        generation_by_day = from_json(
            lit(json.dumps(self._generations.read())), "map<string,int>"
        )
        day = coalesce(col(self._column).cast("string"), lit(_NULL_PARTITION))
        return coalesce(try_element_at(generation_by_day, day), lit(0))

    def live(
        self, day_filter: Callable[[date], bool] = lambda _: True
    ) -> dict[str, str]:
        """Map days matching `day_filter`, and the null partition, to their live folders where these exist."""
        generations = self._generations.read()
        days = (
            day
            for day in self._days()
            if (parsed_day := _parse_date(day)) is None or day_filter(parsed_day)
        )
        folders = {day: self._name(day, generations.get(day, 0)) for day in days}
        return {
            day: f"{self._path}/{folder}"
            for day, folder in folders.items()
            if self._folder.exists(folder)
        }

    def read(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read folders returned by `live`, including the day column. Only those folders are listed."""
        schema = build_struct_type(schema, **{self._column: DateType()})
        folders = list(folders)
        if not folders:
            return create_empty_df(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*folders)
            .select(*schema.names)
        )

    def advance(self, days: Iterable[str]) -> None:
        """Atomically switch all the given days to their next generation."""
        generations = self._generations.read()
        self._generations.write(
            generations | {day: generations.get(day, 0) + 1 for day in days}
        )

    def superseded(self) -> list[str]:
        """List superseded generation folders, which no new reader needs, for a retention job to expire."""
        names = (
            self._name(day, old)
            for day, live in self._generations.read().items()
            for old in range(live)
        )
        return [f"{self._path}/{name}" for name in names if self._folder.exists(name)]

    def _days(self) -> list[str]:
        prefix = f"{self._column}="
        return [
            name.removeprefix(prefix)
            for name in self._folder.children()
            if name.startswith(prefix)
        ]

    def _name(self, day: str, generation: int) -> str:
        return f"{self._column}={day}/generation={generation}"


class StreamingAnalyticTable:
    """The analytic table that a stream appends to. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.days = DayPartitions(spark, path, "fetch_day")
        self._last_batch = MetadataStore(spark, path, "last-batch")

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append the batch, unless it is a replay of the last committed one."""
        if self._last_batch.read().get("stored") == batch:
            return
        self._last_batch.write({"open": batch})
        with_day = rows.select(
            *ARCHIVE_ROW_SCHEMA.names, utc_day("fetch_time").alias("fetch_day")
        )
        with_partition_keys = with_day.withColumns(
            {"generation": self.days.generation(), "batch": lit(batch)}
        )
        write_parquet(
            with_partition_keys,
            self.path,
            ["fetch_day", "generation", "batch"],
            mode="overwrite",
        )
        self._last_batch.write({"stored": batch})

    def read(self) -> DataFrame:
        return self._rows(self.days.live().values()).drop("fetch_day")

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows fetched at or after `start_time`. Earlier day partitions are pruned before file listing."""
        first_day = start_time.astimezone(UTC).date()
        recent = self._rows(
            self.days.live(lambda day: day >= first_day).values()
        ).filter(col("fetch_day") >= first_day)
        return recent.filter(col("fetch_time") >= start_time).drop("fetch_day")

    def move_closed_days(self, archive_path: str, as_of: datetime) -> list[str]:
        """Move the rows of days before the UTC date of `as_of` to `archive_path`, and return those days.

        Late-arriving rows go into the day's next generation, which a later run archives alongside this one.
        """
        today = as_of.astimezone(UTC).date()
        closed = {
            day: path
            for day, path in self.days.live(lambda day: day < today).items()
            if _parse_date(day)
        }
        if closed:
            rows = self._rows(closed.values()).withColumn(
                "generation", self.days.generation()
            )
            sorted_rows = rows.hint("rebalance", "fetch_day").sortWithinPartitions(
                "fetch_day", "generation", "fetch_time"
            )
            write_parquet(
                sorted_rows, archive_path, ["fetch_day", "generation"], mode="overwrite"
            )
            self.days.advance(closed)
        return list(closed)

    def read_moved(self, archive_path: str) -> DataFrame:
        """Read the rows in `archive_path` whose move out of this table has been committed."""
        rows = read_parquet(
            self.spark,
            archive_path,
            build_struct_type(
                ARCHIVE_ROW_SCHEMA, fetch_day=DateType(), generation=IntegerType()
            ),
        )
        return rows.filter(col("generation") < self.days.generation()).select(
            *ARCHIVE_ROW_SCHEMA.names
        )

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        """Read the folders, excluding any uncommitted batch because it will be rewritten."""
        rows = self.days.read(
            folders, build_struct_type(ARCHIVE_ROW_SCHEMA, batch=StringType())
        )
        return rows.filter(
            col("batch") != self._last_batch.read().get("open", "")
        ).drop("batch")


def _parse_date(day: str) -> date | None:
    try:
        return date.fromisoformat(day)
    except ValueError:
        return None

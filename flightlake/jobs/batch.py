"""Batch processor that loads landed files or warehouse date ranges into the analytics store."""

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StringType, TimestampType

from flightlake.functions.aggregates import velocity_stats
from flightlake.functions.clock import utc_day
from flightlake.records.states import validate_lines
from flightlake.schema import ARCHIVE_ROW_SCHEMA, build_struct_type
from flightlake.session import side_by_side
from flightlake.sinks.parquet import stored, write_parquet
from flightlake.sinks.tables import AppendTable
from flightlake.sinks.warehouse import Warehouse
from flightlake.sources.landed import list_input_files, read_lines
from flightlake.sources.tables import create_empty_df, read_parquet
from flightlake.storage import cached

FLIGHTS_BATCH = build_struct_type(
    ARCHIVE_ROW_SCHEMA,
    ingestion_time=TimestampType(),
    file_path=StringType(),
    day=DateType(),
    source=StringType(),
)
BAD_LINE = build_struct_type(
    file_path=StringType(), reason=StringType(), line_text=StringType()
)

TABLE_SOURCE = "table"

# flights_batch is sorted for per-country reports, and its `processed` copy for single-aircraft lookups.
_SORT_COLUMNS = {
    "flights_batch": "origin_country",
    "processed": "icao24",
    "bad_lines": "file_path",
}


class BatchProcessor:
    """Writes four datasets under `output`: flights_batch, its copy `processed`, aggregates and bad_lines.

    Rows are partitioned by UTC day and by the load's `source`. Each load replaces all rows previously loaded from
    the same files or warehouse days, so repeated or overlapping loads never create duplicates.
    No step shuffles the new rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._loaded_files = AppendTable(
            spark, f"{output}/loaded_files", "file_path string, source string"
        )

    def load_files(self, pattern: str) -> DataFrame:
        """Load the valid lines of the matching JSON files; return the written totals per country."""
        raw_df = read_lines(self.spark, pattern)
        files_df = list_input_files(raw_df)
        file_paths = "\n".join(sorted(raw_df.inputFiles()))
        source = f"files-{hashlib.sha256(file_paths.encode()).hexdigest()[:16]}"
        overlapping_df = (
            self._loaded_files.read()
            .join(files_df, "file_path")
            .select("source")
            .distinct()
        )
        previous_sources = [row.source for row in overlapping_df.collect()]
        # Record the files before writing, so that rows left by a partially failed load can also be found.
        self._loaded_files.append(files_df.withColumn("source", lit(source)), source)

        with cached(
            validate_lines(raw_df).withColumn("source", lit(source))
        ) as lines_df:
            invalid_df = lines_df.filter(col("reason").isNotNull()).select(
                *BAD_LINE.names, "source"
            )
            valid_df = self._completed(
                lines_df.filter(col("reason").isNull()), utc_day("fetch_time"), source
            )
            *_, totals_df = side_by_side(
                self.spark,
                lambda: self._replace_files(
                    "bad_lines", invalid_df, files_df, previous_sources
                ),
                lambda: self._replace_files(
                    "flights_batch", valid_df, files_df, previous_sources
                ),
                lambda: self._replace_files(
                    "processed", valid_df, files_df, previous_sources
                ),
                lambda: self._aggregate(valid_df, ["origin_country"], source),
            )
        return totals_df

    def load_table(
        self, warehouse: Warehouse, start_date: date, end_date: date
    ) -> DataFrame:
        """Load the rows ingested in the inclusive date range; return the written totals per day and country.

        The warehouse is read once. The `processed` copy and the totals are derived from the flights_batch files.
        """
        warehouse.ping()
        warehouse_df = warehouse.read_days(start_date, end_date)
        self._write(
            "flights_batch",
            self._completed(warehouse_df, utc_day("ingestion_time"), TABLE_SOURCE),
        )
        loaded_df = self.flights_batch().filter(
            (col("source") == TABLE_SOURCE) & col("day").between(start_date, end_date)
        )
        group_columns = [col("day").alias("ingestion_day"), "origin_country"]
        _, totals_df = side_by_side(
            self.spark,
            lambda: self._write("processed", loaded_df),
            lambda: self._aggregate(
                loaded_df, group_columns, f"{TABLE_SOURCE}-{start_date}-{end_date}"
            ),
        )
        return totals_df

    def flights_batch(self) -> DataFrame:
        """Read the analytics table. Rows from files have a fetch_time; warehouse rows have an ingestion_time."""
        return read_parquet(self.spark, f"{self.output}/flights_batch", FLIGHTS_BATCH)

    def bad_lines(self) -> DataFrame:
        """Read the rejected lines, each with its source file and rejection reason."""
        return read_parquet(self.spark, f"{self.output}/bad_lines", BAD_LINE)

    def _completed(self, df: DataFrame, day: Column, source: str) -> DataFrame:
        with_partitions_df = df.withColumns({"day": day, "source": lit(source)})
        aligned_df = create_empty_df(self.spark, FLIGHTS_BATCH).unionByName(
            with_partitions_df, allowMissingColumns=True
        )
        return aligned_df.select(*FLIGHTS_BATCH.names)

    def _replace_files(
        self,
        table: str,
        df: DataFrame,
        files_df: DataFrame,
        previous_sources: Sequence[str],
    ) -> None:
        """Write `df`, and rewrite the `previous_sources` partitions without rows from the files in `files_df`."""
        if not previous_sources:
            self._write(table, df)
            return
        existing_df = read_parquet(
            self.spark, f"{self.output}/{table}", df.schema
        ).filter(col("source").isin(*previous_sources))
        df = df.unionByName(existing_df.join(files_df, "file_path", "left_anti"))
        partition_columns = _partition_columns(df)
        empty_partitions = (
            existing_df.select(partition_columns)
            .subtract(df.select(partition_columns))
            .collect()
        )
        self._write(table, df)
        for values in empty_partitions:
            path = "/".join(
                [
                    self.output,
                    table,
                    *(
                        f"{name}={value}"
                        for name, value in zip(partition_columns, values)
                    ),
                ]
            )
            write_parquet(
                create_empty_df(self.spark, df.drop(*partition_columns).schema),
                path,
                mode="overwrite",
            )

    def _write(self, table: str, df: DataFrame) -> None:
        partition_columns = _partition_columns(df)
        sorted_df = df.sortWithinPartitions(*partition_columns, _SORT_COLUMNS[table])
        write_parquet(
            sorted_df, f"{self.output}/{table}", partition_columns, mode="overwrite"
        )

    def _aggregate(
        self, df: DataFrame, group_columns: Sequence[Column | str], load_id: str
    ) -> DataFrame:
        totals_df = df.groupBy(*group_columns).agg(*velocity_stats())
        return stored(
            totals_df, f"{self.output}/aggregates/load={load_id}", mode="overwrite"
        )


def _partition_columns(df: DataFrame) -> list[str]:
    return [name for name in ("day", "source") if name in df.columns]

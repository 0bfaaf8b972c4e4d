"""Parquet archive maintenance: summary statistics, compaction and warehouse backfill."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    format_string,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import DateType, StringType

from flightlake.analytics.countries import compute_country_stats
from flightlake.functions.clock import is_valid_epoch, in_date_range, utc_day
from flightlake.jobs.scheduled import DailyStatistics
from flightlake.operators.pruning import compute_time_ranges
from flightlake.records.states import first_constraint_violation, clean_states
from flightlake.schema import ARCHIVE_ROW_SCHEMA, build_struct_type
from flightlake.sinks.parquet import write_parquet
from flightlake.sinks.tables import AppendTable
from flightlake.sinks.warehouse import Warehouse
from flightlake.sources.tables import read_archive, read_parquet
from flightlake.storage import checkpointed

log = logging.getLogger(__name__)

TOP_COUNTRY_COUNT = 10

COMPACTED_ROW = build_struct_type(ARCHIVE_ROW_SCHEMA, fetch_day=DateType())
REJECTED_ROW = build_struct_type(ARCHIVE_ROW_SCHEMA, reason=StringType())


def analyse(spark: SparkSession, pattern: str) -> DataFrame:
    """Rank the countries in the matching files, and log the row count and the top countries.

    The archive is scanned once; both logged values are derived from the per-country aggregates.
    """
    stats_df = compute_country_stats(read_archive(spark, pattern))
    log_line = format_string(
        "%2d. %s: %d reports, mean %.1f m/s, top %.1f m/s",
        *(
            "country_rank",
            "origin_country",
            "total_flights",
            "avg_velocity",
            "max_velocity",
        ),
    )
    top_countries_agg = collect_list(
        when(col("country_rank") <= TOP_COUNTRY_COUNT, log_line)
    )
    row_count, top_countries = stats_df.agg(
        F.sum("total_flights"), sort_array(top_countries_agg)
    ).first()
    log.info(
        "loaded %d rows; the leading countries are\n%s",
        row_count or 0,
        "\n".join(top_countries),
    )
    return stats_df


def compact(
    states_df: DataFrame, target_path: str, day: date | None = None
) -> DataFrame:
    """Rewrite all days, or just `day`, as daily partitions without exact duplicates; return a summary per day.

    Each file holds one sorted range of ICAO addresses, so a lookup by aircraft skips nearly all files.
    `target_path` may be the directory that `states_df` is read from.
    """
    if day is not None:
        states_df = states_df.filter(in_date_range("fetch_time", day, day))
    dated_df = states_df.select(
        *ARCHIVE_ROW_SCHEMA.names, utc_day("fetch_time").alias("fetch_day")
    )
    before_stats_df = checkpointed(
        dated_df.groupBy("fetch_day").agg(count("*").alias("rows_before"))
    )

    sort_columns = ("fetch_day", "icao24", "fetch_time")
    sorted_df = (
        dated_df.distinct()
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    write_parquet(sorted_df, target_path, ["fetch_day"], mode="overwrite")

    compacted_df = read_parquet(states_df.sparkSession, target_path, COMPACTED_ROW)
    if day is not None:
        compacted_df = compacted_df.filter(col("fetch_day") == day)
    after_stats_df = compacted_df.groupBy("fetch_day").agg(
        count("*").alias("rows_after"),
        count_distinct("icao24").alias("aircraft"),
        F.min("fetch_time").alias("first_fetch"),
        F.max("fetch_time").alias("last_fetch"),
    )
    return before_stats_df.join(after_stats_df, "fetch_day")


def backfill(
    states_df: DataFrame,
    warehouse: Warehouse,
    quarantine_path: str,
    batch: str,
    statistics: DailyStatistics | None = None,
) -> int:
    """Insert the earliest valid archived row for each key missing from the warehouse; return the inserted count.

    Rows that violate a table constraint are written to `quarantine_path` with the reason. Inserted rows use
    their fetch_time as ingestion_time, and 'archive' as `row_source` if the table has that column.
    Incremental runs of the daily `statistics` never look that far back, so the affected days are recomputed here.
    """
    validated_df = clean_states(states_df.select(*ARCHIVE_ROW_SCHEMA.names)).withColumn(
        "reason", first_constraint_violation()
    )
    AppendTable(states_df.sparkSession, quarantine_path, REJECTED_ROW).append(
        validated_df.filter(col("reason").isNotNull()), batch
    )
    valid_df = (
        validated_df.filter(col("reason").isNull())
        .drop("reason")
        .withColumnRenamed("fetch_time", "ingestion_time")
    )
    warehouse.create()
    inserted_count = warehouse.append_unseen(
        valid_df.withColumn("row_source", lit("archive")), ["ingestion_time"]
    )
    if statistics is not None:
        statistics.recount(
            warehouse,
            compute_time_ranges(
                valid_df.filter(is_valid_epoch("time_position")), "time_position"
            ),
        )
    log.info("backfilled %d rows", inserted_count)
    return inserted_count

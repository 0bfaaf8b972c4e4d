"""Plans for the batch jobs that load, rewrite or update tables."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StringType

from flightlake.analytics import lookups
from flightlake.jobs import archive
from flightlake.jobs.batch import BatchProcessor
from flightlake.jobs.scheduled import END_OF_TIME, DailyStatistics
from flightlake.plans import sql
from flightlake.schema import (
    STATE_FIELDS,
    STATE_KEY,
    WAREHOUSE_ROW_SCHEMA,
    build_struct_type,
)
from flightlake.sinks.warehouse import ParquetWarehouse
from flightlake.sources.tables import read_table, table_path
from flightlake.storage import new_workspace_path


def batch_job_from_table(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 1, 31),
) -> DataFrame:
    """Run the batch processor over an inclusive ingestion date range and return totals per day and country."""
    warehouse = ParquetWarehouse(spark, table_path(data_dir, "flights_raw"))
    return BatchProcessor(spark, new_workspace_path(spark, "batch-table")).load_table(
        warehouse, start_date, end_date
    )


LOADED_DAY_TOTALS_SQL = f"""
SELECT {sql.day("ingestion_time")} AS ingestion_day, origin_country, {sql.VELOCITY_STATS}
FROM flights_raw WHERE ingestion_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY 1, 2"""


def backfill_archive_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the warehouse table from the archive and return the merged table."""
    work_dir = new_workspace_path(spark, "backfill")
    warehouse = ParquetWarehouse(
        spark,
        f"{work_dir}/flights_raw",
        build_struct_type(WAREHOUSE_ROW_SCHEMA, row_source=StringType()),
    )
    warehouse.append(
        read_table(spark, data_dir, "flights_raw").withColumn(
            "row_source", lit("table")
        )
    )
    archive.backfill(
        read_table(spark, data_dir, "state_vectors"),
        warehouse,
        f"{work_dir}/quarantine",
        batch="archive",
    )
    return warehouse.read()


BACKFILLED_TABLE_SQL = f"""
SELECT *, 'table' AS row_source FROM flights_raw
UNION ALL
SELECT *, 'archive' FROM (SELECT * REPLACE ({sql.CLEANED_FIELDS}) FROM state_vectors)
ANTI JOIN flights_raw USING (icao24, time_position)
WHERE {sql.CONSTRAINT_VIOLATION} IS NULL
QUALIFY row_number() OVER (PARTITION BY icao24, time_position
                           ORDER BY fetch_time, {", ".join(f"{name} NULLS FIRST" for name in STATE_FIELDS)}) = 1"""


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive into daily partitions, dropping exact duplicates, and summarize each day."""
    return archive.compact(
        read_table(spark, data_dir, "state_vectors"),
        new_workspace_path(spark, "compact"),
    )


COMPACTED_DAYS_SQL = f"""
SELECT {sql.day("fetch_time")} AS fetch_day, CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after,
       count(DISTINCT icao24) AS aircraft, min(fetch_time) AS first_fetch, max(fetch_time) AS last_fetch
FROM (SELECT *, count(*) AS copies FROM state_vectors GROUP BY ALL) GROUP BY 1"""


def daily_statistics_upsert(
    spark: SparkSession,
    data_dir: str,
    first_run_cutoff: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert the daily country statistics in two scheduled runs and return the final table."""
    statistics = DailyStatistics(spark, new_workspace_path(spark, "daily-statistics"))
    for cutoff in (first_run_cutoff, END_OF_TIME):
        statistics.run_on(
            ParquetWarehouse(spark, table_path(data_dir, "flights_raw")), cutoff
        )
    return statistics.read()


DAILY_STATISTICS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(time_position // 86400 AS INT) AS flight_day, origin_country, {sql.VELOCITY_STATS},
       CASE WHEN bool_and(second_run) THEN 'inserted' WHEN bool_or(second_run) THEN 'updated' ELSE 'kept' END
           AS last_action
FROM (SELECT *, coalesce(ingestion_time >= TIMESTAMPTZ '2024-02-01 00:00:00+00', false) AS second_run
      FROM flights_raw WHERE time_position BETWEEN 0 AND 253402300799)
GROUP BY 1, 2"""


def maintain_warehouse_table(
    spark: SparkSession,
    data_dir: str,
    address: str = "3779b1",
    callsign: str = "QXV101",
    since: datetime = datetime(2024, 2, 1, 17, tzinfo=UTC),
    num_appends: int = 3,
) -> DataFrame:
    """Compact a copy of the warehouse table after several appends, then run a full scan and three lookups."""
    warehouse = ParquetWarehouse(spark, new_workspace_path(spark, "compacted-table"))
    for bucket in range(num_appends):
        warehouse.append(
            read_table(spark, data_dir, "flights_raw").filter(
                pmod(F.hash(*STATE_KEY), num_appends) == bucket
            )
        )
    warehouse.compact()
    compacted_df = warehouse.read()
    results_by_access_path = {
        "scan": compacted_df,
        "address": lookups.filter_by_address(compacted_df, address),
        "callsign": lookups.filter_by_stored_callsign(compacted_df, callsign),
        "recent": warehouse.read_since(since),
    }
    tagged_dfs = (
        df.select(lit(access_path).alias("access_path"), "*")
        for access_path, df in results_by_access_path.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


ROWS_BY_ACCESS_PATH_SQL = """
SELECT 'scan' AS access_path, * FROM flights_raw
UNION ALL SELECT 'address', * FROM flights_raw WHERE icao24 = '3779b1'
UNION ALL SELECT 'callsign', * FROM flights_raw WHERE callsign = 'QXV101'
UNION ALL SELECT 'recent', * FROM flights_raw WHERE ingestion_time >= TIMESTAMPTZ '2024-02-01 17:00:00+00'"""

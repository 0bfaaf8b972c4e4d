"""Change data capture (CDC) jobs that maintain table replicas and aggregates over a replica."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from flightlake.functions.aggregates import (
    PARTIAL_TOTALS_SCHEMA,
    mean_of_totals,
    merge_totals,
    partial_totals,
)
from flightlake.functions.numbers import finite
from flightlake.operators.picks import last_per_key
from flightlake.operators.pruning import (
    TimeRangeSet,
    period_start_second,
    compute_time_ranges,
)
from flightlake.records.changes import (
    CAPTURED_TABLES,
    PROCESSED_FLIGHTS,
    CapturedTable,
    validate_change_events,
)
from flightlake.records.states import filter_valid_records
from flightlake.sinks.replica import Replica
from flightlake.sinks.tables import UpsertTable
from flightlake.storage import cached
from flightlake.streaming.job import StreamJob, foreach_batch


class ReplicaSync(StreamJob):
    """Applies each micro-batch of inserts, updates and deletes to a stored replica."""

    def __init__(
        self, spark: SparkSession, folder: str, table: CapturedTable = PROCESSED_FLIGHTS
    ):
        super().__init__(spark, folder)
        self.replica = Replica(spark, folder, table)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            validate_change_events(records, self.replica.table), self._process
        )

    def store(self, events: DataFrame, batch: str) -> None:
        self.replica.apply(events, batch)

    def read(self) -> DataFrame:
        return self.replica.read()

    def _process(self, events: DataFrame, batch: str) -> None:
        with cached(events):
            self.store(events, batch)


class WarehouseSync(StreamJob):
    """Keeps the replicas of several captured `tables` in sync, using one CDC stream per table.

    Each replica is idempotent per batch, so an interruption between replica writes is safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str] = tuple(CAPTURED_TABLES),
    ):
        super().__init__(spark, folder)
        self.replicas = {
            name: Replica(spark, f"{folder}/{name}", CAPTURED_TABLES[name])
            for name in tables
        }

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            _union_tables(dict(zip(self.replicas, streams, strict=True))), self.store
        )

    def store(self, records: DataFrame, batch: str) -> None:
        with cached(records):
            for name, replica in self.replicas.items():
                with cached(
                    validate_change_events(
                        records.filter(col("source_table") == name), replica.table
                    )
                ) as events:
                    replica.apply(events, batch)

    def read(self) -> DataFrame:
        """Return the non-deleted rows of all replicas, tagged with their `source_table`."""
        return _union_tables(
            {name: replica.read() for name, replica in self.replicas.items()}
        )

    def quarantined(self) -> DataFrame:
        """Return the malformed events quarantined from all topics."""
        return _union_tables(
            {name: replica.quarantine.read() for name, replica in self.replicas.items()}
        )


class CountryTotals(ReplicaSync):
    """Per-country statistics over the non-deleted rows of the processed flights table.

    A maximum cannot be retracted, and events may lack a `before` image. The job therefore keeps a replica of
    only the required columns, plus partial totals per country and `time_position` period. Each micro-batch
    recomputes the affected periods, then rolls up the totals from the partials instead of the replica.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, PROCESSED_FLIGHTS.only("origin_country", "velocity")
        )
        partials_schema = (
            f"period_start bigint, origin_country string, {PARTIAL_TOTALS_SCHEMA}"
        )
        totals_schema = "origin_country string, total_flights bigint, avg_velocity double, max_velocity double"
        self.partials = UpsertTable(
            spark,
            f"{folder}/partials",
            partials_schema,
            ("period_start", "origin_country"),
        )
        self.totals = UpsertTable(
            spark, f"{folder}/totals", totals_schema, ("origin_country",)
        )

    def store(self, events: DataFrame, batch: str) -> None:
        super().store(events, batch)
        self.partials.upsert(
            self._recounted(
                compute_time_ranges(filter_valid_records(events), "time_position")
            ),
            batch,
        )
        totals = self.partials.read().groupBy("origin_country").agg(*merge_totals())
        self.totals.replace(
            totals.filter(col("total_flights") > 0).select("*", mean_of_totals()), batch
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _recounted(self, ranges: TimeRangeSet) -> DataFrame:
        """Recompute the partial totals for the affected periods, zeroing groups with no remaining rows."""
        key = self.partials.key
        recomputed_df = (
            self.replica.read(ranges.holds("time_position"))
            .groupBy(
                period_start_second("time_position").alias("period_start"),
                "origin_country",
            )
            .agg(*partial_totals(finite("velocity")))
        )
        zeroed_df = (
            self.partials.read()
            .filter(ranges.holds("period_start"))
            .select(*key, lit(0).alias("total_flights"))
        )
        return last_per_key(
            recomputed_df.unionByName(zeroed_df, allowMissingColumns=True),
            key,
            ["total_flights"],
        )


def _union_tables(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("source_table"), "*")
        for name, df in dfs_by_table.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)

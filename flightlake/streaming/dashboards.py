"""Incrementally updated streaming aggregates.

Tasks pre-aggregate before the shuffle. Spark's state store holds the open groups and evicts a
window once the watermark has passed it. Each micro-batch upserts only the groups it updated.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from flightlake.functions.aggregates import (
    PARTIAL_TOTALS_SCHEMA,
    mean_of_totals,
    merge_totals,
    partial_totals,
    velocity_stats,
)
from flightlake.functions.clock import HOUR, ALLOWED_LATENESS, MINUTE, WINDOW
from flightlake.functions.geo import has_valid_coordinates
from flightlake.operators.spatial import join_boxes
from flightlake.records.states import has_key, with_message_fields
from flightlake.schema import ARRIVAL_ORDER
from flightlake.streaming.job import RollupJob, UpsertJob

log = logging.getLogger(__name__)

_WINDOW_STATS_SCHEMA = "window_start timestamp, window_end timestamp, origin_country string, flight_count bigint, avg_velocity double"


class CountryView(UpsertJob):
    """Per-country statistics over all appended state vectors, maintained incrementally."""

    columns = "origin_country string, total_flights bigint, velocity_count bigint, avg_velocity double, max_velocity double"
    key = ("origin_country",)

    def groups(self, states: DataFrame) -> DataFrame:
        return states.groupBy("origin_country").agg(
            *velocity_stats(), count("velocity").alias("velocity_count")
        )


class WindowStats(UpsertJob):
    """Message count and average velocity per country in five-minute tumbling windows on `msg_time`."""

    columns = _WINDOW_STATS_SCHEMA
    key = ("window_start", "origin_country")

    def groups(self, records: DataFrame) -> DataFrame:
        messages = with_message_fields(records, "icao24", "origin_country", "velocity")
        agg_exprs = (
            count("*").alias("flight_count"),
            avg("velocity").alias("avg_velocity"),
        )
        return _aggregate_by_window(
            self.watermarked(messages), "msg_time", WINDOW, *agg_exprs
        )


class WindowStatsConsole(WindowStats):
    """Prints each micro-batch's updated groups to the console instead of storing them."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return self.groups(records).writeStream.format("console").outputMode("update")


class SlidingHourStats(RollupJob):
    """State vector count and average velocity per country in one-hour windows sliding every five minutes.

    Each row belongs to twelve windows but is aggregated only once, into a five-minute partial aggregate.
    The hourly windows are rolled up from those partials.
    """

    columns = _WINDOW_STATS_SCHEMA
    key = ("window_start", "origin_country")
    part_columns = (
        f"window_start timestamp, origin_country string, {PARTIAL_TOTALS_SCHEMA}"
    )
    part_key = key
    reach = HOUR - WINDOW

    def groups(self, states: DataFrame) -> DataFrame:
        return _aggregate_by_window(
            self.watermarked(states, "fetch_time"),
            "fetch_time",
            WINDOW,
            *partial_totals(),
        )

    def roll_up(self, partials: DataFrame) -> DataFrame:
        hourly_totals = _aggregate_by_window(
            partials, "window_start", HOUR, *merge_totals()
        )
        return hourly_totals.select(
            "*", col("total_flights").alias("flight_count"), mean_of_totals()
        )


class EventTimeWindows(UpsertJob):
    """Message count per country in five-minute event-time windows on the aircraft's `last_contact`.

    Records whose `last_contact` is more than a minute ahead of `msg_time` are filtered out. Otherwise
    one skewed clock would advance the watermark and close the windows for all aircraft.
    """

    columns = "window_start timestamp, origin_country string, flight_count bigint"
    key = ("window_start", "origin_country")

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder, lateness)
        self._counted_before: int | None = None

    def writer(self, records: DataFrame) -> DataStreamWriter:
        if self._counted_before is None:
            self._counted_before = self._counted()
        return super().writer(records)

    def groups(self, records: DataFrame) -> DataFrame:
        has_valid_contact_time = col("last_contact").between(
            0, unix_seconds("msg_time") + MINUTE
        )
        contacts = (
            with_message_fields(records, "last_contact", "origin_country")
            .filter(has_valid_contact_time)
            .select(
                "origin_country",
                timestamp_seconds("last_contact").alias("contact_time"),
            )
            .observe("contacts", count("*").alias("offered"))
        )
        flight_count = count("*").alias("flight_count")
        return _aggregate_by_window(
            self.watermarked(contacts, "contact_time"),
            "contact_time",
            WINDOW,
            flight_count,
        )

    def report_dropped(self) -> int:
        """Log and return the number of late records dropped across this instance's runs.

        Spark's own metric counts dropped groups, not records.
        """
        aggregated_count = (
            0
            if self._counted_before is None
            else self._counted() - self._counted_before
        )
        dropped_count = self.counts["offered"] - aggregated_count
        log.info(
            "dropped %d of %d records as late", dropped_count, self.counts["offered"]
        )
        return dropped_count

    def _counted(self) -> int:
        if self.table.last_batch() is None:
            return 0
        return self.read().agg(F.sum("flight_count")).first()[0] or 0


class LatestState(UpsertJob):
    """The latest position of each aircraft, with ties broken by earliest arrival."""

    columns = (
        "icao24 string, time_position bigint, callsign string, latitude double, longitude double, "
        "baro_altitude double, velocity double, msg_time timestamp"
    )
    key = ("icao24",)

    def groups(self, records: DataFrame) -> DataFrame:
        fields = (
            "time_position",
            "callsign",
            "latitude",
            "longitude",
            "baro_altitude",
            "velocity",
        )
        positions = with_message_fields(records, "icao24", *fields).filter(
            has_key() & has_valid_coordinates()
        )
        # Bitwise NOT reverses the sort order of bigints and, unlike negation, cannot overflow.
        descending_time = bitwise_not("time_position").alias("age")
        latest_state = F.min(struct(descending_time, *ARRIVAL_ORDER, *fields)).alias(
            "newest"
        )
        return (
            positions.groupBy("icao24").agg(latest_state).select("icao24", "newest.*")
        )


class BoxOccupancy(RollupJob):
    """Message count and exact distinct aircraft count per monitored bounding box and five-minute window.

    Structured Streaming does not support exact distinct counts, and a set of all aircraft per box
    would be unbounded. The state therefore holds one row per aircraft, box and window.
    """

    columns = "box_id bigint, window_start timestamp, messages bigint, aircraft bigint"
    key = ("window_start", "box_id")
    part_columns = (
        "window_start timestamp, box_id bigint, icao24 string, messages bigint"
    )
    part_key = (*key, "icao24")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        boxes: DataFrame,
        lateness: int = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, lateness)
        self.boxes = boxes

    def groups(self, records: DataFrame) -> DataFrame:
        fields = ("icao24", "latitude", "longitude")
        positions = (
            with_message_fields(records, *fields)
            .select("msg_time", *fields)
            .filter(col("icao24").isNotNull())
        )
        return (
            join_boxes(self.watermarked(positions), self.boxes)
            .groupBy(window("msg_time", f"{WINDOW} seconds"), "box_id", "icao24")
            .agg(count("*").alias("messages"))
            .withColumn("window_start", col("window.start"))
        )

    def roll_up(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.key).agg(
            F.sum("messages").alias("messages"), count("*").alias("aircraft")
        )


def _aggregate_by_window(
    df: DataFrame, time_col: str, window_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by country over windows of `window_seconds` that slide every five minutes."""
    return (
        df.groupBy(
            window(time_col, f"{window_seconds} seconds", f"{WINDOW} seconds"),
            "origin_country",
        )
        .agg(*agg_exprs)
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )

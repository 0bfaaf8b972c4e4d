"""Per-aircraft contact sessions and signal loss alerts.

Both jobs use session windows. Sessions are merged within each partition before the shuffle, so a hot
ICAO address shuffles only one row per task and session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, struct

from flightlake.functions.clock import MINUTE, plus_seconds
from flightlake.functions.numbers import finite
from flightlake.records.states import is_airborne, with_message_fields
from flightlake.schema import ARRIVAL_ORDER
from flightlake.storage import Folder
from flightlake.streaming.job import NO_DATA_BATCHES_KEY, AppendJob

_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class ContactSessions(AppendJob):
    """Sessionizes each aircraft's messages with a 15-minute inactivity gap, emitting one row per session."""

    gap = 15 * MINUTE
    columns = "icao24 string, first_seen timestamp, last_seen timestamp, messages bigint, max_velocity double"
    settings = _LOCAL_SESSION_MERGE_CONF

    def rows(self, records_df: DataFrame) -> DataFrame:
        sessions_df = (
            with_message_fields(self.watermarked(records_df), "icao24", "velocity")
            .filter(col("icao24").isNotNull())
            .groupBy("icao24", session_window("msg_time", f"{self.gap} seconds"))
            .agg(count("*").alias("count"), F.max(finite("velocity")).alias("max"))
        )
        return self._described(sessions_df)

    def read(self) -> DataFrame:
        """Return closed sessions from the table and open sessions from the checkpointed state."""
        closed_df = super().read()
        if not Folder(self.spark, f"{self.checkpoint}/commits").children():
            return closed_df
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        return closed_df.unionByName(self._described(state_df.select("value.*")))

    def _described(self, sessions_df: DataFrame) -> DataFrame:
        """Map session aggregates from their state store column names to the output schema."""
        return sessions_df.select(
            "icao24",
            col("session_window.start").alias("first_seen"),
            plus_seconds("session_window.end", -self.gap).alias("last_seen"),
            col("count").alias("messages"),
            col("max").alias("max_velocity"),
        )


class SignalLossAlerts(AppendJob):
    """Raises an alert once the watermark advances five minutes past an airborne aircraft's last message."""

    silence = 5 * MINUTE
    columns = "icao24 string, last_seen timestamp, latitude double, longitude double"
    settings = {**_LOCAL_SESSION_MERGE_CONF, NO_DATA_BATCHES_KEY: "true"}

    def rows(self, records_df: DataFrame) -> DataFrame:
        fields = ("on_ground", "latitude", "longitude")
        # All records count toward the watermark. The extra 1 ms avoids alerting on a gap of exactly five minutes.
        watermarked_df = self.watermarked(records_df, extra_millis=1)
        return (
            with_message_fields(watermarked_df, "icao24", *fields)
            .filter(col("icao24").isNotNull())
            .groupBy("icao24", session_window("msg_time", f"{self.silence} seconds"))
            .agg(F.max(struct(*ARRIVAL_ORDER, *fields)).alias("last"))
            .select("icao24", "last.*")
            .filter(is_airborne())
            .withColumnRenamed("msg_time", "last_seen")
        )

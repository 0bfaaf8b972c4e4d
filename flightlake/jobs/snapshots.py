"""Publish landed API responses as messages or export them as CSV files."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftleft,
    timestamp_seconds,
)
from pyspark.sql.types import IntegerType, LongType

from flightlake.functions.clock import is_valid_epoch
from flightlake.functions.geo import NARROW_BOX, WIDE_BOX, BoundingBox
from flightlake.operators.picks import last_per_key
from flightlake.records.snapshots import (
    is_successful_response,
    is_valid_snapshot,
    parse_responses,
    explode_snapshot_states,
    filter_states_in_box,
)
from flightlake.records.states import to_json_messages
from flightlake.sinks.csv import truncate_snapshots, write_snapshots
from flightlake.sources.topics import Topic
from flightlake.storage import Folder, cached

log = logging.getLogger(__name__)

TOPIC_PARTITIONS = 8

# Lineage headers that trace a message back to its position in the source response.
LINEAGE_FIELDS = {"snapshot_id": LongType(), "state_index": IntegerType()}

# An offset is the snapshot_id followed by this many bits of state_index, so that offsets preserve the API's order.
_STATE_INDEX_BITS = 20


def collect(
    responses_df: DataFrame,
    topic: Topic,
    batch: str,
    box: BoundingBox = WIDE_BOX,
    max_states: int | None = None,
) -> dict[str, int]:
    """Publish one JSON message per state inside `box`, skipping failed responses.

    `max_states` limits the feed to the first N entries of each snapshot. Returns the counts of states
    received and published.
    """
    observation = Observation()
    states_df = explode_snapshot_states(
        parse_responses(responses_df), max_states
    ).observe(
        observation,
        count("*").alias("received"),
        count_if(box.holds_position()).alias("published"),
    )
    metadata_columns = {
        "msg_time": col("received_at"),
        "msg_partition": pmod("snapshot_id", lit(TOPIC_PARTITIONS)).cast("int"),
        "msg_offset": shiftleft("snapshot_id", _STATE_INDEX_BITS).bitwiseOR(
            col("state_index")
        ),
    }
    messages_df = to_json_messages(
        states_df.filter(box.holds_position()).withColumns(metadata_columns),
        headers=tuple(LINEAGE_FIELDS),
    )
    metrics = (
        observation.get
        if topic.publish(messages_df, batch)
        else {"received": 0, "published": 0}
    )
    log.info(
        "received %d states and published %d to %s",
        metrics["received"],
        metrics["published"],
        topic.name,
    )
    return metrics


def export_csv(
    responses_df: DataFrame, output_path: str, box: BoundingBox = NARROW_BOX
) -> dict[str, int]:
    """Write each snapshot's states inside `box` as CSV, keeping only the last landed snapshot per timestamp.

    Returns the counts of total, failed and unreadable responses.
    """
    is_rerun = Folder(responses_df.sparkSession, output_path).exists()
    with cached(
        parse_responses(responses_df).withColumn("states", filter_states_in_box(box))
    ) as snapshots_df:
        latest_df = last_per_key(
            snapshots_df.filter(is_valid_snapshot() & is_valid_epoch("time")),
            ["time"],
            ["snapshot_id"],
        )
        timestamped_df = latest_df.withColumn("fetch_time", timestamp_seconds("time"))
        write_snapshots(explode_snapshot_states(timestamped_df), output_path)
        if is_rerun:
            truncate_snapshots(
                timestamped_df.filter(array_size("states") == 0), output_path
            )
        counts_df = snapshots_df.agg(
            count("*").alias("responses"),
            count_if(~is_successful_response()).alias("failed"),
            count_if(is_successful_response() & col("time").isNull()).alias(
                "unreadable"
            ),
        )
        metrics = counts_df.first().asDict()
    log.info(
        "of %(responses)d responses, %(failed)d failed and %(unreadable)d were unreadable",
        metrics,
    )
    return metrics

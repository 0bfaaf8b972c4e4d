"""Repair and reprocess quarantined messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from flightlake.records.states import (
    clean_states,
    has_key,
    limit_violations_by_field,
    with_message_fields,
)
from flightlake.schema import ARRIVAL_ORDER, STATE_FIELDS
from flightlake.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def repair_quarantined_messages(quarantined_df: DataFrame) -> DataFrame:
    """Return the quarantined messages that have a valid key, with all invalid fields set to null."""
    states_df = clean_states(
        with_message_fields(quarantined_df, *STATE_FIELDS, quoted_numbers=True)
    )
    repaired_columns = {
        name: when(~violation, col(name))
        for name, violation in limit_violations_by_field().items()
    }
    return (
        states_df.withColumns(repaired_columns)
        .filter(has_key())
        .select(*ARRIVAL_ORDER, *STATE_FIELDS)
    )


def redrive(quarantined_df: DataFrame, warehouse: Warehouse) -> int:
    """Insert the first repaired message for each key missing from the warehouse; return the inserted count.

    A track should not lose a position because of one invalid field. Run this after the consumer has caught up,
    so that a valid resend takes precedence over a repaired message.
    """
    warehouse.create()
    repaired_df = repair_quarantined_messages(quarantined_df).withColumn(
        "ingestion_time", current_timestamp()
    )
    inserted_count = warehouse.append_unseen(repaired_df, ARRIVAL_ORDER)
    log.info("saved %d repaired rows", inserted_count)
    return inserted_count

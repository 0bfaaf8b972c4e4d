"""Tests for the reads and computation done during ingestion, and for correct handling of edge-case rows.

All messages and stored rows are synthetic; some are intentionally corrupted.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from flightlake.plans import ingestion
from flightlake.session import session_settings, side_by_side
from flightlake.streaming import ingest
from tests.awkward import MIDNIGHT, write_tables
from tests.compare import assert_same_rows, get_physical_plan
from tests.messages import at, state


def topic(*values: dict | bytes | None) -> list[dict]:
    """Build topic records from the given values, with timestamps one second apart."""
    encoded = (
        json.dumps(value).encode() if isinstance(value, dict) else value
        for value in values
    )
    return [
        {
            "topic": "raw",
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_value": value,
            "msg_time": at(offset),
        }
        for offset, value in enumerate(encoded)
    ]


def test_inserted_rows_are_found_by_predicate_pushdown_without_join(spark, tmp_path):
    existing_rows = [state("old", ingestion_time=at(0))]
    messages = topic(state("old"), state("new"))
    data_dir = write_tables(
        tmp_path, {"flights_raw": existing_rows, "flight_messages": messages}
    )
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        inserted_df = ingestion.ingest_resume_existing_table(spark, data_dir)
    assert_same_rows(inserted_df.select("icao24"), [("new",)])
    plan = get_physical_plan(inserted_df)
    assert (
        "GreaterThanOrEqual(ingestion_time" in plan
        and "Join" not in plan
        and "Exchange" not in plan
    )
    for file in inserted_df.inputFiles():
        footer = pq.read_metadata(file)
        assert (
            footer.row_group(0)
            .column(footer.schema.names.index("ingestion_time"))
            .physical_type
            == "INT64"
        )


def test_existing_keys_are_not_reported_as_inserted_regardless_of_ingestion_time(
    spark, tmp_path
):
    now = datetime.now(UTC)
    times = {
        "old": at(0),
        "undated": None,
        "recent": now,
        "postdated": now + timedelta(days=400),
    }
    existing_rows = [
        state(name, ingestion_time=time) for name, time in times.items()
    ] * 2
    existing_rows += [state("repeated", ingestion_time=time) for time in times.values()]
    null_key_rows = [state(None, ingestion_time=time) for time in times.values()] + [
        state("timeless", time_position=None)
    ]
    messages = topic(
        *map(state, [*times, "repeated", "new", "new", "", None]),
        None,
        b"",
        b"{cut off"
    )
    data_dir = write_tables(
        tmp_path,
        {"flights_raw": existing_rows + null_key_rows, "flight_messages": messages},
    )
    inserted_df = ingestion.ingest_resume_existing_table(spark, data_dir).select(
        "icao24", "time_position"
    )
    assert_same_rows(
        inserted_df,
        [
            ("new", MIDNIGHT),
            ("", MIDNIGHT),
            *[(None, MIDNIGHT)] * 4,
            ("timeless", None),
        ],
    )


def test_batch_is_fully_decoded_once_before_writes_start(
    spark, feed, folder, monkeypatch
):
    decode_count = spark.sparkContext.accumulator(0)
    counts_at_start = []

    def count_decode(value):
        decode_count.add(1)
        return value

    def spy_side_by_side(*args):
        counts_at_start.append(decode_count.value)
        return side_by_side(*args)

    monkeypatch.setattr(ingest, "side_by_side", spy_side_by_side)
    feed.add((0, b"{cut off")).add((1, state("a"))).add((2, state("b")))
    stream_df = feed.stream().withColumn(
        "msg_value", udf(count_decode, "binary").asNondeterministic()("msg_value")
    )
    job = ingest.StreamingProcessor(spark, folder).drain(stream_df)
    assert (counts_at_start[0], decode_count.value, job.counts["read"]) == (3, 3, 3)


@pytest.mark.parametrize(
    "values, quarantined, saved",
    [
        ([], 0, 0),
        ([b'"keep-alive"'], 0, 0),
        ([None, b"", state(None)], 3, 0),
        ([state(), state(), b"{"], 1, 1),
    ],
)
def test_quarantine_directory_is_created_only_for_rejected_messages(
    spark, feed, folder, values, quarantined, saved
):
    job = ingest.StreamingProcessor(spark, folder).drain(
        feed.add(*enumerate(values)).stream()
    )
    assert (job.quarantine.read().count(), job.warehouse.read().count()) == (
        quarantined,
        saved,
    )
    assert Path(job.quarantine.path).exists() == bool(quarantined)

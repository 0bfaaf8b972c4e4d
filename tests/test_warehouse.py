"""Tests for the Parquet and JDBC implementations of the keyed warehouse table.

The JDBC tests use the embedded Derby database bundled with Spark, which runs in the test JVM.
"""

import uuid
from datetime import date

import pytest

from flightlake.operators.picks import first_per_key
from flightlake.records.states import clean_states
from flightlake.schema import WAREHOUSE_ROW_SCHEMA
from flightlake.sinks import warehouse as module
from flightlake.sinks.jdbc import ConnectionConfig, JdbcWarehouse, open_warehouse
from flightlake.sinks.warehouse import ParquetWarehouse
from flightlake.storage import checkpointed
from flightlake.streaming.ingest import Consumer
from tests.compare import assert_same_rows
from tests.messages import at, state

# Dummy connection settings for testing.
ENVIRONMENT = {
    "POSTGRES_HOST": "db.invalid",
    "POSTGRES_DB": "air",
    "POSTGRES_USER": "u",
    "POSTGRES_PASSWORD": "made-up",
}


@pytest.fixture(params=["parquet", "jdbc"])
def warehouse(request, spark, tmp_path):
    if request.param == "parquet":
        return ParquetWarehouse(spark, str(tmp_path / "flights_raw"))
    return JdbcWarehouse(
        spark,
        ConnectionConfig(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=3
        ),
    )


def stored_rows(spark, *states):
    return clean_states(spark.createDataFrame(list(states), WAREHOUSE_ROW_SCHEMA))


def test_ping_requires_table_and_create_is_idempotent(spark, warehouse):
    with pytest.raises(ConnectionError):
        warehouse.ping()
    warehouse.create()
    assert warehouse.read().isEmpty()
    df = stored_rows(
        spark,
        state(
            callsign="",
            sensors=[3, None],
            position_source=-32768,
            ingestion_time=at(0.5),
        ),
    )
    warehouse.append(df)
    warehouse.create()
    warehouse.ping()
    assert_same_rows(warehouse.read(), df)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_first_write_wins(spark, warehouse, monkeypatch, max_broadcast):
    monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", max_broadcast)
    far_future = 10**15
    warehouse.create()
    first_df = stored_rows(
        spark,
        state(velocity=2.0),
        state(velocity=1.0),
        state(second=far_future, velocity=3.0),
    )
    second_df = stored_rows(
        spark,
        state(velocity=0.0),
        state(second=far_future, velocity=0.0),
        state("ABC123", velocity=4.0),
    )
    assert [
        warehouse.append_unseen(df, ["velocity"])
        for df in (first_df, second_df, second_df)
    ] == [2, 1, 0]
    assert_same_rows(warehouse.read().select("velocity"), [(1.0,), (3.0,), (4.0,)])


@pytest.mark.parametrize("max_broadcast, compared", [(0, 9), (100, 4)])
def test_only_small_batches_drop_existing_keys_before_shuffle(
    spark, tmp_path, monkeypatch, max_broadcast, compared
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    row_counts = []

    def first_per_key_spy(df, key, order):
        row_counts.append(df.count())
        return first_per_key(df, key, order)

    monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", max_broadcast)
    monkeypatch.setattr(module, "first_per_key", first_per_key_spy)
    warehouse.append(
        stored_rows(
            spark, *(state(icao24, velocity=9.0) for icao24 in ["seen", "seen", None])
        )
    )
    batch = [
        state(icao24, velocity=float(i))
        for i, icao24 in enumerate(["", None, "", None, *["seen"] * 5])
    ]
    assert (
        warehouse.append_unseen(stored_rows(spark, *batch), ["velocity"]),
        row_counts,
    ) == (2, [compared])
    expected = [("seen", 9.0), ("seen", 9.0), (None, 9.0), ("", 0.0), (None, 1.0)]
    assert_same_rows(warehouse.read().select("icao24", "velocity"), expected)


def test_read_days_uses_inclusive_utc_date_range(spark, warehouse):
    timestamps = [None, at(-0.001), at(0), at(2 * 86400 - 0.001), at(2 * 86400)]
    warehouse.create()
    warehouse.append(
        stored_rows(
            spark,
            *(state(str(i), ingestion_time=ts) for i, ts in enumerate(timestamps)),
        )
    )
    assert_same_rows(
        warehouse.read_days(date(2024, 2, 1), date(2024, 2, 2)).select("icao24"),
        [("2",), ("3",)],
    )


def test_consumer_with_new_checkpoint_appends_only_new_keys(
    spark, warehouse, feed, folder
):
    feed.add(
        (5, state(velocity=2)), (1, state(velocity="n/a")), (3, state(velocity="1"))
    )
    assert Consumer(spark, folder, warehouse).drain(feed.stream()).counts["saved"] == 1
    feed.add((0, state(velocity=0)), (9, state(second=1, velocity=3)))
    assert (
        Consumer(spark, f"{folder}-again", warehouse)
        .drain(feed.stream())
        .counts["saved"]
        == 1
    )
    assert_same_rows(warehouse.read().select("velocity"), [(1.0,), (3.0,)])


def test_append_unseen_prunes_unrelated_day_partitions(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    unrelated_partition = tmp_path / "position_day=2023-06-01"
    unrelated_partition.mkdir()
    (unrelated_partition / "unreadable.parquet").write_text("made up, and no Parquet")
    assert warehouse.append_unseen(stored_rows(spark, state()), []) == 1


def test_orphaned_files_from_aborted_write_are_not_committed(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    df = stored_rows(spark, state())
    df.write.parquet(
        f"{tmp_path}/_temporary/0/task_202402010000_0001_m_000000/position_day=2024-02-01"
    )
    assert warehouse.append_unseen(df, []) == 1
    assert_same_rows(warehouse.read(), df)


@pytest.mark.parametrize("warehouse", ["jdbc"], indirect=True)
def test_jdbc_write_recovers_from_duplicate_task_commit(spark, warehouse, monkeypatch):
    df = stored_rows(spark, state("first"), state("second"))
    original_append = warehouse.append

    def append_with_duplicate_commit(new_df):
        monkeypatch.undo()
        checkpointed_df = checkpointed(new_df)
        original_append(df.filter("icao24 = 'first'"))
        return original_append(checkpointed_df)

    warehouse.create()
    monkeypatch.setattr(warehouse, "append", append_with_duplicate_commit)
    warehouse.append_unseen(df, [])
    assert_same_rows(warehouse.read(), df)


@pytest.mark.parametrize("warehouse", ["jdbc"], indirect=True)
def test_jdbc_write_replaces_null_characters(spark, warehouse):
    warehouse.create()
    assert [
        warehouse.append_unseen(stored_rows(spark, state("a\0b")), []) for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        warehouse.read().select("icao24"), [("a\N{REPLACEMENT CHARACTER}b",)]
    )


def test_connection_config_is_loaded_from_environment(spark, monkeypatch):
    with pytest.raises(ValueError, match="POSTGRES_USER, POSTGRES_PASSWORD"):
        ConnectionConfig.from_environment(
            {"POSTGRES_HOST": "db.invalid", "POSTGRES_DB": "air"}
        )
    for name, value in {**ENVIRONMENT, "POSTGRES_PORT": "6543"}.items():
        monkeypatch.setenv(name, value)
    warehouse = open_warehouse(spark, "postgres:flights_raw")
    assert (warehouse.connection.url, warehouse.table) == (
        "jdbc:postgresql://db.invalid:6543/air",
        "flights_raw",
    )
    assert warehouse.connection.properties[
        "password"
    ] == "made-up" and "made-up" not in repr(warehouse.connection)

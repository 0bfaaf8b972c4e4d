"""Tests for day-partitioned tables: partition pruning and recovery from failed maintenance. All rows are synthetic."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from flightlake.schema import ARCHIVE_ROW_SCHEMA, WAREHOUSE_ROW_SCHEMA
from flightlake.sinks import days
from flightlake.sinks.days import DayPartitions, StreamingAnalyticTable
from flightlake.sinks.parquet import write_parquet
from flightlake.sinks.warehouse import ParquetWarehouse
from tests.compare import get_physical_plan, rows
from tests.messages import at, state

DAY = 86400


def collect_addresses(df):
    return [address for (address,) in rows(df.select("icao24"))]


def make_archive_df(spark, **seconds):
    return spark.createDataFrame(
        [state(address, fetch_time=at(second)) for address, second in seconds.items()],
        ARCHIVE_ROW_SCHEMA,
    )


def make_warehouse_df(spark, **seconds):
    states = [
        state(address, second, callsign=address, ingestion_time=at(second))
        for address, second in seconds.items()
    ]
    return spark.createDataFrame(states, WAREHOUSE_ROW_SCHEMA)


def die(*_):
    raise OSError("made-up crash")


def test_ingestion_date_range_prunes_partitions(spark, folder):
    warehouse = ParquetWarehouse(spark, folder)
    warehouse.append(make_warehouse_df(spark, old=-DAY, new=0))
    for df in (
        warehouse.read_days(date(2024, 2, 1), date(2024, 2, 1)),
        warehouse.read_since(at(0)),
    ):
        (filters,) = (
            line
            for line in get_physical_plan(df).splitlines()
            if line.startswith("PartitionFilters")
        )
        assert "ingestion_day" in filters and collect_addresses(df) == ["new"]


def test_compaction_is_atomic_and_skips_unchanged_partitions(
    spark, folder, monkeypatch
):
    warehouse = ParquetWarehouse(spark, folder)
    warehouse.append(
        make_warehouse_df(spark, a=-DAY, b=0).union(
            spark.createDataFrame([state("c", 10**15)], WAREHOUSE_ROW_SCHEMA)
        )
    )
    warehouse.append(make_warehouse_df(spark, d=-DAY, e=0))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(DayPartitions, "advance", die)
        warehouse.compact()
    assert collect_addresses(warehouse.read()) == list("abcde")

    assert (
        len(warehouse.compact())
        == len(warehouse.days.superseded())
        == len(warehouse.read().inputFiles())
        == 3
    )
    assert warehouse.append_unseen(make_warehouse_df(spark, a=-DAY, f=0), []) == 1
    assert [warehouse.compact() for _ in range(2)] == [["2024-02-01"], []]
    assert collect_addresses(warehouse.read()) == list("abcdef")


def test_compacted_files_support_data_skipping(spark, folder):
    warehouse = ParquetWarehouse(spark, folder)
    addresses = [f"n{i * 7 % 500:03}" for i in range(500)]
    warehouse.append(make_warehouse_df(spark, **dict.fromkeys(addresses, 0)))
    warehouse.compact()
    (file,) = Path(folder).glob("*/generation=1/*/*.parquet")
    assert [
        address for (address,) in duckdb.sql(f"SELECT icao24 FROM '{file}'").fetchall()
    ] == sorted(addresses)
    probe_query = (
        "SELECT bloom_filter_excludes FROM parquet_bloom_probe('{}', 'callsign', '{}')"
    )
    assert [
        duckdb.sql(probe_query.format(file, callsign)).fetchall()[0][0]
        for callsign in ("n123", "n123x")
    ] == [False, True]


def test_last_hour_read_scans_only_its_day_partition(spark, folder):
    table = StreamingAnalyticTable(spark, folder)
    table.append(make_archive_df(spark, old=-1, morning=0, recent=7200), "first")
    last_hour_df = table.read_since(at(3600))
    assert collect_addresses(last_hour_df) == ["recent"]
    assert all("fetch_day=2024-02-01" in file for file in last_hour_df.inputFiles())
    assert "PartitionFilters" in get_physical_plan(last_hour_df)


def test_closed_partitions_move_exactly_once_despite_late_data_and_crash(
    spark, folder, monkeypatch
):
    table = StreamingAnalyticTable(spark, f"{folder}/table")
    store_path = f"{folder}/store"
    table.append(make_archive_df(spark, closed=-1, open=0), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(DayPartitions, "advance", die)
        table.move_closed_days(store_path, at(5))
    assert (
        collect_addresses(table.read()),
        collect_addresses(table.read_moved(store_path)),
    ) == (["closed", "open"], [])

    assert [table.move_closed_days(store_path, at(5)) for _ in range(2)] == [
        ["2024-01-31"],
        [],
    ]
    table.append(make_archive_df(spark, late=-2, new=1), "second")
    table.move_closed_days(store_path, at(5))
    assert (
        collect_addresses(table.read()),
        collect_addresses(table.read_moved(store_path)),
    ) == (["new", "open"], ["closed", "late"])


def test_batch_retry_after_partition_move_is_idempotent(spark, folder, monkeypatch):
    table = StreamingAnalyticTable(spark, f"{folder}/table")
    store_path = f"{folder}/store"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(
            days,
            "write_parquet",
            lambda *args, **kwargs: die(write_parquet(*args, **kwargs)),
        )
        table.append(make_archive_df(spark, late=-1), "first")
    table.move_closed_days(store_path, at(5))
    table.append(make_archive_df(spark, late=-1), "first")
    assert collect_addresses(table.read().union(table.read_moved(store_path))) == [
        "late"
    ]

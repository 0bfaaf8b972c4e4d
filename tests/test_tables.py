"""Tables that are written batch by batch, and the folders that they live in."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from flightlake.session import session_settings
from flightlake.sinks import tables
from flightlake.sinks.tables import AppendTable, TotalsTable, UpsertTable
from flightlake.storage import (
    Folder,
    MetadataStore,
    new_workspace_path,
    get_shared_folder,
)
from tests.compare import assert_same_rows, get_physical_plan

SCHEMA = "key string, value int"


def pairs(spark, *items):
    return spark.createDataFrame(list(items), SCHEMA).coalesce(1)


def simulate_partial_write(rows, path):
    """What a crash leaves behind: data files without the success marker."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)


def test_append_skips_a_stored_batch_and_redoes_a_half_written_one(spark, folder):
    table = AppendTable(spark, folder, SCHEMA)
    assert table.read().isEmpty()
    assert table.append(pairs(spark, ("a", 1)), "one")
    assert not table.append(pairs(spark, ("a", 1)), "one")
    simulate_partial_write(pairs(spark, ("b", 2)), f"{folder}/batch=two")
    assert table.append(pairs(spark, ("b", 2), ("c", 3)), "two")
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_upsert_hides_a_half_written_batch_and_ignores_a_repeated_one(spark, folder):
    table = UpsertTable(spark, folder, SCHEMA, ["key"])
    table.upsert(pairs(spark, ("a", 1), (None, 1)), "one")
    simulate_partial_write(
        pairs(spark, ("a", 99)), f"{folder}/v0000000001-0000000001-two"
    )
    assert_same_rows(table.read(), [("a", 1), (None, 1)])
    table.upsert(pairs(spark, ("a", None), (None, 0)), "two")
    table.upsert(pairs(spark, ("a", 1), (None, 1)), "one")
    assert_same_rows(table.read(), [("a", None), (None, 0)])


def test_folding_keeps_the_content_and_few_folders_to_read(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    table = UpsertTable(spark, folder, SCHEMA, ["key"])
    wanted = {}
    chance = random.Random(8)
    for number in range(11):
        batch = dict.fromkeys(chance.sample("abcdef", 2), -number)
        if number == 6:
            table.replace(pairs(spark, *batch.items()), f"batch-{number}")
            wanted = batch
        else:
            table.upsert(pairs(spark, *batch.items()), f"batch-{number}")
            wanted |= batch
        assert_same_rows(table.read(), list(wanted.items()))
    in_use = {Path(file).parent.name for file in table.read().inputFiles()}
    stale = {Path(path).name for path in table.superseded()}
    assert len(in_use) == 3 and len(stale) == 8 and not in_use & stale


def test_a_few_changes_neither_shuffle_nor_rewrite_the_bulk_of_a_table(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    table = UpsertTable(spark, folder, SCHEMA, ["key"])
    table.replace(
        spark.range(30_000).selectExpr("nullif(string(id), '0') AS key", "1 AS value"),
        "bulk",
    )
    table.upsert(pairs(spark, (None, 2), ("new", 2), ("7", 2)), "one")
    table.upsert(pairs(spark, ("7", 3)), "two")
    result = table.read()
    assert_same_rows(result.groupBy("value").count(), [(1, 29_998), (2, 2), (3, 1)])
    assert {
        Path(file).parent.name.rpartition("-")[2] for file in result.inputFiles()
    } == {"bulk", "two"}
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(result)


def test_a_write_makes_as_many_file_system_calls_in_an_old_table_as_in_a_young_one(
    spark, folder, monkeypatch
):
    table = UpsertTable(spark, folder, SCHEMA, ["key"])
    calls = []

    def calls_of_write(batch):
        calls.clear()
        table.upsert(pairs(spark, ("a", 1)), batch)
        return list(calls)

    for name in ("exists", "children", "read_bytes", "write_bytes", "remove"):
        method = getattr(Folder, name)
        monkeypatch.setattr(
            Folder,
            name,
            lambda *values, method=method: calls.append(method) or method(*values),
        )
    *_, young = map(calls_of_write, "abc")
    for number in range(10_000):
        Path(folder, f"v0000000000-0000000000-stale{number}").mkdir()
    assert calls_of_write("d") == young
    assert "children" not in {method.__name__ for method in young}


def test_a_job_expires_only_its_own_superseded_versions_and_only_after_a_while(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "GRACE_WRITES", 1)
    UpsertTable(spark, folder, SCHEMA, ["key"]).replace(
        pairs(spark, ("a", 0)), "earlier"
    )
    table = UpsertTable(spark, folder, SCHEMA, ["key"])
    for number, batch in enumerate(["expired", "graced", "live"]):
        table.replace(pairs(spark, ("a", number)), batch)
    assert sorted(path.name.rpartition("-")[2] for path in Path(folder).glob("v*")) == [
        "earlier",
        "graced",
        "live",
    ]
    assert_same_rows(table.read(), [("a", 2)])


@pytest.mark.parametrize("kept_bytes", [0, 9])
def test_a_note_survives_a_write_that_was_cut_short(spark, folder, kept_bytes):
    note = MetadataStore(spark, folder, "note")
    assert note.read() == {}
    for number in range(3):
        note.write({"number": number})
    assert note.read() == {"number": 2}
    file = Path(folder, "_note-0.json")
    file.write_bytes(file.read_bytes()[:kept_bytes])
    assert note.read() == {"number": 1}


def test_totals_add_up_across_folds(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    table = TotalsTable(spark, folder, "key string")
    for number in (1, 2, 2, 3):
        totals = spark.createDataFrame(
            [("a", 2, 1, 10.0 * number, 10.0 * number)], table.schema
        )
        table.upsert(totals, f"batch-{number}")
    assert_same_rows(table.read(), [("a", 6, 3, 60.0, 30.0)])


def test_workspaces_lie_in_the_shared_folder(spark):
    first = new_workspace_path(spark, "job")
    second = new_workspace_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_a_cluster_must_name_its_shared_folder():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)


def test_settings_are_handed_back_after_an_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        raise ZeroDivisionError
    assert [spark.conf.get(key) for key in settings] == ["8", "0"]

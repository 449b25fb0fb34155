"""Test that table writes lose no data on failure and avoid unnecessary rewrites."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swapbars.sources import batches
from swapbars.sources.tables import (
    AppendOnlyTable,
    DailyTable,
    SnapshotTable,
    UnknownLayoutError,
)
from swapbars.sources.wait_lists import WaitList
from tests.chains import at, frame
from tests.comparing import to_sorted_tuples
from tests.sabotage import list_data_files, dying_before_finish, count_rows, unreadable

BARS = "name STRING, start_ts TIMESTAMP, volume INT"
DAY = 86400


def inject_failure(df):
    return df.withColumn(
        "volume", F.expr("if(volume > 0, raise_error('lost executor'), volume)")
    )


def test_append_new_inserts_only_new_keys_and_preserves_existing_files(spark, tmp_path):
    table = AppendOnlyTable(
        spark,
        str(tmp_path / "t"),
        "id INT, size INT",
        ["id"],
        partitions={"band": "size DIV 10"},
    )
    assert table.read().isEmpty()
    assert table.append_new(table.empty()) == 0
    assert (
        table.append_new(frame(spark, table.schema, [(1, 5), (2, 15), (3, None)])) == 3
    )
    initial_files = set(table.read().inputFiles())
    assert (
        table.append_new(
            frame(spark, table.schema, [(2, 15), (4, 15)]), table.read(band=[1])
        )
        == 1
    )
    assert table.append_new(table.read()) == 0
    assert initial_files < set(table.read().inputFiles())
    assert to_sorted_tuples(table.read(band=[1, None]), "id") == [(2,), (3,), (4,)]
    assert table.read(band=[]).isEmpty()


def test_upsert_writes_only_input_rows_without_reading_existing_data(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "t"), BARS, ["name", "start_ts"])
    table.upsert(
        frame(
            spark,
            BARS,
            [
                ("a", at(0), 1),
                (None, at(DAY), 2),
                ("b", at(DAY), 3),
                ("d", at(DAY + 3600), 5),
            ],
        )
    )
    initial_files = list_data_files(table.path)
    initial_snapshot = table.read()
    with unreadable(initial_files):
        assert (
            table.upsert(
                frame(spark, BARS, [(None, at(DAY), 20), ("c", at(2 * DAY), None)])
            )
            == 2
        )
        assert table.upsert(table.empty()) == 0
    assert count_rows(list_data_files(table.path) - initial_files) == 2
    assert to_sorted_tuples(table.read(), "name", "volume") == [
        (None, 20),
        ("a", 1),
        ("b", 3),
        ("c", None),
        ("d", 5),
    ]
    assert to_sorted_tuples(table.read(day=["2026-03-03"]), "volume") == [
        (3,),
        (5,),
        (20,),
    ]
    assert to_sorted_tuples(initial_snapshot, "volume") == [(1,), (2,), (3,), (5,)]


def test_read_requires_only_current_files_and_latest_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_BATCHES_PER_FOLDER", 2)
    table, table_copy = (
        DailyTable(spark, str(tmp_path / name), BARS, ["name", "start_ts"])
        for name in ("t", "copy")
    )
    for rows in (
        [("a", at(0), 1), ("b", at(DAY), 2)],
        [("c", at(DAY), 3)],
        [("c", at(DAY), 4)],
    ):
        table.upsert(frame(spark, BARS, rows))
    assert table.superseded().count() == 1 and table.touched_since(1) == ["2026-03-03"]
    assert table.compact(day=["2026-03-03"]) == 2
    superseded_files = [
        Path(file).name for (file,) in to_sorted_tuples(table.superseded())
    ]
    assert len(superseded_files) == 3

    def get_ignored_names(folder: str, _: list[str]) -> list[str]:
        return (
            superseded_files
            if folder.endswith("2026-03-03")
            else ["0000000", "0000001"]
        )

    shutil.copytree(table.path, table_copy.path, ignore=get_ignored_names)
    assert (
        to_sorted_tuples(table_copy.read(), "name", "volume")
        == [("a", 1), ("b", 2), ("c", 4)]
        and table_copy.touched_since(1) is None
    )


@pytest.mark.parametrize("kind", [DailyTable, SnapshotTable])
def test_failed_write_leaves_table_unchanged_and_writable(spark, tmp_path, kind):
    table = kind(
        spark, str(tmp_path / "t"), BARS, *[["name", "start_ts"]] * (kind is DailyTable)
    )
    write = table.upsert if kind is DailyTable else table.replace
    write(frame(spark, BARS, [("a", at(0), 1)]))
    failed_batch = frame(spark, BARS, [("a", at(0), 9), ("half", at(0), 9)])
    with pytest.raises(Exception, match="lost executor"):
        write(inject_failure(failed_batch))
    with dying_before_finish(table):
        write(failed_batch)
    assert count_rows(list_data_files(table.path)) == 3 and to_sorted_tuples(
        table.read(), "name", "volume"
    ) == [("a", 1)]
    write(table.read().union(frame(spark, BARS, [("b", at(0), 2)])))
    assert to_sorted_tuples(table.read(), "name", "volume") == [("a", 1), ("b", 2)]
    if kind is SnapshotTable:
        assert {Path(path).name for path in table.superseded()} - {"batch=2"} == {
            "batch=1",
            "batch=3",
        }


@pytest.mark.parametrize("kind", [AppendOnlyTable, DailyTable, SnapshotTable])
def test_unknown_layout_raises_on_read_and_write(spark, tmp_path, kind):
    (tmp_path / "version=000000007").mkdir()
    table = kind(spark, str(tmp_path), BARS)
    with pytest.raises(UnknownLayoutError):
        table.read()
    with pytest.raises(UnknownLayoutError):
        (table.replace if kind is SnapshotTable else table.append)(table.empty())


def test_wait_list_retains_entries_until_released_and_allows_requeuing(spark, tmp_path):
    schema = "awaited INT, note STRING"
    wait_list = WaitList(spark, str(tmp_path / "t"), schema, "awaited", "awaited % 2")
    assert wait_list.buckets() == [] and wait_list.waiting().isEmpty()
    wait_list.add(frame(spark, schema, [(1, "a"), (1, "b"), (2, "c"), (3, "d")]))
    ready_entries = wait_list.ready(
        frame(spark, "awaited INT", [(1,), (2,)]), wait_list.buckets([1, 5])
    )
    assert to_sorted_tuples(ready_entries, "note") == [("a",), ("b",)]
    wait_list.release(ready_entries)
    wait_list.add(frame(spark, schema, [(1, "e")]))
    assert to_sorted_tuples(wait_list.waiting(), "note") == [("c",), ("d",), ("e",)]

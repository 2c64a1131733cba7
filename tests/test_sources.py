"""Test batch tables, scratch space and JDBC. The database is embedded in Spark's JVM and opens no port."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from tests.support import crash_before, collect_sorted_rows
from tillhouse import schemas
from tillhouse.session import create_small_dataframe
from tillhouse.sources.batch_tables import (
    BatchTable,
    KeyedTable,
    TotalsTable,
    PendingTable,
)
from tillhouse.sources.files import Location, OwnFolder
from tillhouse.sources.scratch import ScratchSpace, get_checkpoint_dir
from tillhouse.sources.tables import write_table

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.ID, value=schemas.COUNT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def test_listing_handles_special_characters_and_skips_hidden_files(spark, tmp_path):
    directory = Location(spark, str(tmp_path)) / "a, {b}"
    assert directory.names() == []
    for name in ("x,y}", "_hidden", ".hidden", "100% [new]"):
        directory.add_file(name, name)
    assert directory.names() == ["100% [new]", "x,y}"]
    assert (directory / "x,y}").read_text() == "x,y}"


def test_batch_append_is_atomic_and_exactly_once(spark, pairs, out):
    table = BatchTable(Location(spark, out), KEY_VALUE_SCHEMA)
    table.append(0, pairs((1, 1)))
    with crash_before(Location, "add_file", lambda *_: True):
        table.append(1, pairs((2, 2)))
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.append(table.next_batch(), pairs((3, 3)))
    assert collect_sorted_rows(table.read()) == [(1, 1), (3, 3)]
    assert collect_sorted_rows(spark.read.parquet(out), *KEY_VALUE_SCHEMA.names) == [
        (1, 1),
        (3, 3),
    ]


def test_superseded_versions_are_removed_only_by_the_run_that_wrote_them(
    spark, pairs, out
):
    BatchTable(Location(spark, out), KEY_VALUE_SCHEMA).replace(0, pairs((0, 0)))
    table = BatchTable(Location(spark, out), KEY_VALUE_SCHEMA)
    for batch_id in range(1, 5):
        table.replace(batch_id, pairs((batch_id, 0)))
    assert table.location.names() == ["batch=0", "batch=3", "batch=4"]
    assert (
        collect_sorted_rows(table.read(before=4)),
        collect_sorted_rows(table.read()),
    ) == ([(3, 0)], [(4, 0)])


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (KeyedTable, [(None, 4), (0, 1), (1, 1)]),
        (TotalsTable, [(None, 10), (0, 3), (1, 2)]),
    ],
)
def test_upserts_are_idempotent_across_compactions_and_replays(
    spark, pairs, out, kind, expected
):
    table = kind(Location(spark, out), KEY_VALUE_SCHEMA, ["key"], fold_after=3)
    for batch_id in (0, 1, 2, 3, 3, 4, 4):
        table.upsert(batch_id, pairs((None, batch_id), (batch_id % 2, 1)))
    assert table.batches() == [3, 4]
    assert collect_sorted_rows(table.read()) == expected


@pytest.mark.parametrize("fold_after", [100, 2])
def test_pending_table_removes_released_rows_but_keeps_later_rows_with_same_key(
    spark, pairs, out, fold_after
):
    table = PendingTable(Location(spark, out), KEY_VALUE_SCHEMA, "key", fold_after)
    changes = [
        ([(1, 10), (2, 20)], None),
        ([(1, 11)], None),
        ([(3, 30)], 1),
        ([(1, 12)], 3),
    ]
    for batch_id, (new_rows, resolved_key) in enumerate(changes):
        released_df = (
            table.waiting_for(pairs((resolved_key, 0)), batch_id)
            if resolved_key
            else None
        )
        if resolved_key == 1:
            assert collect_sorted_rows(released_df) == [(1, 10), (1, 11)]
        table.stage_change(batch_id, pairs(*new_rows), released_df)
        table.publish(batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 12), (2, 20)]
    assert table.batches() == ([2, 3] if fold_after == 2 else [0, 1, 2, 3])


def test_overwrite_archives_previous_table_in_hidden_directory(spark, pairs, out):
    write_table(Location(spark, out), "report", pairs((1, 1)))
    assert collect_sorted_rows(
        write_table(Location(spark, out), "report", pairs((2, 2)))
    ) == [(2, 2)]
    (archived_path,) = Path(out).glob("_replaced/*/report.parquet")
    assert collect_sorted_rows(spark.read.parquet(str(archived_path))) == [(1, 1)]


def test_failed_overwrite_preserves_existing_table(spark, pairs, out):
    write_table(Location(spark, out), "report", pairs((1, 1)))
    with pytest.raises(Exception, match="planned crash"):
        failing_df = spark.range(1).filter("raise_error('planned crash') IS NULL")
        write_table(Location(spark, out), "report", failing_df)
    assert collect_sorted_rows(spark.read.parquet(f"{out}/report.parquet")) == [(1, 1)]


def test_own_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(Location(spark, str(tmp_path)))


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark, pairs):
    with ScratchSpace(spark) as scratch:
        assert scratch.location.path.startswith(get_checkpoint_dir(spark).path)
        assert collect_sorted_rows(scratch.store(pairs((1, 2)))) == [(1, 2)]
    assert not scratch.location.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)

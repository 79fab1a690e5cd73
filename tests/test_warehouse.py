"""Tests for warehouse tables and their atomic commits."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import make_df, sorted_rows
from yardledger.schemas import TableSpec
from yardledger.sinks import warehouse as tables
from yardledger.sinks.warehouse import MicroBatch, TableError

LOG = TableSpec("log", "key bigint, value string", key=("key",))
KEYED = TableSpec(
    "keyed",
    "key bigint, value string, _deleted boolean, _version bigint",
    key=("key",),
    newest_by="_version",
)


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        return make_df(spark, LOG.ddl, pairs).selectExpr(
            "*", "value IS NULL AS _deleted"
        )

    return build_df


def test_reading_missing_table_fails_until_ensure_creates_it(warehouse):
    with pytest.raises(TableError, match="does not exist"):
        warehouse.read(LOG)
    assert [warehouse.ensure(LOG, KEYED), warehouse.ensure(LOG, KEYED)] == [
        ["log", "keyed"],
        [],
    ]
    assert warehouse.read(KEYED).dtypes == [("key", "bigint"), ("value", "string")]
    assert warehouse.read(KEYED).isEmpty()


def test_staged_and_failed_writes_are_not_visible_to_readers(warehouse, rows):
    warehouse.table(LOG).replace(rows((1, "old")))
    warehouse.table(LOG).stage(rows((2, "staged")))
    failing_df = warehouse.read(LOG).selectExpr(
        "key", "string(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.table(LOG).replace(failing_df)
    assert sorted_rows(warehouse.read(LOG)) == [(1, "old")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse, rows):
    before_df = warehouse.table(LOG).replace(rows((1, "a")))
    after_df = warehouse.table(LOG).replace(
        before_df.selectExpr("key + 1 AS key", "value")
    )
    assert (sorted_rows(before_df), sorted_rows(after_df)) == ([(1, "a")], [(2, "a")])


def test_warehouse_is_readable_after_moving_root(warehouse, rows, tmp_path):
    warehouse.table(LOG).replace(rows((1, "a")))
    new_root = Path(warehouse.root).rename(tmp_path / "moved here")
    assert sorted_rows(replace(warehouse, root=str(new_root)).read(LOG)) == [(1, "a")]


def test_stale_writer_fails_on_commit_conflict(warehouse, rows):
    stale_table = warehouse.table(LOG)
    warehouse.table(LOG).replace(rows((1, "fast")))
    with pytest.raises(TableError, match="Another job"):
        stale_table.replace(rows((1, "slow")))
    assert sorted_rows(warehouse.read(LOG)) == [(1, "fast")]


def test_existing_table_schema_is_never_migrated(warehouse, rows):
    warehouse.table(LOG).replace(rows((1, "a")))
    key_only_spec = replace(LOG, ddl="key bigint")
    assert warehouse.ensure(key_only_spec) == []
    assert sorted_rows(warehouse.read(key_only_spec)) == [(1, "a")]
    with pytest.raises(TableError, match="other columns"):
        warehouse.table(key_only_spec).append(rows((2, "b")))


def test_replayed_batch_returns_originally_committed_rows(warehouse, rows):
    warehouse.table(LOG).append(rows((1, "first")), MicroBatch("a", "q", 4))
    warehouse.table(LOG).append(rows((2, "other")), MicroBatch("b", "q", 4))
    replayed_df = warehouse.table(LOG).append(
        rows((1, "second")), MicroBatch("a", "q", 4)
    )
    assert sorted_rows(replayed_df) == [(1, "first")]
    assert sorted_rows(warehouse.read(LOG)) == [(1, "first"), (2, "other")]
    for invalid_batch in (
        MicroBatch("a", "q", 3),
        MicroBatch("a", "new checkpoint", 4),
    ):
        with pytest.raises(TableError, match="checkpoint"):
            warehouse.table(LOG).append(rows((3, "again")), invalid_batch)


def test_compaction_preserves_upserts_and_deletes(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    table = warehouse.table(KEYED)
    table.replace(rows((1, "base"), (2, "base"), (3, "base")))
    for change in [(1, "x"), (2, None), (1, "y"), (4, None), (4, "back")]:
        table.append(rows(change))
    assert len(table.folders) == 3
    assert sorted_rows(warehouse.read(KEYED)) == [(1, "y"), (3, "base"), (4, "back")]
    assert sorted_rows(table.read(keys=rows((1, ""), (2, "")).select("key"))) == [
        (1, "y")
    ]
    table.compact()
    assert len(table.folders) == 1
    assert sorted_rows(warehouse.read(KEYED)) == [(1, "y"), (3, "base"), (4, "back")]

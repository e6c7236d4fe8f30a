"""Tests for the read and write guarantees of stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pulsemill.session import CHECKPOINT_DIR_KEY, checkpointed, get_shared_dir
from pulsemill.sources import files, tables
from pulsemill.sources.schemas import SchemaError
from pulsemill.sources.tables import Table
from tests.support import assert_rows_equal, crash_before_publishing

SCHEMA = {"part": "int", "key": "string", "value": "int"}


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "part int, key string, value int"
    )


@pytest.fixture
def table(spark, target, frame):
    table = Table(spark, target, SCHEMA, "part")
    table.append(
        frame((1, "a", 1), (1, None, 2), (2, "b", 3), (None, "c", 4)), progress=5
    )
    return table


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(table, frame):
    unaffected_dirs = table.folders([2, None])
    table.upsert(frame((1, None, 20), (3, "d", 5)), ["key"])
    assert_rows_equal(table.read([1, 3]), [(1, "a", 1), (1, None, 20), (3, "d", 5)])
    assert table.folders([2, None]) == unaffected_dirs
    assert table.progress() == 5


def test_reads_are_snapshot_isolated(table, frame):
    snapshot_df, (replaced_dir,) = table.read(), table.folders([2])
    table.replace(frame((2, "z", 9)), [2])
    assert_rows_equal(snapshot_df.filter("part = 2"), [(2, "b", 3)])
    assert_rows_equal(table.read([2]), [(2, "z", 9)])
    assert table.retired_paths() == [
        f"{table.path}/_index/0000000001.json",
        replaced_dir,
    ]


def test_failed_overwrite_leaves_table_unchanged(table, frame):
    failing_df = frame((1, "x", 1), (2, "y", 0)).withColumn(
        "value", (1 / F.col("value")).cast("int")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df)
    assert table.read().count() == 4


def test_uncommitted_write_directory_is_retired(table, frame):
    with crash_before_publishing(1):
        table.append(frame((1, "x", 1)))
    (orphaned_dir,) = table.retired_paths()
    assert Path(orphaned_dir, "part=1").is_dir()
    assert table.read().count() == 4


def test_compaction_preserves_rows(table, frame):
    table.append(frame((1, "a", 1)))
    snapshot_df = table.read()
    unaffected_dirs = table.folders([2])
    table.merge_files()
    assert_rows_equal(table.read(), snapshot_df)
    assert len(table.folders([1])) == 1 and table.folders([2]) == unaffected_dirs


def test_overwrite_preserves_unmanaged_files(table, frame):
    unmanaged_file = Path(table.path, "note.txt")
    unmanaged_file.write_text("keep me")
    table.overwrite(frame())
    assert unmanaged_file.read_text() == "keep me"


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, table, frame):
    table.overwrite(frame((1, "z", 9)))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_discard_retired_preserves_current_unmanaged_and_previous_run_files(
    table, frame, monkeypatch
):
    monkeypatch.setattr(tables, "_own_loads", set())
    previous_run_dirs = table.folders([2])
    unmanaged_file = Path(table.path, "_loads", "note.txt")
    unmanaged_file.write_text("keep me")
    table.replace(frame((2, "y", 8), (3, "x", 7)), [2])
    (current_run_dir,) = table.folders([2])
    table.replace(frame((2, "z", 9)), [2])
    assert table.discard_retired() == previous_run_dirs
    assert (
        Path(previous_run_dirs[0]).is_dir()
        and unmanaged_file.exists()
        and not Path(current_run_dir).exists()
    )
    assert table.read().count() == 5


def test_catalog_entry_reflects_writes_from_any_job(spark, table, frame):
    table.publish_as("shown", "things")
    writer = Table.open(spark, table.path)
    for write in (
        writer.append,
        lambda df: writer.replace(df, [1, None]),
        writer.overwrite,
    ):
        assert_rows_equal(spark.table("shown.things"), table.read())
        write(frame((1, "z", 9)))
    spark.sql("DROP DATABASE shown CASCADE")
    table.publish_as("shown", "things")
    assert_rows_equal(spark.table("shown.things"), [(1, "z", 9)])


def test_checkpoint_cleanup_deletes_only_replaced_checkpoints(spark, table):
    checkpoint_df = checkpointed(table_df := table.read(), replaces=[table_df])
    checkpoint_dir = Path(checkpoint_df.inputFiles()[0].removeprefix("file://")).parent
    assert (
        checkpointed(checkpoint_df, replaces=[checkpoint_df]).count()
        == table_df.count()
        == 4
    )
    assert not checkpoint_dir.exists()


def test_declared_schema_is_enforced(spark, table, frame):
    with pytest.raises(SchemaError, match="value should be int"):
        table.append(frame((1, "a", 1)).withColumn("value", F.lit("one")))
    with pytest.raises(SchemaError, match="another kind of table"):
        Table(spark, table.path, {**SCHEMA, "value": "bigint"}, "part").read()
    assert Table.open(spark, table.path) == table


def test_path_with_glob_characters_is_rejected(spark, target, frame):
    with pytest.raises(ValueError, match="cannot read back"):
        Table(spark, f"{target}[1]", SCHEMA, "part").append(frame((1, "a", 1)))


def test_version_cannot_be_committed_twice(spark, target):
    files.create_text(spark, f"{target}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{target}/1.json", "second")
    assert files.read_text(spark, f"{target}/1.json") == "first"


def test_checkpoints_are_written_to_shared_dir(spark):
    paths = checkpointed(spark.range(3)).inputFiles()
    assert paths and all(get_shared_dir(spark) in path for path in paths)


def test_shared_dir_is_required_outside_local_mode():
    def make_stub_session(master: str, settings: dict):
        return SimpleNamespace(
            conf=settings, sparkContext=SimpleNamespace(master=master)
        )

    assert (
        get_shared_dir(make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///work/"}))
        == "hdfs:///work"
    )
    assert Path(get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_stub_session("yarn", {}))

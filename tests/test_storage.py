"""Test table publishing, upserts and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from showledger.concurrency import run_concurrently
from showledger.storage.files import FileSystem
from showledger.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_path,
    scratch_scope,
)
from showledger.storage.store import Store
from showledger.storage.upserts import UpsertTable, sum_signed_counts


def test_writes_are_invisible_until_committed(spark, work_dir):
    store = Store(spark, work_dir)
    written = store.write(spark.range(3))
    with pytest.raises(LookupError):
        Store(spark, work_dir).read("numbers")
    store.commit("first", replace={"numbers": written}, notes={"step": 1})
    store.commit("second", append={"numbers": store.write(spark.range(2))})
    reopened = Store(spark, work_dir)
    assert (reopened.read("numbers").count(), reopened.head.notes) == (5, {"step": 1})


def test_reader_keeps_snapshot_and_replaced_folder_is_reported_unused(spark, work_dir):
    store = Store(spark, work_dir)
    snapshot_df = store.publish("numbers", spark.range(3))
    assert store.publish("numbers", snapshot_df.filter("id = 0")).count() == 1
    assert snapshot_df.count() == 3
    assert store.unused_folders() == list(store.at(1).tables["numbers"].folders)


def test_concurrent_writer_fails_on_commit_conflict(spark, work_dir):
    first_writer = Store(spark, work_dir)
    second_writer = Store(spark, work_dir)
    first_writer.commit("first")
    with pytest.raises(FileExistsError):
        second_writer.commit("also first")
    assert Store(spark, work_dir).head.label == "first"


def test_copied_store_reads_its_own_files(spark, work_dir, tmp_path):
    Store(spark, work_dir).publish("numbers", spark.range(3))
    copied_df = Store(spark, str(shutil.copytree(work_dir, tmp_path / "copy"))).read(
        "numbers"
    )
    assert copied_df.count() == 3 and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


def test_upsert_table_is_compacted_when_max_folders_is_exceeded(spark, work_dir):
    store = Store(spark, work_dir)
    table = UpsertTable(store, "counts", sum_signed_counts("n"), max_folders=2)
    for n_keys, delta in ((3, 1), (2, 1), (1, -2)):
        updates_df = spark.range(n_keys).selectExpr("id", f"{delta}L AS n")
        store.create({table.name: updates_df.schema})
        store.commit("upsert", replace=table.upserted(updates_df))
    assert dict(table.read().collect()) == {1: 2, 2: 1}
    assert len(store.head.tables["counts"].folders) == 1


def test_remove_temporary_rejects_paths_outside_owned_folders(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    (tmp_path / "own too").mkdir()
    fs.make_temporary_folder(f"{tmp_path}/own")
    for path in (f"{tmp_path}/own too", f"{tmp_path}/own/../own too"):
        with pytest.raises(PermissionError):
            fs.remove_temporary(path)
    fs.remove_temporary(f"{tmp_path}/own")
    assert [path.name for path in tmp_path.iterdir()] == ["own too"]


def test_small_upserts_do_not_rewrite_base_files(spark, work_dir):
    store = Store(spark, work_dir)
    table = UpsertTable(store, "counts", sum_signed_counts("n"), max_folders=2)
    store.publish(table.name, spark.range(100_000).selectExpr("id", "1L AS n"))
    for key in range(4):
        store.commit(
            "upsert",
            replace=table.upserted(
                spark.range(key, key + 1).selectExpr("id", "-1L AS n")
            ),
        )
    assert (
        store.head.tables[table.name].folders[:-1]
        == store.at(1).tables[table.name].folders
    )
    assert table.read().count() == 100_000 - 4


def test_store_finds_latest_commit_for_any_log_length(spark, work_dir):
    for n_commits in range(18):
        store = Store(spark, work_dir)
        assert store.head.number == n_commits
        store.commit("next")


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_without_checkpoint_dir_falls_back_to_warehouse_unless_local():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=context
    )
    assert scratch_path(session).startswith("hdfs:///warehouse/showledger-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
                sparkContext=context,
            )
        )


def test_materialize_with_cleanup_removes_intermediate_tables(spark):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(scratch_dir.iterdir())

    def build_union():
        left, right = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(2)),
        )
        return left.union(right)

    with scratch_scope():
        assert materialize_with_cleanup(spark, build_union).count() == 5
        assert len(set(scratch_dir.iterdir()) - before) == 1
    assert set(scratch_dir.iterdir()) == before

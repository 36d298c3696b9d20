"""Tests for commits, merge-on-read tables and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from feedmart.sources import scratch
from feedmart.sources.revised_table import MergeOnReadTable
from feedmart.sources.store import TableStore
from tests.helpers import rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def local(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def test_writes_are_invisible_until_commit(spark, store):
    store.publish({"a": spark.range(2), "b": spark.range(3)})
    txn = store.begin()
    txn.replace("a", spark.range(5))
    txn.append("b", spark.range(4))
    assert {name: table.count() for name, table in store.latest().items()} == {
        "a": 2,
        "b": 3,
    }
    txn.commit(note="done")
    latest = store.latest()
    assert {name: table.count() for name, table in latest.items()} == {"a": 5, "b": 7}
    assert (latest.version, latest.row_count("b"), latest.notes) == (
        2,
        7,
        {"note": "done"},
    )


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.publish({"a": spark.range(2), "b": spark.range(3)})
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        store.publish({"a": spark.range(5), "b": failing_df})
    assert {name: table.count() for name, table in store.latest().items()} == {
        "a": 2,
        "b": 3,
    }


def test_table_can_be_replaced_by_query_on_itself(spark, store):
    original = store.publish_one("a", spark.range(3))
    assert rows(store.publish_one("a", original.filter("id > 0"))) == [(1,), (2,)]
    assert original.count() == 3


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    slow_txn, fast_txn = store.begin(), store.begin()
    slow_txn.replace("a", spark.range(1))
    fast_txn.replace("a", spark.range(2))
    fast_txn.commit()
    with pytest.raises(FileExistsError):
        slow_txn.commit()
    assert store.latest()["a"].count() == 2


def test_append_rejects_schema_mismatch(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        store.begin().append("a", spark.range(1).toDF("other"))


def test_small_appends_are_compacted_without_rewriting_base_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("feedmart.sources.store._MAX_FOLDERS", 4)
    (base_folder,) = store.publish({"a": spark.range(100)}).folders("a")
    for version, value in enumerate(range(100, 109), start=2):
        txn = store.begin()
        txn.append("a", spark.range(value, value + 1))
        txn.commit()
        assert store.latest().version == version
    latest = store.latest()
    assert base_folder in latest.folders("a")
    assert len(latest.folders("a")) <= 4
    assert (latest.row_count("a"), rows(latest["a"])) == (
        109,
        [(n,) for n in range(109)],
    )


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    superseded = store.publish({"a": spark.range(1), "b": spark.range(1)}).folders("a")
    store.publish({"a": spark.range(2)})
    store.begin().replace("a", spark.range(3))
    (local(store.location) / "a" / "notes.txt").touch()
    assert store.unused_folders() == superseded
    assert local(superseded[0]).exists()


def test_store_is_readable_after_old_manifests_are_deleted(spark, store):
    for size in (1, 2, 3):
        store.publish({"a": spark.range(size)})
    (local(store.location) / "_commits" / "00000001.json").unlink()
    assert (store.latest().version, store.latest().row_count("a")) == (3, 3)


def test_merge_on_read_table_returns_latest_rows_per_key(spark, store):
    table = MergeOnReadTable("t", ("key",), max_revisions=2)
    revisions = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(2, "d"), (3, "e")],
        [(1, "f")],
        [(3, "g"), (3, "h")],
    ]
    # Superseded rows are not compacted away until the table has doubled in size.
    for revision, expected_row_count in zip(revisions, (3, 5, 6, 4)):
        txn = store.begin()
        table.revise(txn, spark.createDataFrame(revision, "key int, value string"))
        latest = txn.commit()
        assert latest.row_count("t") == expected_row_count
    assert rows(table.read(latest)) == [(1, "f"), (2, "d"), (3, "g"), (3, "h")]
    lookup_df = spark.createDataFrame(
        [(2, "x"), (2, "y"), (9, "z")], "key int, value string"
    )
    assert rows(table.read_near(latest, lookup_df)) == [(2, "d")]


def test_scratch_uses_shared_folder_and_deletes_only_its_own_files(
    spark, shared_folder
):
    unrelated_file = shared_folder / "bystander"
    unrelated_file.touch()
    with scratch.Scratch(spark, "test") as scratch_space:
        assert scratch_space.save_measured(spark.range(4), F.sum("id"))[1] == 6
        assert local(scratch_space.location).parent == shared_folder
    assert not local(scratch_space.location).exists()
    assert unrelated_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    class FakeClusterContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class FakeClusterSession:
        conf = {}
        sparkContext = FakeClusterContext()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(FakeClusterSession())

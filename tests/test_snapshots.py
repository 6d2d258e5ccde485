"""Tests that snapshots are published atomically, so readers never see partial writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from caseledger.sources.snapshots import (
    MANIFEST_FILE,
    PublishConflictError,
    SnapshotStore,
)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, tmp_path / "not" / "there" / "yet")


def publish(store: SnapshotStore, n_rows: int) -> None:
    with store.publishing() as draft:
        draft.write("numbers", store.spark.range(n_rows))


def test_draft_is_not_visible_until_published(spark, store):
    assert store.current() is None
    publish(store, 1)
    with store.publishing() as draft:
        draft.write("numbers", spark.range(2))
        assert store.read("numbers").count() == 1
    assert store.read("numbers").count() == 2


def test_failed_write_keeps_previous_snapshot_and_cleans_up_draft(spark, store):
    publish(store, 1)
    with pytest.raises(PySparkException), store.publishing() as draft:
        draft.write("other", spark.range(5))
        draft.write("numbers", spark.range(5).selectExpr("1 / (id - 3) AS id"))
    assert store.read("numbers").count() == 1
    assert len(list(Path(store.folder).glob("snapshot-*"))) == 1


def test_withdraw_rolls_back_and_keeps_earlier_snapshots_readable(store):
    for n_rows in (1, 2, 3):
        publish(store, n_rows)
    assert store.withdraw("faulty").read("numbers").count() == 2
    publish(store, 4)
    assert [snapshot.read("numbers").count() for snapshot in store.published()] == [
        4,
        2,
        1,
    ]


def test_concurrent_publish_raises_conflict(spark, store):
    with pytest.raises(PublishConflictError), store.publishing() as stale_draft:
        stale_draft.write("numbers", spark.range(1))
        publish(store, 2)
    assert store.read("numbers").count() == 2


def test_append_preserves_rows_from_previous_snapshot(spark, store):
    publish(store, 2)
    with store.publishing(keep_tables=True) as draft:
        assert draft.append("numbers", spark.range(3)).count() == 3
    assert [snapshot.read("numbers").count() for snapshot in store.published()] == [
        5,
        2,
    ]


def test_corrupt_manifest_raises_instead_of_falling_back(store):
    publish(store, 1)
    publish(store, 2)
    # Simulate a corrupt manifest.
    Path(store.current().path_of(MANIFEST_FILE)).write_text("{")
    with pytest.raises(Exception, match="Checksum|Expecting"):
        store.current()


def test_unrelated_directory_is_not_treated_as_empty_store(spark, tmp_path):
    (tmp_path / "history.csv").write_text("a,b\n")
    with pytest.raises(ValueError, match="not a snapshot store"):
        SnapshotStore(spark, tmp_path).current()


def test_directory_expires_only_when_no_retained_snapshot_references_it(spark, store):
    publish(store, 1)
    publish(store, 2)
    with store.publishing(keep_tables=True) as draft:
        draft.append("numbers", spark.range(3))
    store.draft().write("numbers", spark.range(4))
    first_dir, second_dir, *_ = sorted(Path(store.folder).glob("snapshot-*"))
    assert store.expired(keep=1) == [str(first_dir), str(second_dir / MANIFEST_FILE)]
    assert store.expired(keep=3) == []


def test_pointer_is_updated_on_publish_and_withdraw(store):
    for n_rows in (1, 2):
        publish(store, n_rows)
        assert store.pointed_at().read("numbers").count() == n_rows
    assert store.withdraw("faulty") == store.pointed_at()
    assert store.withdraw("faulty too") is store.pointed_at() is None


def test_expire_deletes_own_snapshots_and_only_lists_those_from_other_runs(
    spark, store
):
    publish(SnapshotStore(spark, store.folder), 1)
    for n_rows in (2, 3, 4):
        publish(store, n_rows)
    other_run_dir, _, *retained_dirs = sorted(Path(store.folder).glob("snapshot-*"))
    for _ in range(2):
        assert store.expire(keep=2) == [str(other_run_dir)]
        assert sorted(Path(store.folder).glob("snapshot-*")) == [
            other_run_dir,
            *retained_dirs,
        ]
        assert [snapshot.read("numbers").count() for snapshot in store.published()] == [
            4,
            3,
        ]
    with pytest.raises(ValueError, match="must be kept"):
        store.expire(keep=0)


def test_cannot_withdraw_last_snapshot_after_expiry(store):
    for n_rows in (1, 2):
        publish(store, n_rows)
    store.expire(keep=1)
    with pytest.raises(ValueError, match="fall back"):
        store.withdraw("faulty")


def test_pointer_is_replaced_on_non_local_file_system(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri())
    viewfs_store = SnapshotStore(spark, "viewfs://mounted/data/store")
    for n_rows in (1, 2):
        publish(viewfs_store, n_rows)
    assert viewfs_store.pointed_at().read("numbers").count() == 2

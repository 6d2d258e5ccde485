"""Merges touch only the affected files, and each snapshot is fully readable without Spark."""

import itertools
import random

import pytest

from caseledger.operators.merge import MergeCounts
from caseledger.plans.versions import difference, expire_snapshots, snapshot_publish
from caseledger.schemas import HISTORY
from caseledger.sources.history_store import HISTORY_TABLE, HistoryStore
from caseledger.sources.snapshots import SnapshotStore
from tests.builders import table
from tests.comparison import (
    assert_tables_equal,
    sort_rows,
    read_published_history,
    to_sorted_rows,
)


def make_history_with_note(spark, ids, note: str):
    return table(
        spark, HISTORY, [{"id_tramitacao": row_id, "texto": note} for row_id in ids]
    )


@pytest.fixture
def store(spark, tmp_path, as_if_large):
    """Return a history store with the even IDs below 1,600, split across at least 20 files."""
    history_store = HistoryStore(spark, tmp_path)
    history_store.merge(make_history_with_note(spark, range(0, 1600, 2), "old"))
    return history_store


def test_small_merge_does_not_read_or_rewrite_unaffected_files(spark, store, tmp_path):
    before = store.snapshots.current()
    first, *middle_files, last = HISTORY_TABLE.files(before)
    contents = {
        tmp_path / file.path: (tmp_path / file.path).read_bytes()
        for file in middle_files
    }
    # Corrupt these files so that the merge fails if it reads any of them.
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    counts = store.merge(make_history_with_note(spark, [2, 2, 3, 5000], "new"))
    changes = difference(before, store.snapshots.current()).select(
        "id_tramitacao", "change_kind"
    )
    assert to_sorted_rows(changes) == [(2, "update"), (3, "insert"), (5000, "insert")]
    for path, content in contents.items():
        path.write_bytes(content)

    assert counts == MergeCounts(
        rows_extracted=4, rows_read=804, rows_kept=802, rows_removed=2
    )
    assert set(HISTORY_TABLE.files(before)) - set(
        HISTORY_TABLE.files(store.snapshots.current())
    ) == {first, last}
    assert (
        "Exchange" not in store.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert_tables_equal(read_published_history(tmp_path), store.read())


def test_merges_keep_key_ranges_disjoint_and_file_sizes_bounded(spark, store, tmp_path):
    rng = random.Random(0)
    expected = dict.fromkeys(range(0, 1600, 2), "old")
    boundary_ids = [None, -(2**63), 2**63 - 1]
    for batch_id, ids in enumerate(
        [rng.sample(range(1600), 9), range(2000, 2600), boundary_ids, []]
    ):
        store.merge(make_history_with_note(spark, ids, str(batch_id)))
        expected |= dict.fromkeys(ids, str(batch_id))
        files = HISTORY_TABLE.files(store.snapshots.current())
        assert all(a.high < b.low for a, b in itertools.pairwise(files))
        assert max(file.n_rows for file in files) <= 3 * 40
    notes = read_published_history(tmp_path).select(["id_tramitacao", "texto"])
    assert to_sorted_rows(notes) == sort_rows(expected.items())


def test_discard_predicate_applies_to_ranges_without_incoming_rows(spark, store):
    with store.snapshots.publishing() as draft:
        counts = store.write_merge(
            draft,
            make_history_with_note(spark, [0], "new"),
            discard="id_tramitacao > 999",
        )
    assert (draft.facts["rows_discarded"], counts) == (300, MergeCounts(1, 501, 500, 1))
    assert store.read().selectExpr("max(id_tramitacao)").first()[0] == 998


def test_added_column_is_null_in_unchanged_files(spark, store):
    store.merge(
        make_history_with_note(spark, [0], "new").selectExpr("*", "'x' AS remark")
    )
    assert tuple(store.read().selectExpr("count(*)", "count(remark)").first()) == (
        800,
        1,
    )


def test_current_pointer_resolves_to_full_history_after_rollback(
    spark, awkward_dir, as_if_large, tmp_path
):
    history = snapshot_publish(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(read_published_history(tmp_path), history)


def test_expiration_keeps_exactly_the_files_referenced_by_retained_snapshots(
    spark, sample_dir, as_if_large, tmp_path
):
    expire_snapshots(spark, sample_dir, keep=2, output=str(tmp_path))
    retained = list(SnapshotStore(spark, tmp_path).published())
    referenced_files = {
        tmp_path / part
        for snapshot in retained
        for part in snapshot.parts_of("history")
    }
    assert len(retained) == len(list(tmp_path.glob("*/_PUBLISHED.json"))) == 2
    assert set(tmp_path.rglob("*.parquet")) == referenced_files
    assert len({path.parents[1] for path in referenced_files}) > 2

"""Side effects of the publishing jobs: the snapshots, files and metadata they write."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from caseledger import defaults
from caseledger.audits.source import source_integrity
from caseledger.operators.frames import with_columns
from caseledger.operators.sanitize import stringify_for_csv
from caseledger.plans.consolidate import merge_counts
from caseledger.plans.refresh import refresh, refresh_history
from caseledger.plans.runs import multi_run_extract
from caseledger.plans.versions import iter_runs
from caseledger.schemas import HISTORY_COLUMNS
from caseledger.sources.csv_files import read_csv
from caseledger.sources.history_store import CorruptHistoryError, HistoryStore
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_source, read_table
from tests.comparison import assert_tables_equal, to_sorted_rows


@pytest.fixture
def source(spark, sample_dir):
    return read_source(spark, sample_dir)


@pytest.fixture
def store(spark, sample_dir, tmp_path):
    return HistoryStore(
        spark, str(tmp_path), read_table(spark, sample_dir, "stored_history")
    )


def test_refresh_is_idempotent(store, source):
    first = refresh(store, source, defaults.SCOPE)
    before = store.read()
    second = refresh(store, source, defaults.SCOPE)
    assert_tables_equal(store.read(), before)
    assert first.rows_read == first.rows_extracted + store.inherited.count()
    assert (second.rows_kept, second.rows_removed) == (
        first.rows_kept,
        first.rows_extracted,
    )


def test_csv_export_matches_published_history(spark, awkward_dir, tmp_path):
    history = refresh_history(spark, awkward_dir, output=str(tmp_path))
    snapshot = SnapshotStore(spark, tmp_path).current()
    expected = with_columns(
        stringify_for_csv(history),
        **{c: f"nullif(STRING({c}), '')" for c in HISTORY_COLUMNS},
    )
    assert_tables_equal(
        read_csv(spark, snapshot.path_of("csv"), HISTORY_COLUMNS), expected
    )
    assert sorted(path.name for path in tmp_path.glob("*/[!._]*")) == [
        "csv",
        "new-files",
    ]


def test_failed_refresh_raises_and_leaves_only_previous_snapshot(
    store, source, tmp_path
):
    refresh(store, source, defaults.BACKFILL_SCOPE)
    before = store.snapshots.current()
    failing_df = with_columns(
        source.activities, texto="STRING(raise_error('unreadable note'))"
    )
    with pytest.raises(PySparkException, match="unreadable note"):
        refresh(store, replace(source, activities=failing_df), defaults.SCOPE)
    assert store.snapshots.current() == before
    assert store.snapshots.pointed_at() == before
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_CURRENT.json",
        before.name,
    ]


def test_corrupt_history_is_not_treated_as_initial_load(store, source):
    refresh(store, source, defaults.SCOPE)
    before = store.snapshots.current()
    # Simulate corrupt data files.
    for path in Path(before.path_of("new-files")).glob("*.parquet"):
        path.write_bytes(b"not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh(store, source, defaults.SCOPE)
    assert store.snapshots.current() == before


@pytest.mark.parametrize("publish", [HistoryStore.merge, HistoryStore.replace])
def test_read_and_merge_fail_when_history_file_is_missing(store, as_if_large, publish):
    publish(store, store.inherited.limit(200))
    before = store.snapshots.current()
    Path(store.snapshots.folder, before.parts_of("history")[-1]).unlink()
    with pytest.raises(CorruptHistoryError):
        store.read()
    with pytest.raises(CorruptHistoryError):
        store.merge(store.inherited.limit(0))
    assert store.snapshots.current() == before


def test_predicted_merge_counts_match_actual_merges(
    spark, awkward_dir, as_if_large, tmp_path
):
    store = HistoryStore(
        spark, str(tmp_path), read_table(spark, awkward_dir, "stored_history")
    )
    runs = iter_runs(read_table(spark, awkward_dir, "extract_rows"))
    counts_by_run = {run_id: store.merge(run_df) for run_id, run_df in runs}
    predicted = to_sorted_rows(merge_counts(spark, awkward_dir).drop("keys_new"))
    assert predicted == [
        (run_id, *vars(counts).values()) for run_id, counts in counts_by_run.items()
    ]
    assert len(list(store.snapshots.published())) == len(counts_by_run)


def test_extracts_are_partitioned_by_run_and_rejected_runs_are_reported(
    spark, sample_dir, tmp_path
):
    extracts = multi_run_extract(spark, sample_dir, str(tmp_path))
    snapshot = SnapshotStore(spark, tmp_path).current()
    partition_dirs = {
        path.name for path in Path(snapshot.path_of("extracts")).glob("run_id=*")
    }
    assert partition_dirs == {
        f"run_id={run_id}" for (run_id,) in to_sorted_rows(extracts.select("run_id"))
    }
    rejection_reasons = dict(
        to_sorted_rows(snapshot.read("rejected_runs").select("run_id", "problem"))
    )
    assert snapshot.facts == {"rejected_runs": len(rejection_reasons)}
    assert set(rejection_reasons.values()) == {"empty_range", "no_groups"}
    assert not partition_dirs & {f"run_id={run_id}" for run_id in rejection_reasons}


def test_every_activity_is_either_passed_or_quarantined_once(
    spark, awkward_dir, tmp_path
):
    report = source_integrity(spark, awkward_dir, str(tmp_path))
    n_failures = sum(row.n_failed for row in report.collect())
    activities_dir = SnapshotStore(spark, tmp_path).current().path_of("activities")
    passed_df = spark.read.parquet(f"{activities_dir}/verdict=passed")
    quarantined_df = spark.read.parquet(f"{activities_dir}/verdict=quarantined")
    combined_df = passed_df.union(quarantined_df).drop("failed_rules")
    assert_tables_equal(combined_df, read_table(spark, awkward_dir, "tramitacao"))
    assert passed_df.filter("size(failed_rules) > 0").isEmpty()
    assert quarantined_df.selectExpr("sum(size(failed_rules))").first()[0] == n_failures

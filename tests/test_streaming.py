"""Tests that streaming jobs match batch results regardless of batching, ordering and failures."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caseledger import defaults
from caseledger.session import setting
from caseledger.sources.csv_files import read_csv_texts
from caseledger.sources.ranged_table import FILE_ROWS_SETTING
from caseledger.sources.snapshots import Snapshot
from caseledger.sources.tables import SCHEMAS, read_source, read_table, stream_table
from caseledger.streaming.boards import ChangeRates, OverdueBoard
from caseledger.streaming.extracts import CsvIngest, ExtractMerge, stream_csv_ingest
from caseledger.streaming.history import HistoryFromActivities, HistoryFromChanges
from caseledger.streaming.postings import CaseSessions, FirstResponses
from tests import plain_csv
from tests.builders import (
    make_activity,
    build_arrow_table,
    at,
    read_rows,
    write_test_tables,
)
from tests.comparison import sort_rows, to_sorted_rows


def make_job_and_input(
    query_name: str, spark, data_dir: str, work_dir: Path, fan_in: int = 2
):
    """Return a query's job and input table name. The default fan-in forces frequent compaction."""
    source = read_source(spark, data_dir)
    stored_df = read_table(spark, data_dir, "stored_history")
    job_class, args, table_name = {
        "incremental_merge": (ExtractMerge, [stored_df], "extract_rows"),
        "stream_csv_ingest": (CsvIngest, [spark], "csv_files"),
        "stream_monthly_history": (
            HistoryFromActivities,
            [source, defaults.SCOPE],
            "tramitacao",
        ),
        "stream_history_from_changes": (
            HistoryFromChanges,
            [source, defaults.LIVE_SCOPE],
            "activity_changes",
        ),
        "stream_change_rates": (ChangeRates, [spark], "activity_changes"),
        "stream_overdue_board": (
            OverdueBoard,
            [source.activities, defaults.END_OF_FEED],
            "activity_changes",
        ),
        "stream_first_response": (FirstResponses, [spark], "tramitacao"),
        "stream_case_sessions": (CaseSessions, [spark], "tramitacao"),
    }[query_name]
    return job_class(*args, str(work_dir / "job"), fan_in=fan_in), table_name


def append_stream_file(spark, work_dir: Path, table_name: str, rows: list[dict]):
    """Append a Parquet file to a table and return a stream that reads one file per micro-batch."""
    input_dir = work_dir / f"{table_name}.parquet"
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(build_arrow_table(SCHEMAS[table_name], rows), work_dir / "landing")
    (work_dir / "landing").rename(input_dir / f"{file_index}.parquet")
    return stream_table(spark, str(work_dir), table_name, files_per_batch=1)


def run_with_interruptions(query_name: str, spark, data_dir: str, work_dir: Path):
    """Run a job on five files of shuffled rows, crashing once before and once after a publish."""
    job, table_name = make_job_and_input(query_name, spark, data_dir, work_dir)
    rows = read_rows(data_dir, table_name)
    random.Random(4).shuffle(rows)
    job.catch_up(append_stream_file(spark, work_dir, table_name, rows[0::5]))

    for file_index, method_name in ((1, "absorb"), (2, "_publish_batch")):
        job, _ = make_job_and_input(query_name, spark, data_dir, work_dir)
        stream = append_stream_file(spark, work_dir, table_name, rows[file_index::5])

        def call_then_crash(*args, original_method=getattr(job, method_name)):
            original_method(*args)
            raise ConnectionError("machine lost")

        setattr(job, method_name, call_then_crash)
        with pytest.raises(StreamingQueryException, match="machine lost"):
            job.catch_up(stream)

    job, _ = make_job_and_input(query_name, spark, data_dir, work_dir)
    append_stream_file(spark, work_dir, table_name, rows[3::5])
    job.catch_up(append_stream_file(spark, work_dir, table_name, rows[4::5]))
    return job


def expected_latest_key_states(data_dir: str) -> list[tuple]:
    return sort_rows(
        (*key, *latest[:2], latest[2].get("situacao"), latest[2].get("texto"))
        + (1 + len(duplicates), len({record[0] for record in (latest, *duplicates)}))
        for key, (latest, *duplicates) in plain_csv.group_records_by_key(
            data_dir
        ).items()
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_monthly_history",
        "stream_history_from_changes",
        "stream_overdue_board",
        "stream_first_response",
    ],
)
def test_batch_with_backdated_and_new_rows_prunes_most_files(
    spark, tmp_path, monkeypatch, name
):
    activities = [
        make_activity(n, workflow=n // 2, posted=f"2025-{1 + n // 200:02}-10")
        for n in range(2000)
    ]
    source_dir = write_test_tables(
        tmp_path / "source", tramitacao=activities, cad_processo=[(1, 10)]
    )
    job, input_table = make_job_and_input(name, spark, source_dir, tmp_path, fan_in=16)
    rows = [
        make_activity(-1, workflow=0, code="$CT"),
        make_activity(2000, workflow=999, posted="2025-10-11"),
    ]
    if input_table == "activity_changes":
        activities, rows = [], [
            {"change_id": n, "op": "I", **row} for n, row in enumerate(rows)
        ]
    scanned_parts = set()
    original_read_parts = Snapshot.read_parts

    def spy_read_parts(snapshot, table_name, parts):
        scanned_parts.update(parts)
        return original_read_parts(snapshot, table_name, parts)

    with setting(spark, FILE_ROWS_SETTING, "40"):
        job.catch_up(append_stream_file(spark, tmp_path, input_table, activities))
        initial_snapshot = job.store.current()
        Path(source_dir, "tramitacao.parquet").unlink()
        monkeypatch.setattr(Snapshot, "read_parts", spy_read_parts)
        job.start(
            append_stream_file(spark, tmp_path, input_table, rows), availableNow=True
        ).awaitTermination()
    stored_parts = {
        part
        for table in initial_snapshot.tables
        for part in initial_snapshot.parts_of(table)
    }
    assert job.store.current() != initial_snapshot
    assert (
        len(stored_parts) >= 25
        and len(scanned_parts & stored_parts) <= len(stored_parts) / 10
    )


def test_state_holds_only_workflows_of_selected_groups(spark, tmp_path):
    source_dir = write_test_tables(tmp_path / "source", cad_processo=[(1, 10), (2, 30)])
    job, input_table = make_job_and_input(
        "stream_monthly_history", spark, source_dir, tmp_path
    )
    activities = [
        make_activity(1),
        make_activity(2, workflow=None),
        make_activity(3, case=2),
    ]
    query = job.start(
        append_stream_file(spark, tmp_path, input_table, activities), availableNow=True
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]
    assert to_sorted_rows(job.result().select("id_tramitacao")) == [(1,), (2,)]


def test_csv_ingest_keeps_latest_state_per_key(spark, data_dir):
    assert to_sorted_rows(
        stream_csv_ingest(spark, data_dir)
    ) == expected_latest_key_states(data_dir)


def test_csv_ingest_processes_files_exactly_once_despite_crashes(
    spark, awkward_dir, tmp_path
):
    job = run_with_interruptions("stream_csv_ingest", spark, awkward_dir, tmp_path)
    assert to_sorted_rows(job.result().drop("file_name")) == expected_latest_key_states(
        awkward_dir
    )
    records = to_sorted_rows(job.table("records").select("file_id", "record_no"))
    assert records == sorted(
        record[:2] for record in plain_csv.read_numbered_records(awkward_dir)
    )
    rejected = [
        (n,) for n, f in plain_csv.downloads(awkward_dir).items() if f.verdict != "ok"
    ]
    assert to_sorted_rows(job.table("rejected_files").select("file_id")) == sorted(
        rejected
    )


def test_csv_ingest_picks_up_new_files_from_directory(spark, tmp_path):
    job = CsvIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for note, mtime in (("newer", 2000), ("older", 1000)):
        (input_dir / f"{note}.csv").write_text(
            f"id_tramitacao,id_workflow_instancia,texto\n1,,{note}"
        )
        os.utime(input_dir / f"{note}.csv", (0, mtime))
        latest_df = job.catch_up(read_csv_texts(spark, str(input_dir), streaming=True))
    assert to_sorted_rows(latest_df.select("texto", "n_files")) == [("newer", 2)]


def test_csv_ingest_rejects_unreadable_files_and_breaks_mtime_ties_by_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("caseledger.sources.csv_files.MAX_DOWNLOAD_BYTES", 100)
    job = CsvIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    notes = {
        "b": b"second",
        "a": b"first",
        "latin": "ação".encode("latin-1"),
        "huge": b"x" * 100,
    }
    header = b"id_tramitacao,id_workflow_instancia,texto\n"
    for name, note in notes.items():
        (input_dir / f"{name}.csv").write_bytes(header + b"1,," + note)
        os.utime(input_dir / f"{name}.csv", (0, 1000))
    latest_df = job.catch_up(read_csv_texts(spark, str(input_dir), streaming=True))
    assert to_sorted_rows(latest_df.select("texto", "n_files")) == [("first", 2)]
    rejected = to_sorted_rows(job.table("rejected_files").select("file_name", "reason"))
    reasons = [(Path(path).name, reason) for path, reason in rejected]
    assert reasons == [("huge.csv", "too_large"), ("latin.csv", "bad_encoding")]


def test_late_arriving_first_principal_replaces_group_row(spark, awkward_dir, tmp_path):
    job, input_table = make_job_and_input(
        "stream_monthly_history", spark, awkward_dir, tmp_path
    )
    batch_results = []
    for row in (make_activity(9, code="$CT"), make_activity(5), make_activity(2)):
        history_df = job.catch_up(
            append_stream_file(spark, tmp_path, input_table, [row])
        )
        batch_results.append(
            to_sorted_rows(history_df.select("id_tramitacao", "QtdAgendas"))
        )
    assert batch_results == [[], [(5, 1)], [(2, 1)]]


def test_running_job_is_queryable_and_retracts_rows(spark, tmp_path):
    activities = [make_activity(1), make_activity(2), make_activity(3, code="$CT")]
    source_dir = write_test_tables(
        tmp_path / "source", tramitacao=activities, cad_processo=[(1, 10)]
    )
    job = HistoryFromChanges(
        read_source(spark, source_dir), defaults.LIVE_SCOPE, str(tmp_path / "job")
    )
    changes = [
        {"change_id": 9, "op": "D", "id_tramitacao": 1},
        {"change_id": 8, "op": "U", **make_activity(1)},
        {
            "change_id": 10,
            "op": "U",
            **make_activity(3, code="$CT", posted="2025-02-01"),
        },
        {"change_id": 11, "op": "D", "id_tramitacao": 2},
    ]
    query = job.start(
        append_stream_file(spark, tmp_path, "activity_changes", []),
        processingTime="1 second",
    )
    batch_results = []
    try:
        for change in changes:
            append_stream_file(spark, tmp_path, "activity_changes", [change])
            # Call twice: the first call may miss the file if its listing began before it arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            batch_results.append(
                to_sorted_rows(job.result().select("id_tramitacao", "QtdAgendas"))
            )
    finally:
        query.stop()
    assert batch_results == [[(2, 1)], [(2, 1)], [(2, 0)], []]


def test_late_arriving_activity_merges_two_sessions(spark, tmp_path):
    job = CaseSessions(spark, str(tmp_path / "job"))
    initial_rows = [
        make_activity(1, posted="2025-01-10 09:00"),
        make_activity(2, posted="2025-01-10 10:00"),
    ]
    assert (
        job.catch_up(
            append_stream_file(spark, tmp_path, "tramitacao", initial_rows)
        ).count()
        == 2
    )
    late_rows = [make_activity(3, code="$CT", posted="2025-01-10 09:30")]
    assert to_sorted_rows(
        job.catch_up(append_stream_file(spark, tmp_path, "tramitacao", late_rows))
    ) == [(1, at("2025-01-10 09:00"), at("2025-01-10 10:00"), 3, 1)]


def test_resume_fails_without_checkpoint(spark, tmp_path):
    job = CaseSessions(spark, str(tmp_path / "job"))
    stream = append_stream_file(spark, tmp_path, "tramitacao", [make_activity(1)])
    job.catch_up(stream)
    job.checkpoint = str(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up(stream)


def test_resume_fails_with_different_parameters(spark, empty_dir, tmp_path):
    activities_df = read_table(spark, empty_dir, "tramitacao")
    job_dir = str(tmp_path / "job")
    stream = stream_table(spark, empty_dir, "activity_changes")
    OverdueBoard(activities_df, defaults.TODAY, job_dir).catch_up(stream)
    with pytest.raises(ValueError, match="belongs to OverdueBoard as of 2026-01-15"):
        OverdueBoard(activities_df, defaults.END_OF_FEED, job_dir).catch_up(stream)


def test_job_expires_old_snapshots_while_running(spark, tmp_path):
    for activity_id in range(4):
        stream = append_stream_file(
            spark, tmp_path, "tramitacao", [make_activity(activity_id)]
        )
    job = CaseSessions(spark, str(tmp_path / "job"), fan_in=2, keep_snapshots=1)
    assert job.catch_up(stream).first().n_activities == 4
    assert len(list(Path(job.store.folder).glob("snapshot-*"))) == 1


def test_compaction_merges_small_parts_without_rewriting_large_ones(spark, tmp_path):
    for activity_id in range(7):
        stream = append_stream_file(
            spark, tmp_path, "tramitacao", [make_activity(activity_id)]
        )
    job = CaseSessions(spark, str(tmp_path / "job"), fan_in=2)
    assert job.catch_up(stream).first().n_activities == 7
    snapshots = reversed(list(job.store.published()))
    assert [len(snapshot.parts_of("sessions")) for snapshot in snapshots] == [
        1,
        1,
        2,
        1,
        2,
        2,
        3,
    ]

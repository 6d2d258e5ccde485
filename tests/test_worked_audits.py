"""Tests for audits, using small inputs with hand-computed expected results."""

from datetime import date

from caseledger.audits import delivery, extracts, history, lineage, source
from caseledger.mining.spells import status_spells
from caseledger.plans.consolidate import history_versions
from caseledger.plans.source_changes import history_delta
from tests.builders import make_activity, at, make_history_line
from tests.comparison import sort_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)


def change(change_id: int, op: str, changed_at: str, row: dict) -> dict:
    return {"change_id": change_id, "op": op, "changed_at": at(changed_at), **row}


def test_lineage_assigns_first_matching_outcome(result_of):
    activity_by_outcome = {
        "out_of_range": make_activity(1, case=99, posted="2025-12-16"),
        "no_case": make_activity(2, case=99, code=None),
        "other_group": make_activity(3, case=3, code=None),
        "no_event": make_activity(4, code=None),
        "standalone": make_activity(5, workflow=None),
        "standalone_subevent": make_activity(6, workflow=None, code="$CT"),
        "no_principal": make_activity(7, code="$CT", posted="2025-02-01"),
        "subevent": make_activity(8, code="AEDP"),
        "first_principal": make_activity(9, code="$ct", posted="2025-01-31 23:59:59"),
        "later_principal": make_activity(10, posted="2025-01-01"),
    }
    history_ids = [None, None, None, None, 5, None, None, 9, 9, 9]
    expected = list(zip(range(1, 11), activity_by_outcome, history_ids, strict=True))
    assert (
        result_of(lineage.activity_lineage, tramitacao=activity_by_outcome.values())
        == expected
    )


def test_orphan_subevents_reference_latest_prior_month_with_principal(result_of):
    activities = [
        make_activity(1),
        make_activity(3, posted="2025-02-05"),
        make_activity(2, posted="2025-02-20"),
        make_activity(4, code="$CT", posted="2025-04-30"),
        make_activity(5, code="$EP", posted="2025-04-02"),
        make_activity(6, workflow=200, code="$CT"),
        make_activity(7, workflow=200, posted="2025-02-01"),
        make_activity(8, workflow=None, code="$CT"),
    ]
    assert result_of(lineage.orphan_subevents, tramitacao=activities) == [
        (1, 100, APRIL, 2, 5, at("2025-04-30"), 2),
        (1, 200, JANUARY, 1, 6, at("2025-01-10"), None),
    ]


def test_stale_rows_report_first_matching_cause(result_of):
    activities = [
        make_activity(1),
        make_activity(3, workflow=None, case=3),
        make_activity(4, posted=None, code=None),
        make_activity(5, code=None),
        make_activity(6),
    ]
    stored_rows = [
        *(make_history_line(n, n) for n in range(1, 7)),
        make_history_line(7, 7, group=30),
    ]
    stored_rows += [make_history_line(8, 7), make_history_line(9, None)]
    assert result_of(
        lineage.stale_history_rows, tramitacao=activities, stored_history=stored_rows
    ) == [
        (2, 2, 100, "deleted"),
        (3, 3, 100, "workflow_changed"),
        (4, 4, 100, "out_of_scope"),
        (5, 5, 100, "not_principal"),
        (6, 6, 100, "not_first"),
        (9, None, 100, "deleted"),
    ]


def test_reconciliation_counts_key_in_wrong_month_as_missing_and_extra(result_of):
    activities = [
        make_activity(1),
        make_activity(2, code="$CT"),
        make_activity(3, workflow=None),
    ]
    stored_rows = [
        make_history_line(1, 1, posted="2025-02-10", QtdAgendas=5),
        make_history_line(2, 1),
        make_history_line(3, 3, workflow=None),
    ]
    assert result_of(
        history.month_reconciliation, tramitacao=activities, stored_history=stored_rows
    ) == [
        (10, JANUARY, 2, 1, 1, 1, 0, 1),
        (10, FEBRUARY, 0, 1, 0, 0, 1, -5),
    ]


def test_change_set_uses_first_row_per_key_and_distinguishes_null_from_empty(result_of):
    stored_rows = [make_history_line(n, n) for n in (1, 2, 3)] + [
        make_history_line(9, 1, texto="later line")
    ]
    extract_rows = [
        make_history_line(1, 3, run_id=1, texto="older run"),
        make_history_line(2, 1, run_id=2),
        make_history_line(3, 2, run_id=2, group=20, texto=""),
        make_history_line(4, 2, run_id=2, workflow=None),
    ]
    assert result_of(
        extracts.history_change_set,
        stored_history=stored_rows,
        extract_rows=extract_rows,
    ) == [
        (1, 100, "unchanged", []),
        (2, None, "insert", []),
        (2, 100, "update", ["GrupoTrabalho", "texto"]),
        (3, 100, "kept", []),
    ]


def test_replay_is_outdated_only_if_first_and_last_duplicates_differ(result_of):
    records = [(1, "a"), (1, "b"), (1, "a"), (2, None), (2, ""), (3, "once")]
    extract_rows = [
        make_history_line(n, key, None, run_id=7, texto=t)
        for n, (key, t) in enumerate(records)
    ]
    assert result_of(extracts.replay_conflicts, extract_rows=extract_rows) == [
        (7, 1, None, 3, 2, 0, 2, False),
        (7, 2, None, 2, 2, 3, 4, True),
    ]


def test_month_is_flagged_truncated_only_below_80_percent_of_previous_count(result_of):
    keys_by_run = {1: [1, 2, 3, 4, 5], 3: [1, 2, 3, 9], 4: [1, 1, 1, 2, 3]}
    extract_rows = [
        make_history_line(0, key, run_id=run)
        for run, keys in keys_by_run.items()
        for key in keys
    ]
    extract_rows.append(make_history_line(0, 1, posted="2025-02-01", run_id=2))
    assert result_of(extracts.truncated_months, extract_rows=extract_rows) == [
        (1, JANUARY, 5, None, None, False),
        (2, FEBRUARY, 1, None, None, False),
        (3, JANUARY, 4, 5, 2, False),
        (4, JANUARY, 3, 4, 1, True),
    ]


def test_chained_duplicate_postings_can_span_more_than_one_minute(result_of):
    times = {5: "09:00:00", 2: "09:01:00", 3: "09:01:59.5", 4: "09:02:59.500001"}
    activities = [
        make_activity(n, posted=f"2025-01-10 {time}") for n, time in times.items()
    ]
    activities.append(make_activity(6, posted="2025-01-10 09:00:00", texto=""))
    assert result_of(source.double_postings, tramitacao=activities) == [
        (2, 5, 60.0),
        (3, 5, 119.5),
    ]


def test_moving_principal_to_another_month_updates_both_groups(result_of):
    activities = [
        make_activity(1),
        make_activity(2),
        make_activity(3, code="$CT"),
        make_activity(4, workflow=None),
    ]
    changes = [
        change(2, "U", "2026-01-20", make_activity(1, posted="2025-02-01")),
        change(1, "D", "2026-01-21", {"id_tramitacao": 1}),
        change(3, "D", "2026-01-20", {"id_tramitacao": 4}),
    ]
    columns = ("id_tramitacao", "change_kind", "QtdAgendas")
    delta = result_of(
        history_delta, *columns, tramitacao=activities, activity_changes=changes
    )
    assert delta == [(1, "update", 0), (2, "insert", 1), (4, "delete", 0)]


def test_reverted_value_creates_version_but_absence_from_run_does_not(result_of):
    notes = [(1, "a"), (3, "a"), (4, "b"), (4, "retry"), (6, "a")]
    extract_rows = [
        make_history_line(n, 1, run_id=run, texto=note)
        for n, (run, note) in enumerate(notes)
    ]
    columns = ("version_no", "texto", "from_run", "to_run")
    versions = result_of(history_versions, *columns, extract_rows=extract_rows)
    assert versions == [(1, "a", 1, 4), (2, "b", 4, 6), (3, "a", 6, None)]


def test_holdback_coverage_uses_calendar_days_and_deduplicates_changes(result_of):
    posted_times = [
        "2026-01-13 00:00",
        "2026-01-12 23:59",
        "2025-01-01",
        "2026-02-01",
        "1899-12-31",
    ]
    changes = [
        change(n, "U", "2026-01-20 00:01", make_activity(1, posted=t))
        for n, t in enumerate(posted_times)
    ]
    assert result_of(source.holdback_coverage, activity_changes=changes * 2) == [
        (0, 3, 1, 2, 0.75),
        (7, 2, 1, 2, 0.5),
        *((days, 1, 1, 1, 0.25) for days in (15, 30, 60, 90)),
    ]


def test_status_intervals_include_null_status_and_close_on_delete(result_of):
    events = [("I", 1), ("U", 1), ("U", None), ("D", None), ("I", None)]
    changes = [
        change(n, op, f"2026-01-2{n}", make_activity(1, id_tramitacao_situacao=status))
        for n, (op, status) in enumerate(events)
    ]
    assert result_of(status_spells, activity_changes=changes[::-1] + changes) == [
        (0, 1, 1, at("2026-01-20"), at("2026-01-22"), 2),
        (2, 1, None, at("2026-01-22"), at("2026-01-23"), 1),
        (4, 1, None, at("2026-01-24"), None, 1),
    ]


def test_spreadsheet_hazards_are_detected_on_exported_text(result_of):
    notes = ["\x01=1+1", "NA", "x" * 32_768, "x" * 32_767, "a=b", " NA"]
    stored_rows = [make_history_line(n, n, texto=note) for n, note in enumerate(notes)]
    columns = ("id_tramitacao", "hazard")
    actual = result_of(
        delivery.spreadsheet_hazards, *columns, stored_history=stored_rows
    )
    assert actual == [
        (0, "runs_as_formula"),
        (1, "reads_as_missing"),
        (2, "overflows_cell"),
    ]


def test_key_formatted_as_both_int_and_float_is_reported_as_split(result_of):
    header = "id_tramitacao,id_workflow_instancia\n"
    files = [(1, "a", header + "1,7\n1,7\n2,\n2,"), (2, "b", header + "1,7.0")]
    assert result_of(delivery.split_csv_keys, csv_files=files) == [("1", "7", 2, 3, 2)]


def test_row_is_misfiled_if_matched_case_has_different_or_null_group(result_of):
    stored_rows = [
        make_history_line(case, case, id_processo=case) for case in (1, 2, 4, 99)
    ]
    assert result_of(
        delivery.misfiled_history_rows, stored_history=stored_rows
    ) == sort_rows([(2, 100, 2, JANUARY, 10, 20), (4, 100, 4, JANUARY, 10, None)])

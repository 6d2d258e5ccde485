"""Tests for reports and trace analyses, using small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from caseledger.mining import traces
from caseledger.reports import backlog, cases, deadlines, turnaround, volumes, workload
from caseledger.reports.working_days import business_day_deadlines
from tests.builders import make_activity, at, make_history_line

JANUARY = date(2025, 1, 1)


def lines(column: str, values: list, **overrides: object) -> list[dict]:
    return [
        make_history_line(n, n, **{column: value}, **overrides)
        for n, value in enumerate(values)
    ]


def test_completion_at_deadline_is_on_time_and_sentinel_dates_are_null(result_of):
    completion_times = ["2025-01-20", "2025-01-19", "2025-01-20 00:00:01", "1753-01-01"]
    stored_rows = lines(
        "cumprido_em", list(map(at, completion_times)), FatalPrincipal=at("2025-01-20")
    )
    stored_rows.append(make_history_line(9, 9, FatalPrincipal=at("1899-12-31")))
    expected = [(10, JANUARY, 5, 1, 1, 2, 1, 2 / 3)]
    assert (
        result_of(deadlines.deadline_compliance, stored_history=stored_rows) == expected
    )


def test_median_slippage_includes_only_slipped_rows(result_of):
    latest_deadlines = [
        "2025-01-19",
        "2025-01-20 23:59",
        "2025-01-21 00:00",
        "2025-01-24",
    ]
    stored_rows = lines(
        "MaiorFatalSUB",
        list(map(at, latest_deadlines)),
        FatalPrincipal=at("2025-01-20 12:00"),
    )
    expected = [(10, None, 4, 2, 2.5, 4)]
    assert (
        result_of(deadlines.deadline_slippage, stored_history=stored_rows) == expected
    )


def test_top_reasons_break_ties_by_code_point_and_compute_share_over_all_reasons(
    result_of,
):
    stored_rows = lines("justificativa", ["z", "z", "a", "B", "b", "", None])
    top_reasons = [
        row[2:] for row in result_of(deadlines.top_reasons, stored_history=stored_rows)
    ]
    assert top_reasons == [(1, "z", 2, 0.4), (2, "B", 1, 0.2), (3, "a", 1, 0.2)]


def test_assignees_with_equal_workload_share_rank(result_of):
    stored_rows = lines("IdPessoaAtribuida", [1, 1, 2, 2, 3, None], CumpridoPor=2)
    actual = [
        row[2:]
        for row in result_of(workload.assignee_workload, stored_history=stored_rows)
    ]
    assert actual == [(1, 2, 0, 0, 0.4, 1), (2, 2, 0, 2, 0.4, 1), (3, 1, 0, 0, 0.2, 3)]


def test_peak_load_treats_adjacent_intervals_as_non_overlapping(result_of):
    intervals = [("01", "03"), ("03", None), ("04", "05"), ("06", "07"), ("04", "04")]
    activities = [
        make_activity(n, posted=f"2025-01-{start}", id_pessoa_atribuida=7)
        | {"cumprido_em": end and at(f"2025-01-{end}")}
        for n, (start, end) in enumerate(intervals)
    ]
    assert result_of(workload.assignee_peak_load, tramitacao=activities) == [
        (7, 4, 2, at("2025-01-04"))
    ]


def test_status_cube_distinguishes_null_status_from_total(result_of):
    stored_rows = lines("situacao", ["open", None, None], id_processo=1)
    cube = result_of(volumes.status_cube, stored_history=stored_rows)
    assert len(cube) == 12
    assert cube[-3:] == [
        (True, True, False, None, None, None, 2, 1, 0),
        (True, True, False, None, None, "open", 1, 1, 0),
        (True, True, True, None, None, None, 3, 1, 0),
    ]


def test_volume_trend_fills_missing_months_with_zero(result_of):
    stored_rows = lines(
        "posted", ["2025-01-31", "2025-01-01", "2025-03-01", "1899-12-31"]
    )
    trend = [
        row[2:] for row in result_of(volumes.volume_trend, stored_history=stored_rows)
    ]
    assert trend == [(2, None, 2.0, 2), (0, -1.0, 1.0, 2), (1, None, 1.0, 3)]


def test_spike_baseline_uses_same_weekday_across_year_boundary(result_of):
    days = [date(2024, 12, 25) - timedelta(weeks=n) for n in range(4)] * 6 + [
        JANUARY
    ] * 10
    activities = [
        make_activity(n, posted=day.isoformat()) for n, day in enumerate(days)
    ]
    spikes = [
        row
        for row in result_of(volumes.posting_spikes, tramitacao=activities)
        if row[-1]
    ]
    assert spikes == [(10, JANUARY, 10, 3.0, True)]


def test_turnaround_percentiles_interpolate_and_exclude_negative_durations(result_of):
    completion_times = [
        at("2025-01-10") + timedelta(hours=hours) for hours in (0, 10, 20, 120, -1)
    ]
    activities = [
        make_activity(n, cumprido_em=time) for n, time in enumerate(completion_times)
    ]
    [row] = result_of(turnaround.turnaround_percentiles, tramitacao=activities)
    assert row == pytest.approx((10, "MAIN", 4, 37.5, 15, 90, 117))


def test_survival_censors_open_activities_at_current_age(result_of):
    completion_times = ["2025-01-09", "2025-01-15", "2026-01-15"]
    activities = [
        make_activity(n, cumprido_em=at(time))
        for n, time in enumerate(completion_times)
    ]
    activities.append(make_activity(3, posted="2026-01-13"))
    expected = [(10, 0, 4, 1, 0.75), (10, 5, 2, 1, 0.375)]
    assert result_of(turnaround.completion_survival, tramitacao=activities) == expected


def test_age_bucket_bounds_are_inclusive(result_of):
    due_times = [
        at("2026-01-15 23:00") - timedelta(days=days)
        for days in (0, 1, 7, 8, 30, 31, 90, 91)
    ]
    activities = [
        make_activity(n, ag_data_hora=time) for n, time in enumerate(due_times)
    ]
    activities += [
        make_activity(8, cumprido_em=at("2026-01-15")),
        make_activity(9, cumprido_em=at("2026-01-14")),
    ]
    counts = dict(
        result_of(backlog.backlog_aging, "bucket", "n_open", tramitacao=activities)
    )
    assert counts == {
        "not_due": 1,
        "1_7": 2,
        "8_30": 2,
        "31_90": 2,
        "over_90": 1,
        "no_deadline": 1,
    }


def test_backlog_carries_over_prior_years_and_clamps_completion_to_posting_date(
    result_of,
):
    activities = [
        make_activity(1, posted="2024-06-01", cumprido_em=at("2025-01-03")),
        make_activity(2, posted="2025-01-02", cumprido_em=at("2024-01-01")),
    ]
    daily_counts = [
        row[2:] for row in result_of(backlog.daily_backlog, tramitacao=activities)
    ]
    assert daily_counts[:4] == [(0, 0, 1), (1, 1, 1), (0, 1, 0), (0, 0, 0)]


def test_case_overview_does_not_forward_fill_null_last_code(result_of):
    activities = [
        make_activity(1, posted="2025-10-17"),
        make_activity(2, workflow=None, code=None),
    ]
    assert result_of(cases.case_overview, tramitacao=activities)[:2] == [
        (1, 10, 2, 1, 2, at("2025-10-17"), None, None, False),
        (2, 20, 0, 0, 0, None, None, None, True),
    ]


def test_deadline_rolls_past_weekends_and_only_applicable_holidays(result_of):
    friday = date(2025, 1, 10)
    monday = date(2025, 1, 13)
    tuesday = date(2025, 1, 14)
    closures = [
        (None, friday),
        (10, friday),
        (10, monday),
        (20, date(2025, 1, 11)),
        (None, None),
    ]
    timestamps = {
        "ag_data_hora": at("2025-01-10 23:00"),
        "cumprido_em": at("2025-01-20 00:01"),
    }
    activities = [make_activity(case, case=case, **timestamps) for case in (1, 2, 99)]
    activities.append(
        make_activity(100, ag_data_hora=at("2026-01-10"), cumprido_em=at("2026-01-15"))
    )
    holidays = [(n, *closure) for n, closure in enumerate(closures)]
    assert result_of(
        business_day_deadlines, tramitacao=activities, court_holidays=holidays
    ) == [
        (1, 10, tuesday, False, 4),
        (2, 20, monday, False, 5),
        (99, None, monday, False, 5),
        (100, 10, date(2026, 1, 12), True, 3),
    ]


def test_subevent_is_attributed_to_preceding_principal_by_id_not_posting_time(
    result_of,
):
    codes = ["$CT", "MAIN", "$EP", None, "AEDP", "MAIN", "$CT"]
    activities = [
        make_activity(n, code=code, posted=f"2025-01-10 0{9 - n}:00")
        for n, code in enumerate(codes)
    ]
    expected = [(0, None, 1, None), (2, 1, 1, -1.0), (4, 1, 2, -3.0), (6, 5, 1, -1.0)]
    assert result_of(traces.subevent_attribution, tramitacao=activities) == expected


def test_transitions_skip_null_codes_and_median_skips_null_timestamps(result_of):
    events = [
        ("A", "00"),
        (None, "01"),
        ("A", "02"),
        ("A", "07"),
        ("A", None),
        ("B", "08"),
    ]
    activities = [
        make_activity(n, code=code, posted=hour and f"2025-01-10 {hour}:00")
        for n, (code, hour) in enumerate(events)
    ]
    expected = [("A", "A", 3, 0.75, 3.5), ("A", "B", 1, 0.25, None)]
    assert result_of(traces.event_transitions, tramitacao=activities) == expected


def test_workflow_variants_ignore_repeated_codes(result_of):
    events = [
        (w, code)
        for w, trace in enumerate(["BA", "BABB", "AB", "AB"])
        for code in trace
    ]
    activities = [
        make_activity(n, workflow=workflow, code=code)
        for n, (workflow, code) in enumerate(events)
    ]
    expected = [("A>B", 2, 0.5, 2.0, 2), ("B>A", 2, 0.5, 3.0, 0)]
    assert result_of(traces.workflow_variants, tramitacao=activities) == expected


def test_handovers_skip_unassigned_rows(result_of):
    activities = [
        make_activity(n, id_pessoa_atribuida=p)
        for n, p in enumerate([1, 1, None, 2, 1, 2])
    ]
    expected = [(1, 2, 2, 1, 1), (2, 1, 1, 1, 2)]
    assert result_of(traces.assignee_handovers, tramitacao=activities) == expected

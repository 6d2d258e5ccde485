"""Tests for the extract date range and its monthly windows."""

from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseledger.scope import ExtractScope


def scope(start: str, today: str, holdback_days: int = 0) -> ExtractScope:
    return ExtractScope(
        (10,), date.fromisoformat(today), date.fromisoformat(start), holdback_days
    )


@pytest.mark.parametrize(
    ("start", "cutoff", "edges"),
    [
        (
            "2025-01-15",
            "2025-03-10",
            ["2025-01-01", "2025-02-01", "2025-03-01", "2025-03-10"],
        ),
        ("2024-12-01", "2025-02-01", ["2024-12-01", "2025-01-01", "2025-02-01"]),
        ("2024-02-10", "2024-02-29", ["2024-02-01", "2024-02-29"]),
    ],
)
def test_windows_align_to_month_start_and_end_at_cutoff(start, cutoff, edges):
    assert scope(start, cutoff).month_windows() == list(
        pairwise(map(date.fromisoformat, edges))
    )


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(1, 900))
def test_windows_cover_range_without_crossing_month_boundaries(start, days):
    cutoff = start + timedelta(days=days)
    windows = ExtractScope((10,), cutoff, start, 0).month_windows()
    assert (windows[0][0], windows[-1][1]) == (start.replace(day=1), cutoff)
    assert all(previous[1] == current[0] for previous, current in pairwise(windows))
    assert all(
        lower == (upper - timedelta(days=1)).replace(day=1) for lower, upper in windows
    )


@pytest.mark.parametrize(
    ("days", "cutoff"), [(30, "2025-03-10"), (0, "2025-04-09"), (-5, "2025-04-09")]
)
def test_only_positive_holdback_shifts_cutoff(days, cutoff):
    assert scope("2025-01-01", "2025-04-09", days).cutoff == date.fromisoformat(cutoff)


def test_rejects_cutoff_equal_to_mid_month_start_date():
    with pytest.raises(ValueError, match="not after the start"):
        scope("2025-01-15", "2025-01-15")


@pytest.mark.parametrize("groups", [(), ("10) OR (1 = 1",), (None,)])
def test_rejects_empty_or_non_integer_work_groups(groups):
    with pytest.raises(ValueError, match="work group"):
        ExtractScope(groups, date(2026, 1, 1))

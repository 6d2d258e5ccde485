"""Extract scope: a posting date range that excludes recent days, and a list of work groups."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

# Defaults for runs that do not specify a start date or a lag.
DEFAULT_START_DATE = date(2025, 1, 1)
DEFAULT_LAG_DAYS = 30


@dataclass(frozen=True)
class ExtractScope:
    """The validated parameters of an extract.

    Recent activities are still being corrected, so the last ``held_back_days`` before ``today``
    are deferred to a later run. ``today`` is passed explicitly to make runs reproducible.
    """

    work_groups: tuple[int, ...]
    today: date
    start_date: date = DEFAULT_START_DATE
    held_back_days: int = DEFAULT_LAG_DAYS

    def __post_init__(self) -> None:
        if not self.work_groups:
            raise ValueError("an extract needs at least one work group")
        if not all(isinstance(group, int) for group in self.work_groups):
            raise ValueError(f"work groups must be integers, not {self.work_groups!r}")
        if self.cutoff <= self.start_date:
            raise ValueError(
                f"the cutoff {self.cutoff} is not after the start {self.start_date}"
            )

    @property
    def range_start(self) -> date:
        """Inclusive lower bound, truncated so that each month is aggregated from its first day."""
        return self.start_date.replace(day=1)

    @property
    def cutoff(self) -> date:
        """Exclusive upper bound of the date range."""
        return self.today - timedelta(days=max(self.held_back_days, 0))

    def month_windows(self) -> list[tuple[date, date]]:
        """Split the range into half-open calendar months, with the last ending at the cutoff."""
        years = range(self.range_start.year, self.cutoff.year + 1)
        month_starts = (
            date(year, month, 1) for year in years for month in range(1, 13)
        )
        window_starts = [
            day for day in month_starts if self.range_start <= day < self.cutoff
        ]
        return list(pairwise([*window_starts, self.cutoff]))

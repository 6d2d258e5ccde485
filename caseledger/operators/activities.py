"""Filters and joins on the activity log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from caseledger.functions.sql import literal, literals
from caseledger.functions.times import day_of, in_range
from caseledger.operators.frames import aggregate, union_by_name
from caseledger.operators.lookups import lookup


def filter_posted_between(activities: DataFrame, start: date, end: date) -> DataFrame:
    """Return the activities posted in ``[start, end)``, excluding null posting times."""
    return activities.filter(in_range("data_hora_lan", start, end))


def filter_cases_by_work_group(
    cases: DataFrame, work_groups: Sequence[int]
) -> DataFrame:
    """Return the cases owned by the given work groups."""
    if not work_groups:
        raise ValueError("at least one work group is needed")
    return cases.filter(f"grupo_trabalho IN ({literals(work_groups)})")


def with_work_group(
    df: DataFrame, cases: DataFrame, how: str = "left", spread_by: str = "id_tramitacao"
) -> DataFrame:
    """Add ``grupo_trabalho`` by joining to ``cases`` on ``id_processo``.

    Unmatched rows get null, or are dropped if ``how`` is inner.
    """
    case_groups = cases.selectExpr("pj AS id_processo", "grupo_trabalho")
    return lookup(df, case_groups, ["id_processo"], spread_by=spread_by, how=how)


def count_daily_postings(
    activities: DataFrame, cases: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute ``n_posted`` per work group and day in ``[start, end)``, omitting empty days."""
    assigned_cases = cases.filter("grupo_trabalho IS NOT NULL")
    postings = with_work_group(
        filter_posted_between(activities, start, end), assigned_cases, how="inner"
    )
    day_expr = f"{day_of('data_hora_lan')} AS report_day"
    return aggregate(postings, ["grupo_trabalho", day_expr], n_posted="count(*)")


def build_work_group_date_spine(cases: DataFrame, start: date, end: date) -> DataFrame:
    """Build one row per work group in ``cases`` and ``report_day`` in ``[start, end)``."""
    groups = (
        cases.filter("grupo_trabalho IS NOT NULL")
        .selectExpr("grupo_trabalho")
        .distinct()
    )
    days = f"sequence({literal(start)}, date_sub({literal(end)}, 1))"
    return groups.selectExpr("grupo_trabalho", f"explode({days}) AS report_day")


def build_daily_series(
    activities: DataFrame, cases: DataFrame, start: date, end: date
) -> DataFrame:
    """Return ``count_daily_postings`` for every work group and day, filling gaps with 0."""
    daily_counts = count_daily_postings(activities, cases, start, end)
    combined = union_by_name(
        [daily_counts, build_work_group_date_spine(cases, start, end)]
    )
    return aggregate(
        combined,
        ["grupo_trabalho", "report_day"],
        n_posted="coalesce(sum(n_posted), 0)",
    )

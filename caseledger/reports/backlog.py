"""Backlog reports on open activities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal
from caseledger.functions.times import (
    EARLIEST_DAY,
    day_of,
    days_between,
    midnight,
    plausible,
)
from caseledger.operators.activities import (
    filter_posted_between,
    with_work_group,
    build_work_group_date_spine,
)
from caseledger.operators.frames import aggregate, union_by_name
from caseledger.sources.tables import read_table


def compute_backlog_aging(
    activities: DataFrame, cases: DataFrame, today: date
) -> DataFrame:
    """Count activities open at the start of ``today`` by work group and days-overdue bucket."""
    open_activities = filter_posted_between(activities, EARLIEST_DAY, today).filter(
        f"({plausible('cumprido_em')} < {midnight(today)}) IS NOT TRUE"
    )
    days_overdue = days_between(plausible("ag_data_hora"), literal(today))
    bucket = """CASE
        WHEN days_overdue IS NULL THEN 'no_deadline'
        WHEN days_overdue <= 0 THEN 'not_due'
        WHEN days_overdue <= 7 THEN '1_7'
        WHEN days_overdue <= 30 THEN '8_30'
        WHEN days_overdue <= 90 THEN '31_90'
        ELSE 'over_90' END"""
    return aggregate(
        with_work_group(open_activities, cases).selectExpr(
            "*", f"{days_overdue} AS days_overdue"
        ),
        ["grupo_trabalho", f"{bucket} AS bucket"],
        n_open="count(*)",
        n_unassigned="count_if(id_pessoa_atribuida IS NULL)",
        oldest_posted="min(data_hora_lan)",
    )


def compute_daily_backlog(
    activities: DataFrame, cases: DataFrame, start: date, end: date
) -> DataFrame:
    """Count posted, closed and end-of-day open activities per work group and day in ``[start, end)``.

    Each activity produces a +1 event when posted and a -1 event when closed, however long it stays
    open. Events before the range are assigned to the day before ``start`` as the opening balance.
    """
    cases_with_group = cases.filter("grupo_trabalho IS NOT NULL")
    posted_activities = with_work_group(
        filter_posted_between(activities, EARLIEST_DAY, end),
        cases_with_group,
        how="inner",
    )
    closed_at = f"IF({plausible('cumprido_em')} IS NULL, NULL, greatest(cumprido_em, data_hora_lan))"
    backlog_events = (
        posted_activities.selectExpr(
            "*", f"stack(2, data_hora_lan, 1, {closed_at}, -1) AS (instant, change)"
        )
        .filter(f"instant < {midnight(end)}")
        .selectExpr(
            "grupo_trabalho",
            f"greatest({day_of('instant')}, date_sub({literal(start)}, 1)) AS report_day",
            "change",
        )
    )
    daily_counts = aggregate(
        union_by_name([backlog_events, build_work_group_date_spine(cases, start, end)]),
        ["grupo_trabalho", "report_day"],
        n_posted="count_if(change = 1)",
        n_closed="count_if(change = -1)",
    )
    running_balance = "sum(n_posted - n_closed) OVER (PARTITION BY grupo_trabalho ORDER BY report_day)"
    return daily_counts.selectExpr("*", f"{running_balance} AS n_open").filter(
        f"report_day >= {literal(start)}"
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Bucket each work group's open activities by days overdue."""
    activities = read_table(spark, data_dir, "tramitacao")
    return compute_backlog_aging(
        activities, read_table(spark, data_dir, "cad_processo"), today
    )


def daily_backlog(
    spark: SparkSession, data_dir: str, year: int = defaults.REPORT_YEAR
) -> DataFrame:
    """Report each work group's daily postings, completions and open activities for ``year``."""
    activities = read_table(spark, data_dir, "tramitacao")
    cases = read_table(spark, data_dir, "cad_processo")
    return compute_daily_backlog(
        activities, cases, date(year, 1, 1), date(year + 1, 1, 1)
    )

"""Business-day deadlines based on each work group's court holiday calendar.

Weekdays get consecutive ordinals, and a calendar is a sorted array of its holidays' ordinals.
Counting business days up to a date is then a binary search, regardless of the date range's length.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal, count_at_most
from caseledger.functions.times import EARLIEST_DAY, day_of, in_range, is_plausible
from caseledger.operators.activities import with_work_group
from caseledger.operators.frames import aggregate, with_columns
from caseledger.operators.lookups import lookup
from caseledger.sources.tables import read_table

# The epoch for weekday ordinals, and an upper bound on the number of weekdays in years 1 to 9999.
_FIRST_MONDAY = literal(date.min)
_MAX_WEEKDAYS = 9999 * 262


def count_days_late(
    activities: DataFrame, cases: DataFrame, holidays: DataFrame, today: date
) -> DataFrame:
    """Compute ``due_date``, ``is_open`` and ``working_days_late`` for activities with a deadline.

    A deadline on a weekend or holiday rolls forward to the next business day. Days late run from
    the day after the due date through completion, or through ``today`` if not completed before it.
    """
    df = with_work_group(activities.filter(is_plausible("ag_data_hora")), cases)
    df = with_columns(
        df, is_open=f"{in_range('cumprido_em', EARLIEST_DAY, today)} IS NOT TRUE"
    )
    day_before_deadline = f"date_sub({day_of('ag_data_hora')}, 1)"
    end_date = f"IF(is_open, {literal(today)}, {day_of('cumprido_em')})"
    ordinals_df = with_columns(
        _with_calendar(
            with_columns(
                df,
                eve=_count_weekdays_through(day_before_deadline),
                end=_count_weekdays_through(end_date),
            ),
            holidays,
        ),
        due_day=f"eve - {count_at_most('closed', 'eve', _MAX_WEEKDAYS)} + 1",
        end_day=f"end - {count_at_most('closed', 'end', _MAX_WEEKDAYS)}",
    )
    weekdays_before_due = (
        f"due_day - 1 + {count_at_most('postponed', 'due_day', _MAX_WEEKDAYS)}"
    )
    return with_columns(ordinals_df, before=weekdays_before_due).selectExpr(
        "id_tramitacao",
        "grupo_trabalho",
        f"date_add({_FIRST_MONDAY}, INT(before DIV 5 * 7 + before % 5)) AS due_date",
        "is_open",
        "greatest(end_day - due_day, 0) AS working_days_late",
    )


def business_day_deadlines(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Count how many business days each activity is late, using its work group's court holidays."""
    table_names = ("tramitacao", "cad_processo", "court_holidays")
    return count_days_late(
        *(read_table(spark, data_dir, name) for name in table_names), today
    )


def _count_weekdays_through(date_expr: str) -> str:
    """Return a SQL expression counting the weekdays up to and including ``date_expr``."""
    days_since_epoch = f"datediff({date_expr}, {_FIRST_MONDAY})"
    return f"INT({days_since_epoch} DIV 7 * 5 + least({days_since_epoch} % 7 + 1, 5))"


def _with_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add each row's holiday calendar as two sorted arrays.

    ``closed`` holds the weekday ordinal of each holiday, and ``postponed`` holds the business-day
    ordinal of the first business day after it.
    """
    holiday_ordinals = aggregate(
        holidays.filter("weekday(holiday_date) < 5"),
        ["grupo_trabalho"],
        closed=f"collect_set({_count_weekdays_through('holiday_date')})",
    )
    ungrouped_holidays = holiday_ordinals.filter("grupo_trabalho IS NULL")
    common_holidays = aggregate(
        ungrouped_holidays, [], closed="flatten(collect_list(closed))"
    )
    group_holidays = holiday_ordinals.dropna().withColumn(
        "common", common_holidays.scalar()
    )

    def build_calendars(
        holidays_df: DataFrame, ordinals_expr: str, *keys: str
    ) -> DataFrame:
        calendar = "struct(closed, transform(closed, (day, i) -> day - i) AS postponed) AS calendar"
        return with_columns(
            holidays_df, closed=f"sort_array({ordinals_expr})"
        ).selectExpr(*keys, calendar)

    group_calendars = build_calendars(
        group_holidays, "array_union(closed, common)", "grupo_trabalho"
    )
    df = lookup(
        df,
        group_calendars,
        ["grupo_trabalho"],
        spread_by="id_tramitacao",
        no_larger_than=holidays,
    )
    df = df.withColumn("common", build_calendars(common_holidays, "closed").scalar())
    return with_columns(df, calendar="coalesce(calendar, common)").selectExpr(
        "*", "calendar.*"
    )

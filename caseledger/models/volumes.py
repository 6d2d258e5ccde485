"""Daily posting volume forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal
from caseledger.functions.times import EARLIEST_DAY
from caseledger.operators.activities import count_daily_postings, build_daily_series
from caseledger.operators.frames import aggregate, with_columns
from caseledger.sources.tables import read_table

HALF_LIFE_WEEKS = 13.0


def forecast_postings(
    activities: DataFrame,
    cases: DataFrame,
    start: date,
    horizon_weeks: int = 8,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return ``n_forecast`` and ``n_actual`` per work group and day, beginning at ``start``.

    The forecast is a weighted median for the same weekday, which is robust to bulk imports and
    holidays. It uses every week since the group's first posting, with exponential weight decay.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    past_counts = with_columns(
        count_daily_postings(activities, cases, EARLIEST_DAY, start),
        weekday="weekday(report_day)",
        age=f"(datediff({literal(start)}, report_day) - 1) DIV 7",
        earlier="datediff(report_day, min(report_day) OVER (PARTITION BY grupo_trabalho)) DIV 7",
    )
    # Days without postings have no row, so sum the weights of all weeks as a geometric series.
    total_weight = (
        f"(1 - pow({literal(decay)}, earlier + age + 1)) / {literal(1 - decay)}"
    )
    window_spec = "PARTITION BY grupo_trabalho, weekday ORDER BY n_posted DESC"
    cumulative_weight = f"sum(pow({literal(decay)}, age)) OVER ({window_spec})"
    weighted = with_columns(
        past_counts, share=f"{cumulative_weight} / ({total_weight})"
    )
    keys = ["grupo_trabalho", "weekday"]
    medians = aggregate(weighted.filter("share >= 0.5"), keys, n_usual="max(n_posted)")

    horizon = build_daily_series(
        activities, cases, start, start + timedelta(weeks=horizon_weeks)
    )
    actuals = with_columns(horizon, weekday="weekday(report_day)", n_actual="n_posted")
    return actuals.join(medians, keys, "left").selectExpr(
        "grupo_trabalho",
        "report_day",
        "n_actual",
        "coalesce(n_usual, 0D) AS n_forecast",
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    training_end: date = defaults.TRAINING_END,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast each work group's daily postings eight weeks ahead, for staffing."""
    activities, cases = (
        read_table(spark, data_dir, n) for n in ("tramitacao", "cad_processo")
    )
    return forecast_postings(
        activities, cases, training_end, half_life_weeks=half_life_weeks
    )

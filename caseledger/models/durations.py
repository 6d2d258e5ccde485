"""Predict an activity's duration and its risk of missing the deadline.

Both models use only features available at posting time: code, work group, assignee and deadline.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal
from caseledger.functions.times import hours_between, is_plausible, midnight, plausible
from caseledger.models.effects import AdditiveModel, fit_effects
from caseledger.operators.activities import with_work_group
from caseledger.operators.frames import aggregate
from caseledger.sources.tables import read_table

FACTORS = ("evento", "grupo_trabalho", "id_pessoa_atribuida")

# Slack is the log ratio of allowed to expected time, with this many bins on each side of zero.
SLACK_BINS = 40
SLACK_BIN_WIDTH = 0.125


def fit_duration_model(activities: DataFrame, training_end: date) -> AdditiveModel:
    """Fit a model of log(1 + duration in hours) on activities completed before ``training_end``.

    Durations are skewed; on the log scale, the mean is close to the median.
    """
    completed = activities.filter(
        f"cumprido_em >= data_hora_lan AND cumprido_em < {midnight(training_end)}"
    )
    return fit_effects(
        completed, f"log1p({hours_between('data_hora_lan', 'cumprido_em')})", FACTORS
    )


def predict_turnaround(
    activities: DataFrame, cases: DataFrame, training_end: date, today: date
) -> DataFrame:
    """Return ``predicted_hours`` for activities posted on or after ``training_end``.

    ``actual_hours`` is set for those completed before ``today``.
    """
    valid_activities = with_work_group(
        activities.filter(is_plausible("data_hora_lan")), cases
    )
    model = fit_duration_model(valid_activities, training_end)
    is_completed = f"cumprido_em >= data_hora_lan AND cumprido_em < {midnight(today)}"
    return model.predict(
        valid_activities.filter(f"data_hora_lan >= {midnight(training_end)}")
    ).selectExpr(
        "id_tramitacao",
        f"IF({is_completed}, {hours_between('data_hora_lan', 'cumprido_em')}, NULL) AS actual_hours",
        "greatest(expm1(expected), 0) AS predicted_hours",
    )


def predict_misses(
    activities: DataFrame, cases: DataFrame, training_end: date, today: date
) -> DataFrame:
    """Predict miss ``risk`` for activities posted since ``training_end`` and due before ``today``.

    The risk is the deadline miss rate of historical activities with similar slack.
    """
    due_activities = activities.filter(
        f"{is_plausible('data_hora_lan')} AND {plausible('ag_data_hora')} < {midnight(today)}"
    ).selectExpr(
        "*", f"coalesce({plausible('cumprido_em')} > ag_data_hora, true) AS missed"
    )
    due_activities = with_work_group(due_activities, cases)
    training = due_activities.filter(
        f"greatest(data_hora_lan, ag_data_hora) < {midnight(training_end)}"
    )
    model = fit_duration_model(training, training_end)
    miss_rates = _estimate_miss_rates(_with_slack_bin(training, model))
    scored = _with_slack_bin(
        due_activities.filter(f"data_hora_lan >= {midnight(training_end)}"), model
    )
    return scored.join(miss_rates.hint("broadcast"), "slack_bin", "left").selectExpr(
        "id_tramitacao", "missed", "coalesce(risk, 0.5D) AS risk"
    )


def _with_slack_bin(activities: DataFrame, model: AdditiveModel) -> DataFrame:
    log_allowed_hours = (
        f"log1p(greatest({hours_between('data_hora_lan', 'ag_data_hora')}, 0))"
    )
    unclamped_bin = (
        f"INT(rint(({log_allowed_hours} - expected) / {literal(SLACK_BIN_WIDTH)}))"
    )
    slack_bin = f"least(greatest({unclamped_bin}, -{SLACK_BINS}), {SLACK_BINS})"
    return model.predict(activities).selectExpr("*", f"{slack_bin} AS slack_bin")


def _estimate_miss_rates(training: DataFrame) -> DataFrame:
    """Estimate ``risk`` per slack bin, smoothing over nearby bins to stabilize sparse ones."""
    bin_counts = aggregate(
        training, ["slack_bin AS seen"], n="count(*)", n_missed="count_if(missed)"
    )
    weight = "exp(-abs(slack_bin - seen))"
    return aggregate(
        bin_counts.selectExpr(
            "*", f"explode(sequence(-{SLACK_BINS}, {SLACK_BINS})) AS slack_bin"
        ),
        ["slack_bin"],
        risk=f"least(sum({weight} * n_missed) / sum({weight} * n), 1)",
    )


def turnaround_estimate(
    spark: SparkSession,
    data_dir: str,
    training_end: date = defaults.TRAINING_END,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Predict how many hours a newly posted activity will take."""
    activities = read_table(spark, data_dir, "tramitacao")
    cases = read_table(spark, data_dir, "cad_processo")
    return predict_turnaround(activities, cases, training_end, today)


def deadline_miss_risk(
    spark: SparkSession,
    data_dir: str,
    training_end: date = defaults.TRAINING_END,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Predict the risk that a newly posted activity will miss its deadline."""
    activities = read_table(spark, data_dir, "tramitacao")
    cases = read_table(spark, data_dir, "cad_processo")
    return predict_misses(activities, cases, training_end, today)

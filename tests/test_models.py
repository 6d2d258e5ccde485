"""Models outperform their naive baselines on held-out rows, without target leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from caseledger import defaults
from caseledger.definitions import expand_references
from caseledger.models import durations
from caseledger.models.assignees import assignee_suggestion
from caseledger.models.event_codes import event_code_suggestion
from caseledger.models.note_topics import late_note_topics
from caseledger.models.segments import FEATURES, case_segments
from caseledger.models.volumes import forecast_postings, volume_forecast
from caseledger.operators.frames import with_columns
from caseledger.schemas import ACTIVITIES, CASES
from caseledger.sources.tables import read_source
from tests.builders import make_activity, at, table, write_test_tables
from tests.comparison import assert_tables_equal, to_sorted_rows, run_sql

EVENT_LOG_SQL = expand_references("({{plausible_activities}})")
TURNAROUND_HOURS_SQL = "(epoch_us(cumprido_em) - epoch_us(data_hora_lan)) / 3.6e9"
MISSED_DEADLINE_SQL = "coalesce(cumprido_em > ag_data_hora, true)"
CODED_BEFORE_CUTOFF_SQL = "(evento IS NOT NULL AND data_hora_lan < '2025-10-01')"
FROM_ASSIGNED_ACTIVITIES_SQL = (
    "FROM tramitacao WHERE id_processo IS NOT NULL AND id_pessoa_atribuida IS NOT NULL"
)


def query_scalar(sql: str, data_dir: str) -> object:
    return to_sorted_rows(run_sql(sql, data_dir))[0][0]


def test_miss_risk_scores_every_due_activity(spark, data_dir):
    scored = durations.deadline_miss_risk(spark, data_dir).toArrow()
    expected_sql = f"""SELECT id_tramitacao, {MISSED_DEADLINE_SQL} AS missed FROM {EVENT_LOG_SQL}
        WHERE data_hora_lan >= '2025-10-01' AND ag_data_hora < '2026-01-15'"""
    assert_tables_equal(scored.drop_columns("risk"), run_sql(expected_sql, data_dir))
    assert scored.to_pandas().risk.between(0, 1).all()


def test_miss_risk_beats_base_rate_baseline(spark, sample_dir):
    scored = durations.deadline_miss_risk(spark, sample_dir).toPandas()
    training_sql = f"{EVENT_LOG_SQL} WHERE data_hora_lan < '2025-10-01' AND ag_data_hora < '2025-10-01'"
    base_rate = query_scalar(
        f"SELECT avg({MISSED_DEADLINE_SQL}::INT) FROM {training_sql}", sample_dir
    )
    brier_score = ((scored.risk - scored.missed) ** 2).mean()
    assert brier_score <= 0.92 * ((base_rate - scored.missed) ** 2).mean()


def test_turnaround_estimate_scores_every_activity(spark, data_dir):
    scored = durations.turnaround_estimate(spark, data_dir).toArrow()
    expected_sql = f"""SELECT id_tramitacao,
        CASE WHEN {TURNAROUND_HOURS_SQL} >= 0 AND cumprido_em < '2026-01-15' THEN {TURNAROUND_HOURS_SQL} END AS actual_hours
        FROM {EVENT_LOG_SQL} WHERE data_hora_lan >= '2025-10-01'"""
    assert_tables_equal(
        scored.drop_columns("predicted_hours"), run_sql(expected_sql, data_dir)
    )
    assert scored.to_pandas().predicted_hours.between(0, np.inf, inclusive="left").all()


def test_turnaround_estimate_beats_median_baseline(spark, sample_dir):
    scored = durations.turnaround_estimate(spark, sample_dir).toPandas().dropna()
    training_sql = f"{EVENT_LOG_SQL} WHERE {TURNAROUND_HOURS_SQL} >= 0 AND cumprido_em < '2025-10-01'"
    median = query_scalar(
        f"SELECT median({TURNAROUND_HOURS_SQL}) FROM {training_sql}", sample_dir
    )
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    assert mae <= 0.8 * (median - scored.actual_hours).abs().mean()


@pytest.mark.parametrize(
    "predict", [durations.predict_misses, durations.predict_turnaround]
)
def test_predictions_have_no_target_leakage(spark, sample_dir, predict):
    source = read_source(spark, sample_dir)
    outcome_columns = (
        "cumprido_em",
        "cumprido_por",
        "id_tramitacao_situacao",
        "id_tramitacao_motivo",
    )
    mask_exprs = {
        name: f"IF(data_hora_lan < '2025-10-01', {name}, NULL)"
        for name in outcome_columns
    }
    with_outcomes, without_outcomes = (
        predict(df, source.cases, defaults.TRAINING_END, defaults.TODAY)
        for df in (source.activities, with_columns(source.activities, **mask_exprs))
    )
    label_columns = ("missed", "actual_hours")
    assert_tables_equal(
        without_outcomes.drop(*label_columns), with_outcomes.drop(*label_columns)
    )


def test_suggested_codes_are_training_labels_and_depend_only_on_note(spark, data_dir):
    suggested = event_code_suggestion(spark, data_dir).toArrow()
    holdout_sql = f"FROM tramitacao WHERE {CODED_BEFORE_CUTOFF_SQL} IS NOT TRUE"
    expected = run_sql(
        f"SELECT id_tramitacao, evento, lower(texto) AS note {holdout_sql}", data_dir
    )
    assert_tables_equal(
        suggested.drop_columns("suggested_evento"), expected.drop_columns("note")
    )
    training_codes = to_sorted_rows(
        run_sql(
            f"SELECT evento FROM tramitacao WHERE {CODED_BEFORE_CUTOFF_SQL}", data_dir
        )
    )
    assert set(to_sorted_rows(suggested.select(["suggested_evento"]))) <= set(
        training_codes
    )
    note_code_pairs = {
        (a[2], b[2])
        for a, b in zip(to_sorted_rows(expected), to_sorted_rows(suggested))
    }
    assert len(note_code_pairs) == len(dict(note_code_pairs))


def test_suggested_codes_beat_majority_class_baseline(spark, sample_dir):
    scored = event_code_suggestion(spark, sample_dir).toPandas().dropna()
    majority_class = query_scalar(
        f"SELECT mode(evento) FROM tramitacao WHERE {CODED_BEFORE_CUTOFF_SQL}",
        sample_dir,
    )
    n_correct = (scored.evento == scored.suggested_evento).sum()
    assert n_correct >= 2.5 * (scored.evento == majority_class).sum()


def test_suggests_three_distinct_known_assignees_per_training_case(spark, data_dir):
    sql = f"SELECT id_processo, id_pessoa_atribuida {FROM_ASSIGNED_ACTIVITIES_SQL} AND data_hora_lan < '2025-10-01'"
    training_pairs = to_sorted_rows(run_sql(sql, data_dir))
    suggested = to_sorted_rows(assignee_suggestion(spark, data_dir))
    assert [row[:2] for row in suggested] == [
        (c, n) for c in dict(training_pairs) for n in (1, 2, 3)
    ]
    assert len({(case, person) for case, _, person in suggested}) == len(suggested)
    assert {person for *_, person in suggested} <= {
        person for _, person in training_pairs
    }


def test_suggests_all_assignees_when_fewer_than_three_exist(spark, tmp_path):
    activities = [
        make_activity(1, id_pessoa_atribuida=7),
        make_activity(2, case=2, id_pessoa_atribuida=8),
    ]
    suggested = assignee_suggestion(
        spark, write_test_tables(tmp_path, tramitacao=activities)
    )
    assert to_sorted_rows(suggested) == [(1, 1, 7), (1, 2, 8), (2, 1, 8), (2, 2, 7)]


def test_suggested_assignees_beat_popularity_baseline(spark, sample_dir):
    sql_prefix = f"SELECT id_processo, id_pessoa_atribuida {FROM_ASSIGNED_ACTIVITIES_SQL} AND data_hora_lan"
    training_pairs = to_sorted_rows(run_sql(f"{sql_prefix} < '2025-10-01'", sample_dir))
    holdout_pairs = set(
        to_sorted_rows(run_sql(f"{sql_prefix} >= '2025-10-01'", sample_dir))
    )
    top_assignees = dict(Counter(person for _, person in training_pairs).most_common(3))
    baseline = {
        (case, person) for case in dict(training_pairs) for person in top_assignees
    }
    suggested = {
        (c, person)
        for c, _, person in to_sorted_rows(assignee_suggestion(spark, sample_dir))
    }
    assert len(suggested & holdout_pairs) >= 3 * len(baseline & holdout_pairs)


def test_forecast_covers_every_group_and_day(spark, data_dir):
    forecast = volume_forecast(spark, data_dir).toArrow()
    expected_sql = """SELECT grupo_trabalho, report_day, n_posted AS n_actual FROM ({{posting_spikes}})
        WHERE report_day - DATE '2025-10-01' BETWEEN 0 AND 55"""
    assert_tables_equal(
        forecast.drop_columns("n_forecast"),
        run_sql(expand_references(expected_sql), data_dir),
    )
    assert forecast.to_pandas().n_forecast.ge(0).all()


def test_forecast_beats_recent_mean_baseline_without_lookahead(spark, sample_dir):
    forecast = volume_forecast(spark, sample_dir)
    daily_counts = run_sql(
        expand_references("{{posting_spikes}}"), sample_dir
    ).to_pandas()
    recent = daily_counts[
        daily_counts.report_day.between(date(2025, 8, 6), date(2025, 9, 30))
    ]
    scored = forecast.toPandas()
    baseline = scored.grupo_trabalho.map(
        recent.groupby("grupo_trabalho").n_posted.mean()
    )
    total_abs_error = (scored.n_forecast - scored.n_actual).abs().sum()
    assert total_abs_error <= 0.9 * (baseline - scored.n_actual).abs().sum()

    source = read_source(spark, sample_dir)
    training_df = source.activities.where("data_hora_lan < '2025-10-01'")
    training_only_forecast = forecast_postings(
        training_df, source.cases, defaults.TRAINING_END
    )
    assert_tables_equal(
        training_only_forecast.drop("n_actual"), forecast.drop("n_actual")
    )


def test_forecast_weights_all_past_weeks_by_recency(spark):
    def make_wednesday_activities(weeks_ago: range) -> list[dict]:
        days = (defaults.TRAINING_END - timedelta(weeks=n) for n in weeks_ago)
        return [make_activity(0, posted=day.isoformat()) for day in days]

    activities = table(
        spark,
        ACTIVITIES,
        make_wednesday_activities(range(1, 31))
        + make_wednesday_activities(range(31, 131)) * 3,
    )
    cases = table(spark, CASES, [(1, 10)])
    for half_life, expected in ((13, 1.0), (520, 3.0)):
        forecast = forecast_postings(
            activities, cases, defaults.TRAINING_END, 1, half_life
        )
        assert [row[-1] for row in to_sorted_rows(forecast)] == [expected] + [0.0] * 6


def test_segment_features_match_reference_sql(spark, data_dir):
    expected_sql = """SELECT pj, ln(count(*)) AS log_activities,
            avg((evento IN ('$CT', '$EP', 'AEDP') IS TRUE)::INT) AS sub_share,
            avg((id_workflow_instancia IS NULL)::INT) AS standalone_share,
            avg((cumprido_em >= '1900-01-01' IS NOT TRUE)::INT) AS open_share
        FROM tramitacao JOIN cad_processo ON pj = id_processo GROUP BY pj"""
    segmented = case_segments(spark, data_dir).toArrow()
    assert_tables_equal(
        segmented.drop_columns("segment"), run_sql(expected_sql, data_dir)
    )
    assert segmented.to_pandas().segment.between(0, 4).all()


def test_clustering_converges_to_compact_segments(spark, sample_dir):
    cases = case_segments(spark, sample_dir).toPandas()
    features = cases[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(cases.segment).mean()
    distances = pd.DataFrame(
        {n: ((scaled - c) ** 2).sum(axis=1) for n, c in centroids.iterrows()}
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.idxmin(axis=1) == cases.segment).mean() >= 0.95
    assert (
        distances.to_numpy()[cases.index, cases.segment].sum()
        <= 0.55 * (scaled**2).sum().sum()
    )
    assert cases.groupby(list(FEATURES)).segment.nunique().max() == 1


def test_every_late_note_is_assigned_one_topic(spark, data_dir):
    late_count_sql = f"""SELECT count(*) FROM {EVENT_LOG_SQL}
        WHERE id_tramitacao_motivo IS NULL AND ag_data_hora < '2026-01-15' AND {MISSED_DEADLINE_SQL}"""
    assert late_note_topics(spark, data_dir).toPandas().n_notes.sum() == query_scalar(
        late_count_sql, data_dir
    )


def test_injected_delay_cause_is_the_top_topic(spark, tmp_path):
    deadline = at("2025-02-01")
    notes = [
        *((f"Ver andamento, perito ausente {n}", 9) for n in range(10)),
        *((f"PERITO ausente; juntar guia {n}", 11) for n in range(10)),
        *[("Ver andamento", 1)] * 5,
        *[("Ver andamento", 0), ("Juntar guia", 0)] * 40,
        (None, 2),
    ]
    activities = [
        make_activity(
            n,
            texto=note,
            ag_data_hora=deadline,
            cumprido_em=deadline + timedelta(days=days_late),
        )
        for n, (note, days_late) in enumerate(notes)
    ]
    topics = late_note_topics(spark, write_test_tables(tmp_path, tramitacao=activities))
    assert to_sorted_rows(
        topics.select("theme", "n_notes", "median_days_late", "goes_with_delay")
    ) == [
        (None, 1, 2.0, False),
        ("perito ausente", 20, 9.0, True),
        ("ver andamento", 5, 1.0, False),
    ]

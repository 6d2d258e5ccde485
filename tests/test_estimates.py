"""Tests that sketch-based reports match exact results within their documented error bounds."""

from datetime import date

import numpy as np

from caseledger.definitions import expand_references
from caseledger.reports.cases import approx_heavy_cases, heavy_cases_by_month
from caseledger.reports.distinct_counts import (
    approx_distinct_counts,
    estimate_counts_for_range,
    build_monthly_sketches,
)
from caseledger.reports.turnaround import (
    PERCENTILES,
    approx_turnaround_quantiles,
    quantiles_by_month,
)
from tests.comparison import to_sorted_rows, run_sql

EXACT_DISTINCT_COUNTS_SQL = """
SELECT grupo_trabalho, kind, date_trunc(kind, data_hora_lan)::DATE, count(*),
       count(DISTINCT id_processo), count(DISTINCT id_workflow_instancia),
       count(DISTINCT id_pessoa_atribuida)
FROM (SELECT *, unnest(['month', 'year']) AS kind FROM ({{plausible_activities}}))
WHERE data_hora_lan IS NOT NULL GROUP BY ALL
"""
ALL_TURNAROUNDS_SQL = """
SELECT grupo_trabalho, date_trunc('month', data_hora_lan)::DATE, list(hours)
FROM ({{turnarounds}}) GROUP BY ALL
"""
EXACT_CASE_COUNTS_SQL = """
SELECT date_trunc('month', data_hora_lan)::DATE AS posting_month, id_processo, count(*),
       (sum(count(*)) OVER (PARTITION BY posting_month))::BIGINT
FROM ({{plausible_activities}}) WHERE data_hora_lan IS NOT NULL AND id_processo IS NOT NULL
GROUP BY 1, 2
"""


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimated = to_sorted_rows(approx_distinct_counts(spark, data_dir))
    exact = to_sorted_rows(
        run_sql(expand_references(EXACT_DISTINCT_COUNTS_SQL), data_dir)
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[4:], exact_row[4:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_range_estimate_deduplicates_values_across_months(spark):
    activities_df = spark.range(600_000).selectExpr(
        "id AS id_tramitacao",
        "id DIV 6 AS id_processo",
        "id AS id_workflow_instancia",
        "BIGINT(NULL) AS id_pessoa_atribuida",
        "make_timestamp_ntz(2025, 1 + id % 6, 1, 0, 0, 0) AS data_hora_lan",
    )
    sketches_df = build_monthly_sketches(
        activities_df, spark.sql("SELECT -1L AS pj, 10 AS grupo_trabalho")
    )
    [row] = estimate_counts_for_range(
        sketches_df, date(2025, 2, 15), date(2025, 4, 1)
    ).collect()
    assert (row.n_activities, row.n_assignees) == (300_000, 0)
    assert abs(row.n_cases - 100_000) < 5_000
    assert abs(row.n_workflows - 300_000) < 15_000


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimated = to_sorted_rows(approx_turnaround_quantiles(spark, data_dir))
    exact = to_sorted_rows(run_sql(expand_references(ALL_TURNAROUNDS_SQL), data_dir))
    assert [row[:3] for row in estimated] == [
        (*key, len(hours)) for *key, hours in exact
    ]
    for row, (*_, hours) in zip(estimated, exact):
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip(PERCENTILES.values(), row[3:]):
            assert np.isclose(hours, estimate, rtol=1e-12).any()
            assert (
                np.less(hours, estimate * (1 - 1e-12)).sum()
                <= (quantile + 0.005) * len(hours) + 1
            )
            max_rank = np.less_equal(hours, estimate * (1 + 1e-12)).sum()
            assert max_rank >= (quantile - 0.005) * len(hours) - 1


def test_quantiles_stay_accurate_when_group_exceeds_sketch_capacity(spark):
    turnarounds_df = spark.range(1_000_000, numPartitions=16).selectExpr(
        "10 AS grupo_trabalho",
        "TIMESTAMP_NTZ '2025-01-10' AS data_hora_lan",
        "id * 7919 % 1000000 / 1e6 AS hours",
    )
    [row] = quantiles_by_month(turnarounds_df).collect()
    assert all(
        abs(row[name] - quantile) <= 0.005 for name, quantile in PERCENTILES.items()
    )


def test_reports_all_heavy_hitters_and_excludes_infrequent_cases(spark, data_dir):
    estimated = {
        row[:2]: row[2:] for row in to_sorted_rows(approx_heavy_cases(spark, data_dir))
    }
    exact = {
        row[:2]: row[2:]
        for row in to_sorted_rows(
            run_sql(expand_references(EXACT_CASE_COUNTS_SQL), data_dir)
        )
    }
    assert {
        key for key, (n, total) in exact.items() if n >= 0.01 * total
    } <= estimated.keys()
    for key, (month_row_count, n_estimated) in estimated.items():
        n, total = exact[key]
        assert month_row_count == total
        assert n >= 0.005 * total >= abs(n_estimated - n)


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    activities_df = spark.range(400_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS id_processo",
        "TIMESTAMP_NTZ '2025-01-10' AS data_hora_lan",
    )
    [row] = heavy_cases_by_month(activities_df).collect()
    assert row.id_processo == -1
    assert 4000 <= row.n_estimated <= 4400

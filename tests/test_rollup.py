"""The monthly history rollup, tested on an event log small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from caseledger import defaults
from caseledger.operators.frames import union_by_name
from caseledger.operators.rollup import extract_history
from caseledger.plans.refresh import extract_clean_history
from caseledger.schemas import HISTORY
from caseledger.scope import ExtractScope
from caseledger.sources.tables import read_source
from tests.builders import make_activity, at, write_test_tables
from tests.comparison import assert_tables_equal

SCOPE = ExtractScope((10, 20), today=date(2025, 4, 9), start_date=date(2025, 1, 15))

# id, case, workflow, code, posted, status, reason, assignee, deadline
EVENT_LOG_ROWS = [
    (1, 1, 100, "MAIN", "2025-01-10", 1, 8, 501, None),
    (2, 1, 100, "MAIN", "2025-01-05", 2, None, 502, None),
    (3, 1, 100, "$CT", "2025-01-20", 1, 7, 503, "1899-12-30"),
    (4, 1, 100, "$EP", "2025-01-12", 2, None, None, "2025-01-20"),
    (5, 1, 100, "AEDP", "2025-02-01", 2, 7, 505, None),
    (6, 1, 100, "MAIN", "2025-03-09", 1, None, 506, None),
    (7, 1, 100, "$CT", "2025-03-10", 2, 7, 507, None),
    (8, 2, None, "MAIN", "2025-02-03", 2, 7, 508, None),
    (9, 2, None, "$CT", "2025-02-04", 1, None, 509, None),
    (10, 2, 8, None, "2025-02-05", 2, 7, 510, None),
    (11, 2, 8, "MAIN", "2025-02-06", 1, None, 511, None),
    (12, 2, 8, "$CT", "2025-02-07", 9, 9, 512, None),
    (13, 3, 300, "MAIN", "2025-01-07", 1, None, 513, None),
    (14, 4, None, "MAIN", "2025-01-07", 1, None, 514, None),
    (15, 1, None, "MAIN", "2024-12-31 23:59:59", 1, None, 515, None),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    activities = [
        make_activity(
            *base_fields,
            id_tramitacao_situacao=status,
            id_tramitacao_motivo=reason,
            id_pessoa_atribuida=assignee,
            ag_data_hora=deadline and at(deadline),
        )
        for *base_fields, status, reason, assignee, deadline in EVENT_LOG_ROWS
    ]
    data_dir = write_test_tables(
        tmp_path_factory.mktemp("log"),
        tramitacao=activities,
        cad_processo=[(1, 10), (2, 20), (3, 99)],
        tramitacao_situacao=[(1, "open"), (2, "done")],
        tramitacao_motivo=[(7, "late"), (8, "moved")],
    )
    return read_source(spark, data_dir)


@pytest.fixture(scope="module")
def history(source):
    return {row.id_tramitacao: row for row in extract_history(source, SCOPE).collect()}


def test_output_matches_declared_schema(source):
    assert (
        extract_history(source, SCOPE).schema.simpleString() == HISTORY.simpleString()
    )


def test_only_months_with_in_scope_principal_event_produce_rows(history):
    assert sorted(history) == [1, 6, 8, 11]
    assert [history[n].QtdAgendas for n in (1, 6, 8, 11)] == [2, 0, 0, 1]
    assert [history[n].GrupoTrabalho for n in (1, 6, 8, 11)] == [10, 10, 20, 20]


def test_first_and_last_are_ordered_by_id_and_date_bounds_by_timestamp(history):
    assert history[1].MenorLancamentoPrincipal == at("2025-01-10")
    assert history[1].situacao == "done"
    assert history[1].MenorDataLancamentoSUB == at("2025-01-12")
    assert history[1].MaiorDataLancamentoSUB == at("2025-01-20")


def test_nulls_fall_back_to_principal_event_not_earlier_subevent(history):
    assert history[1].IdPessoaAtribuida == 501
    assert (history[11].IdPessoaAtribuida, history[11].situacao) == (512, "open")


def test_reason_label_comes_from_last_subevent_with_non_null_reason(history):
    assert (history[1].id_tramitacao_motivo, history[1].justificativa) == (8, "late")
    assert history[8].justificativa is None
    assert history[11].justificativa is None


def test_standalone_activity_is_not_grouped_with_workflow_of_same_id(history):
    assert (history[8].ID, history[8].id_workflow_instancia) == (8, None)
    assert (history[11].ID, history[11].id_workflow_instancia) == (8, 8)


def test_min_date_is_computed_before_placeholder_dates_are_nulled(source):
    row = extract_clean_history(source, SCOPE).filter("id_tramitacao = 1").first()
    assert (row.MenorFatalSUB, row.MaiorFatalSUB) == (None, at("2025-01-20"))


def test_date_range_extract_equals_union_of_monthly_extracts(source):
    monthly_scopes = [
        ExtractScope((10, 20), end, start, 0) for start, end in SCOPE.month_windows()
    ]
    assert_tables_equal(
        union_by_name(extract_history(source, scope) for scope in monthly_scopes),
        extract_history(source, SCOPE),
    )


def test_result_does_not_depend_on_partitioning(spark, awkward_dir):
    original = read_source(spark, awkward_dir)
    repartitioned = replace(original, activities=original.activities.repartition(13))
    assert_tables_equal(
        extract_history(repartitioned, defaults.SCOPE),
        extract_history(original, defaults.SCOPE),
    )

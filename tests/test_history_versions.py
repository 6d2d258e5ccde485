"""Versioning keys across runs shuffles full rows once and deduplicates hot keys beforehand."""

import re

import pytest

from caseledger.plans.consolidate import history_versions
from caseledger.schemas import HISTORY_KEY
from tests.builders import make_history_line, write_test_tables
from tests.comparison import sort_rows

BASE_HISTORY_LINES = [
    make_history_line(n, 1000 + n // 3, run_id=n % 3) for n in range(600)
]


def test_full_rows_are_shuffled_once(spark, tmp_path, capsys):
    history_versions(
        spark, write_test_tables(tmp_path, extract_rows=BASE_HISTORY_LINES)
    ).explain()
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["Exchange"]


@pytest.mark.parametrize("key", [(7, 100), (None, None)])
def test_hot_key_is_deduplicated_per_run_before_repartition(
    spark, result_of, monkeypatch, key
):
    df_class = type(spark.range(0))
    shuffled_row_counts = []

    def repartition_spy(df, *columns, repartition=df_class.repartition):
        shuffled_row_counts.append(df.count())
        return repartition(df, *columns)

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    duplicates = [
        make_history_line(n, *key, run_id=n % 2, texto=str(n)) for n in range(600, 750)
    ]
    versions = result_of(
        history_versions,
        "texto",
        "to_run",
        extract_rows=BASE_HISTORY_LINES + duplicates,
    )
    assert versions == [(None, None)] * 200 + [("600", 1), ("601", None)]
    assert shuffled_row_counts == [len(BASE_HISTORY_LINES) + 2]


@pytest.mark.parametrize("n_copies", [1, 2, 20])
def test_nulls_and_duplicates_yield_same_versions_with_or_without_skew(
    result_of, n_copies
):
    lines = [
        make_history_line(1, None, None, run_id=1, texto=None),
        make_history_line(2, None, None, run_id=2, texto=None),
        make_history_line(3, None, None, run_id=3, texto=""),
        make_history_line(4, 1, None, run_id=None, texto="no run"),
        make_history_line(5, 1, None, run_id=1, texto="tie b"),
        make_history_line(5, 1, None, run_id=1, texto="tie a"),
        make_history_line(6, None, 1, run_id=1, texto="numbered"),
        make_history_line(None, None, 1, run_id=1, texto="no line"),
    ]
    columns = (*HISTORY_KEY, "version_no", "texto", "from_run", "to_run")
    assert result_of(
        history_versions, *columns, extract_rows=lines * n_copies
    ) == sort_rows(
        [
            (None, None, 1, None, 1, 3),
            (None, None, 2, "", 3, None),
            (1, None, 1, "no run", None, 1),
            (1, None, 2, "tie a", 1, None),
            (None, 1, 1, "no line", 1, None),
        ]
    )

"""Upserts and their row counts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.operators.merge import MergeCounts, upsert
from caseledger.sources.history_store import HistoryStore
from tests.builders import table
from tests.comparison import sort_rows, to_sorted_rows

SCHEMA = "id_tramitacao BIGINT, id_workflow_instancia BIGINT, situacao STRING"
EXISTING_ROWS = [
    (1, 100, "open"),
    (8, None, "open"),
    (6, 100, "open"),
    (20, 400, "open"),
    (20, 400, "open"),
]
INCOMING_ROWS = [(1, 100, "done"), (8, None, "done"), (6, 100, None), (11, 200, "open")]
EXPECTED_MERGED_ROWS = sort_rows([*INCOMING_ROWS, (20, 400, "open")])


def test_upsert_replaces_entire_rows_using_null_safe_keys(spark):
    assert (
        to_sorted_rows(
            upsert(
                table(spark, SCHEMA, INCOMING_ROWS), table(spark, SCHEMA, EXISTING_ROWS)
            )
        )
        == EXPECTED_MERGED_ROWS
    )


def test_upsert_is_idempotent(spark):
    assert (
        to_sorted_rows(
            upsert(
                table(spark, SCHEMA, INCOMING_ROWS),
                table(spark, SCHEMA, EXPECTED_MERGED_ROWS),
            )
        )
        == EXPECTED_MERGED_ROWS
    )


def test_upsert_prefers_incoming_rows_then_lowest_line_number(spark):
    schema = f"{SCHEMA}, line_no BIGINT"
    incoming_df = table(spark, schema, [(1, 1, "a retry", 9), (1, 1, "first try", 8)])
    existing_df = table(
        spark, schema, [(1, 1, "stored", 1), (None, None, "b", 3), (None, None, "c", 2)]
    )
    assert to_sorted_rows(upsert(incoming_df, existing_df)) == [
        (None, None, "c"),
        (1, 1, "first try"),
    ]


def test_upsert_does_not_fill_missing_columns_from_replaced_rows(spark):
    drifted_schema = "note STRING, id_workflow_instancia BIGINT, id_tramitacao BIGINT"
    incoming_df = table(spark, drifted_schema, [("n", 100, 1)])
    merged_df = upsert(incoming_df, table(spark, SCHEMA, EXISTING_ROWS[:2]))
    assert merged_df.columns == [
        "id_tramitacao",
        "id_workflow_instancia",
        "situacao",
        "note",
    ]
    assert to_sorted_rows(merged_df) == [(1, 100, None, "n"), (8, None, "open", None)]


@pytest.mark.parametrize(
    ("fresh", "old", "counts"),
    [
        (INCOMING_ROWS, EXISTING_ROWS, MergeCounts(4, 9, 5, 4)),
        (INCOMING_ROWS, None, MergeCounts(4, 4, 4, 0)),
        ([], EXISTING_ROWS, MergeCounts(0, 5, 4, 1)),
        ([], None, MergeCounts(0, 0, 0, 0)),
    ],
    ids=["both sides", "no history", "empty extract", "nothing at all"],
)
def test_merge_returns_and_persists_row_counts(spark, tmp_path, fresh, old, counts):
    store = HistoryStore(
        spark, str(tmp_path), inherited=old and table(spark, SCHEMA, old)
    )
    assert store.merge(table(spark, SCHEMA, fresh)) == counts
    assert store.snapshots.current().facts == vars(counts)
    assert store.read().count() == counts.rows_kept


ROWS = st.lists(
    st.tuples(*[st.sampled_from([None, 1, 2])] * 2, st.sampled_from([None, "", "a"]))
)


@settings(max_examples=15, deadline=None, database=None)
@given(fresh=ROWS, old=ROWS)
def test_upsert_always_keeps_first_row_per_key_preferring_incoming(spark, fresh, old):
    input_dfs = (
        table(
            spark,
            f"{SCHEMA}, line_no BIGINT",
            [(*row, n) for n, row in enumerate(rows)],
        )
        for rows in (fresh, old)
    )
    expected_by_key = {row[:2]: row for row in reversed(fresh + old)}
    assert to_sorted_rows(upsert(*input_dfs)) == sort_rows(expected_by_key.values())

"""Tests for filtering rows by key with each join strategy, which depends on the key count."""

import pytest

from caseledger.llm.corpus import filter_by_keys
from caseledger.llm.key_bitmap import KeyBitmap
from tests.llm.samples import to_sorted_tuples, table, with_conflicting_columns


def test_bitmap_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spark, as_if_large
):
    df = spark.range(100_000)
    bitmap = KeyBitmap(spark.range(0, 100_000, 10), n_keys=10_000)
    candidates_df = bitmap.possible(df)
    excluded_df = bitmap.impossible(df)
    n_keys, n_candidates = candidates_df.selectExpr(
        "count_if(id % 10 = 0)", "count(*)"
    ).first()
    assert n_keys == 10_000 and n_candidates - n_keys < 0.04 * 90_000
    assert n_candidates + excluded_df.count() == 100_000
    for filtered_df in (candidates_df, excluded_df):
        assert (
            "hashpartitioning"
            not in filtered_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"corpus.MAX_BROADCAST_KEYS": -1},
        {"corpus.MAX_BROADCAST_KEYS": -1, "key_bitmap.MAX_PAGES": 1},
        {"corpus.MAX_BROADCAST_KEYS": -1, "corpus.MAX_BITS": -1},
    ],
    ids=["broadcast", "bitmap", "crowded bitmap", "shuffle"],
)
def test_all_join_strategies_return_same_rows(spark, as_if_large, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"caseledger.llm.{name}", value)
    input_rows = [
        (n, "p", "b", "k", "m") for n in [*range(-3_000, 3_000), 0, 1, None, None]
    ]
    keys = [*range(-9_000, 9_000, 3), 0, 1 << 40, None]
    schema = "doc_id int, page string, bits string, keyed string, bitmap string"
    input_df = with_conflicting_columns(table(spark, input_rows, schema))
    keys_df = table(spark, zip(keys), "doc_id bigint")
    for how, keep_matches in (("semi", True), ("anti", False)):
        result_df = filter_by_keys(input_df, keys_df, how)
        assert result_df.columns == input_df.columns
        expected = [
            row
            for row in input_rows
            if (row[0] is not None and row[0] % 3 == 0) == keep_matches
        ]
        assert to_sorted_tuples(
            result_df.select(input_df.columns[:5]).collect()
        ) == to_sorted_tuples(expected)

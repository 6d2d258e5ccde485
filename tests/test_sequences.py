"""Tests for scans and exact percentiles on skewed data."""

import random
from collections import Counter

import numpy as np
import pytest

from caseledger.operators import sequences
from caseledger.operators.percentiles import compute_exact_percentiles
from caseledger.operators.sequences import (
    following,
    overall,
    preceding,
    scan,
    sum_before,
)
from caseledger.session import setting
from tests.builders import table
from tests.comparison import sort_rows, to_sorted_rows

SCHEMA = "key STRING, place BIGINT, value BIGINT"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + list("abc")
    return [
        (rng.choice(keys), position, rng.choice([None] * 20 + [-3, 1, 2, 7]))
        for position in rng.sample(range(-(10**15), 10**15), 600)
    ] + [("alone", 0, 5), ("blank", 0, None)]


@pytest.fixture(params=[2, 60, 10_000], ids=["many cuts", "few cuts", "no cuts"])
def any_piece_size(spark, request):
    with setting(spark, sequences.MIN_CHUNK_ROWS_SETTING, str(request.param)):
        yield


def test_scan_matches_python_reference(spark, rows, any_piece_size):
    result_df = scan(
        table(spark, SCHEMA, rows),
        ["key"],
        ["place"],
        {
            "last": preceding("value"),
            "so_far": sum_before("value"),
            "top": overall("max", "value"),
        },
        {"sum_at_next": following("IF(value IS NULL, NULL, so_far)")},
    )
    expected = []
    for key, position, value in rows:
        non_null = sorted((p, v) for k, p, v in rows if k == key and v is not None)
        prior = [v for p, v in non_null if p < position]
        sum_at_next = (
            sum(prior) + (value or 0)
            if any(p > position for p, _ in non_null)
            else None
        )
        max_value = max((v for _, v in non_null), default=None)
        expected.append(
            (
                key,
                position,
                value,
                (prior or [None])[-1],
                sum(prior),
                max_value,
                sum_at_next,
            )
        )
    assert to_sorted_rows(result_df) == sort_rows(expected)


def test_scan_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(400_000).selectExpr(
        "IF(id < 200000, -1, id) AS key", "id AS place"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = scan(skewed_df, ["key"], ["place"], {"n_before": sum_before("1")})
        by_partition = result_df.selectExpr(
            "spark_partition_id() AS task", "n_before"
        ).groupBy("task")
        partition_stats = by_partition.agg({"*": "count", "n_before": "max"}).collect()
    assert max(row["max(n_before)"] for row in partition_stats) == 199_999
    assert max(row["count(1)"] for row in partition_stats) < 100_000


@pytest.mark.parametrize("n_rows", [500, 4000])
def test_partition_size_stays_bounded_as_sequence_grows(
    spark, as_if_repetitive, n_rows
):
    wide_df = spark.range(n_rows).selectExpr(
        "id DIV 9999 AS key", "id", "lpad(id, 1000) AS text"
    )
    result_df = scan(
        wide_df, ["key"], ["id"], {"rank": sum_before("1")}, {"last": preceding("rank")}
    )
    actual = to_sorted_rows(
        result_df.selectExpr("id", "rank", "last", "spark_partition_id()")
    )
    assert [row[:3] for row in actual] == [
        (n, n, n - 1 if n else None) for n in range(n_rows)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 200


def test_scan_handles_thousands_of_chunks(spark):
    skewed_df = spark.range(300_000).selectExpr("0 AS key", "id AS place")
    with (
        setting(spark, "spark.sql.shuffle.partitions", "20000"),
        setting(spark, sequences.MIN_CHUNK_ROWS_SETTING, "20"),
    ):
        result_df = scan(
            skewed_df,
            ["key"],
            ["place"],
            {"rank": sum_before("1")},
            {"next": following("rank")},
        )
    no_successor_df = result_df.filter("next IS DISTINCT FROM place + 1")
    assert to_sorted_rows(no_successor_df) == [(0, 299_999, 299_999, None)]


@pytest.mark.parametrize(
    "value",
    ["coalesce(value, place) / 2", "DOUBLE(value)", "1 + place / 1e18"],
    ids=["spread wide", "ties and nulls", "all in one band"],
)
def test_percentiles_match_numpy(spark, rows, any_piece_size, value):
    df = table(spark, SCHEMA, rows)
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "top": 1.0}
    result = compute_exact_percentiles(
        df, ["key"], value, spread_by="place", **quantiles
    ).collect()
    pairs = to_sorted_rows(df.selectExpr("key", value))
    assert {row.key: row.n_rows for row in result} == Counter(key for key, _ in pairs)
    for key, _, *stats in result:
        values = [v for k, v in pairs if k == key and v is not None]
        if values:
            expected = [np.mean(values), *np.quantile(values, [*quantiles.values()])]
            assert stats == pytest.approx(expected, rel=1e-12)
        else:
            assert stats == [None] * 5

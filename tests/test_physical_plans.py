"""Physical plan properties that determine whether the jobs scale."""

import re
from dataclasses import replace

import pytest
from caseledger.operators.frames import estimate_size_bytes
from caseledger.operators.lookups import can_broadcast, lookup
from caseledger.operators.merge import upsert
from caseledger.plans.csv_import import csv_file_check
from caseledger.plans.export import sanitize_table
from caseledger.reports.deadlines import deadline_compliance, top_reasons
from caseledger.session import setting
from caseledger.sources.tables import read_table
from caseledger.steps.summaries import project_standalone_rows, subevent_count
from caseledger.workspace import materialize


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
            df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}." in line
    ]


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange .*", plan)


def test_standalone_rows_need_no_aggregate_or_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(project_standalone_rows(spark, sample_dir))
    assert not re.search(r"Aggregate|Sort|\bExchange", plan)
    assert plan.count("BroadcastHashJoin") == 2


def test_summary_prunes_unused_columns_and_aggregates(spark, sample_dir, plan_of):
    plan = plan_of(subevent_count(spark, sample_dir))
    assert "texto" not in plan
    assert "SortAggregate" not in plan


def test_initial_merge_shuffles_once_after_map_side_deduplication(
    spark, sample_dir, plan_of
):
    input_dfs = (
        read_table(spark, sample_dir, name)
        for name in ("extract_rows", "stored_history")
    )
    plan = plan_of(upsert(*input_dfs))
    assert len(find_shuffles(plan)) == 1
    assert "partial_min" in plan


def test_history_reports_prune_note_column(spark, sample_dir, plan_of):
    assert "texto" not in plan_of(deadline_compliance(spark, sample_dir))


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(top_reasons(spark, sample_dir))
    )


@pytest.mark.parametrize("query", [sanitize_table, csv_file_check])
def test_row_wise_transforms_need_no_shuffle_or_python_udf(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not find_shuffles(plan)
    assert "Python" not in plan


def test_broadcast_threshold_respects_size_units(spark):
    df = spark.range(1024)
    for threshold, expected in (
        ("8k", True),
        ("8191b", False),
        ("1MB", True),
        ("-1", False),
    ):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            assert can_broadcast(df) == expected


def test_salted_lookup_distributes_hot_key_and_preserves_rows(spark, as_if_large):
    df = spark.range(80_000).selectExpr("id", "IF(id < 40000, 0, id) AS key")
    lookup_df = spark.range(50_000).selectExpr("id AS key", "true AS is_known")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "64"),
    ):
        joined_df = lookup(df, lookup_df, ["key"], spread_by="id")
        result = joined_df.selectExpr(
            "spark_partition_id() AS task", "is_known"
        ).toPandas()
    assert (len(result), result.is_known.count()) == (80_000, 50_000)
    assert result.task.value_counts().max() < 12_000


def test_aqe_skew_join_applies_to_lookup_followed_by_group_by(
    spark, plan_of, as_if_large
):
    df = spark.range(400_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(1000).groupBy("id").count().withColumnRenamed("id", "key")
    with (
        setting(spark, "spark.sql.shuffle.partitions", "200"),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
        ),
    ):
        # Spark detects skew by compressed size, so the hot key's rows must differ in some column.
        totals_df = (
            lookup(df, lookup_df, ["key"], spread_by="id")
            .groupBy("key")
            .sum("count", "id")
        )
        assert min(totals_df.collect()) == (0, 200_000, sum(range(0, 400_000, 2)))
    assert "skew=true" in plan_of(totals_df)


def test_oversized_lookup_table_is_not_broadcast_after_salting(spark, plan_of):
    df = spark.range(40_000).selectExpr("id", "id % 10000 AS key")
    columns = ("id AS key", "-id AS value", "sha2(STRING(id), 256) AS unused")
    lookup_df = materialize(spark.range(5000).selectExpr(*columns))
    with setting(
        spark,
        "spark.sql.autoBroadcastJoinThreshold",
        str(estimate_size_bytes(lookup_df) - 1),
    ):
        joined_df = lookup(df, lookup_df, ["key"], spread_by="id").select("id", "value")
        actual = dict(joined_df.collect())
    assert actual == {
        n: -(n % 10_000) if n % 10_000 < 5000 else None for n in range(40_000)
    }
    assert "BroadcastHashJoin" not in plan_of(joined_df)


@pytest.mark.parametrize(("n_keys", "copies_fit"), [(100, True), (2000, False)])
def test_derived_table_is_broadcast_only_if_replicated_size_fits_threshold(
    spark, plan_of, n_keys, copies_fit
):
    df = spark.range(60_000, numPartitions=2).selectExpr("id", f"id % {n_keys} AS key")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "128k"):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"], spread_by="id")
        assert [row["count"] for row in joined_df.collect()] == [
            60_000 // n_keys
        ] * 60_000
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == copies_fit


def test_salted_lookup_uses_shuffled_hash_join_when_requested(
    spark, plan_of, as_if_large
):
    df = spark.range(10).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(3).toDF("key")
    plan = plan_of(lookup(df, lookup_df, ["key"], spread_by="id", hashed=True))
    assert re.search(r"ShuffledHashJoin .*BuildRight", plan)

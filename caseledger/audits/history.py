"""Source reconciliation, column profiling and audit sampling for the stored history."""

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal, literals, quoted
from caseledger.operators.frames import aggregate, union_by_name
from caseledger.operators.history import is_in_scope, deduplicate_history
from caseledger.operators.rollup import (
    build_group_summaries,
    get_history_expressions,
    filter_has_principal,
)
from caseledger.operators.sanitize import CLEANING_RULES
from caseledger.schemas import HISTORY_KEY, TEXT, SourceTables
from caseledger.scope import ExtractScope
from caseledger.sources.tables import read_source, read_table


def reconcile(
    history_df: DataFrame, source: SourceTables, scope: ExtractScope
) -> DataFrame:
    """Compare stored and source keys and sub-event counts per work group and month in scope."""
    extracted_df = filter_has_principal(
        build_group_summaries(source, scope)
    ).selectExpr(
        *get_history_expressions(["GrupoTrabalho", *HISTORY_KEY]),
        "posting_month",
        "QtdAgendas AS gap",
        "true AS in_source",
    )
    in_scope_df = deduplicate_history(
        history_df,
        "GrupoTrabalho",
        "-QtdAgendas AS gap",
        f"{is_in_scope(scope)} AS in_store",
    ).filter("in_store")
    per_key_df = aggregate(
        union_by_name([extracted_df, in_scope_df]),
        [*HISTORY_KEY, "GrupoTrabalho", "posting_month"],
        in_source="count(in_source) > 0",
        in_store="count(in_store) > 0",
        gap="sum(gap)",
    )
    return aggregate(
        per_key_df,
        ["GrupoTrabalho", "posting_month"],
        n_source="count_if(in_source)",
        n_stored="count_if(in_store)",
        n_both="count_if(in_source AND in_store)",
        n_missing="count_if(NOT in_store)",
        n_extra="count_if(NOT in_source)",
        subevent_gap="coalesce(sum(gap), 0)",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count nulls, distinct values, empty strings and values cleaning would change, per column.

    Values are unpivoted into one column per data type and pre-aggregated, so each distinct value
    is checked only once.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    value_columns = {
        f"slot_{index}": data_type for index, data_type in enumerate(data_types)
    }
    stack_args = (
        ", ".join(
            [
                str(index),
                *(quoted(c.name) if c.dataType == t else "NULL" for t in data_types),
            ]
        )
        for index, c in enumerate(df.schema)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (place, {', '.join(value_columns)})"
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    is_empty = [
        f"{column} = ''"
        for column, data_type in value_columns.items()
        if data_type == TEXT
    ]
    needs_cleaning = [
        f"{column} IS DISTINCT FROM {CLEANING_RULES[type(data_type)](column)}"
        for column, data_type in value_columns.items()
        if type(data_type) in CLEANING_RULES
    ]
    zero_counts_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "INT(id) AS place", "0L AS n"
    )
    return aggregate(
        union_by_name(
            [
                aggregate(unpivoted_df, ["place", *value_columns], n="count(*)"),
                zero_counts_df,
            ]
        ),
        [f"array({literals(df.columns)})[place] AS column_name"],
        n_null=f"sum(IF({is_null}, n, 0))",
        n_distinct=f"count_if(NOT ({is_null}))",
        n_empty=f"sum(IF({' OR '.join(['false', *is_empty])}, n, 0))",
        n_unclean=f"sum(IF({' OR '.join(['false', *needs_cleaning])}, n, 0))",
    )


def draw_stratified_sample(
    history_df: DataFrame, per_stratum: int = 10, seed: str = "audit:"
) -> DataFrame:
    """Sample the lowest-hash rows in each work group and month, with their sampling ``weight``.

    The hash is the SHA-256 of ``seed`` concatenated with the activity id, so an auditor can
    reproduce the sample.
    """
    population_df = (
        deduplicate_history(history_df, "GrupoTrabalho")
        .filter("id_tramitacao IS NOT NULL")
        .selectExpr("*", "struct(GrupoTrabalho, posting_month) AS stratum")
    )
    hash_expr = f"sha2({literal(seed)} || id_tramitacao, 256)"
    # Spark applies the rank limit before the shuffle, which avoids shuffling entire strata.
    sample_df = population_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY stratum ORDER BY {hash_expr}, line_no) AS draw_no",
    ).filter(f"draw_no <= {literal(per_stratum)}")
    return sample_df.join(
        aggregate(population_df, ["stratum"], n_rows="count(*)"), "stratum"
    ).selectExpr(
        "line_no",
        "GrupoTrabalho",
        "posting_month",
        *HISTORY_KEY,
        "draw_no",
        f"n_rows / least(n_rows, {literal(per_stratum)}) AS weight",
    )


def month_reconciliation(
    spark: SparkSession, data_dir: str, scope: ExtractScope = defaults.SCOPE
) -> DataFrame:
    """Reconcile the stored history with the source, per work group and month."""
    history_df = read_table(spark, data_dir, "stored_history")
    return reconcile(history_df, read_source(spark, data_dir), scope)


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored history, including values that still need cleaning."""
    return profile_columns(
        read_table(spark, data_dir, "stored_history").drop("line_no")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of history rows, stratified by work group and month."""
    return draw_stratified_sample(read_table(spark, data_dir, "stored_history"))

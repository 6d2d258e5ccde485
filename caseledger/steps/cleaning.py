"""Steps that preview individual data cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, TimestampNTZType

from caseledger.functions import text, times
from caseledger.operators.sanitize import (
    COMPLEX_TO_TEXT_RULES,
    TIME_TO_TEXT_RULES,
    TO_UTC_RULES,
    TypeRules,
    apply_by_type,
)
from caseledger.sources.tables import read_table


def _preview_rules(rules: TypeRules, df: DataFrame) -> DataFrame:
    """Apply the rules, returning only the first column (the id) and the affected columns."""
    affected_columns = [
        column.name for column in df.schema if type(column.dataType) in rules
    ]
    return apply_by_type(df.selectExpr(df.columns[0], *affected_columns), rules)


def strip_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip control characters that spreadsheets reject from activity string columns."""
    rules = {StringType: text.without_control_characters}
    return _preview_rules(rules, read_table(spark, data_dir, "tramitacao"))


def normalize_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize line endings in activity text to LF, after stripping control characters."""
    return _preview_rules(
        {StringType: text.with_lf_newlines}, strip_control_chars(spark, data_dir)
    )


def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timezone-aware attachment timestamps to naive UTC timestamps."""
    return _preview_rules(
        TO_UTC_RULES, read_table(spark, data_dir, "activity_attachments")
    )


def null_pre_1900(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace pre-1900 placeholder values in activity timestamps with null."""
    rules = {TimestampNTZType: times.plausible}
    return _preview_rules(rules, read_table(spark, data_dir, "tramitacao"))


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format activity timestamps as strings with second precision."""
    return _preview_rules(TIME_TO_TEXT_RULES, read_table(spark, data_dir, "tramitacao"))


def stringify_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize attachment arrays and structs as JSON, and binary columns as hexadecimal."""
    return _preview_rules(
        COMPLEX_TO_TEXT_RULES, read_table(spark, data_dir, "activity_attachments")
    )

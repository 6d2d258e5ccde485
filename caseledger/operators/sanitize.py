"""Clean DataFrame columns using rules based on their data types."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from caseledger.functions import times
from caseledger.functions.sql import quoted
from caseledger.functions.text import clean_text, is_null_token

TypeRules = Mapping[type[DataType], Callable[[str], str]]


def _clean_time(time: str) -> str:
    return f"IF({times.is_plausible(time)}, {times.whole_seconds(time)}, NULL)"


def _to_json(value: str) -> str:
    return f"to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"


CLEANING_RULES: TypeRules = {
    StringType: clean_text,
    DateType: times.plausible_date,
    TimestampNTZType: _clean_time,
    TimestampType: lambda column: _clean_time(times.utc_wall_clock(column)),
}
TIME_TO_TEXT_RULES: TypeRules = {
    DateType: lambda column: f"CAST({column} AS STRING)",
    TimestampNTZType: times.time_as_text,
    TimestampType: lambda column: times.time_as_text(times.utc_wall_clock(column)),
}
COMPLEX_TO_TEXT_RULES: TypeRules = {
    ArrayType: _to_json,
    MapType: _to_json,
    StructType: _to_json,
    BinaryType: lambda column: f"hex({column})",
}
TO_UTC_RULES: TypeRules = {TimestampType: times.utc_wall_clock}


def apply_by_type(df: DataFrame, rules: TypeRules) -> DataFrame:
    """Transform each column whose data type has a rule, leaving the others unchanged."""
    select_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        rule = rules.get(type(field.dataType))
        select_exprs.append(f"{rule(name)} AS {name}" if rule else name)
    return df.selectExpr(*select_exprs)


def clean(df: DataFrame) -> DataFrame:
    """Clean column values without converting them to strings.

    Strips control characters, normalizes line endings to LF and converts timezone-aware timestamps
    to UTC wall-clock time. Dates and timestamps before 1900 become null, and the remaining
    timestamps are truncated to whole seconds.
    """
    return apply_by_type(df, CLEANING_RULES)


def stringify_for_csv(df: DataFrame) -> DataFrame:
    """Serialize dates and timestamps (to the second) as text, complex types as JSON and binary as hex."""
    return apply_by_type(df, {**TIME_TO_TEXT_RULES, **COMPLEX_TO_TEXT_RULES})


def sanitize(df: DataFrame) -> DataFrame:
    """Clean and serialize any DataFrame for export to CSV and spreadsheets."""
    # Skip truncation here, since formatting a timestamp already drops fractional seconds.
    return stringify_for_csv(
        apply_by_type(df, {**CLEANING_RULES, TimestampNTZType: times.plausible})
    )


def replace_null_tokens(df: DataFrame) -> DataFrame:
    """Replace strings such as ``NA`` or ``null`` with null.

    This is opt-in because "NA" can be a legitimate value in a note.
    """
    return apply_by_type(
        df, {StringType: lambda column: f"IF({is_null_token(column)}, NULL, {column})"}
    )

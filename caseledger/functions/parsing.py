"""Strict parsing of integers and timestamps from CSV strings. Malformed values become null."""

from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

from caseledger.functions.sql import literal
from caseledger.functions.text import is_null_token

_INTEGER_PATTERN = literal(r"\A-?[0-9]+(?:\.0)?\z")
_TIMESTAMP_PATTERN = literal(
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_DAY_FIRST_PATTERN = literal(
    r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
)

# MySQL's placeholder for an unset timestamp.
ZERO_TIME = "0000-00-00 00:00:00"


def strip_float_suffix(expr: str) -> str:
    """Strip one trailing ``.0``, as added by tools that store integers as floats."""
    return f"IF(endswith({expr}, '.0'), left({expr}, length({expr}) - 2), {expr})"


def parse_strict(expr: str, data_type: DataType) -> str:
    """Parse a string expression as an integral, ``TIMESTAMP_NTZ`` or string type.

    A plain cast would also accept padding, time zones and partial dates, masking corrupt records.
    """
    if isinstance(data_type, IntegralType):
        cast_expr = (
            f"try_cast({strip_float_suffix(expr)} AS {data_type.simpleString()})"
        )
        return f"IF({expr} RLIKE {_INTEGER_PATTERN}, {cast_expr}, NULL)"
    if isinstance(data_type, TimestampNTZType):
        return f"IF({expr} RLIKE {_TIMESTAMP_PATTERN}, try_cast({expr} AS TIMESTAMP_NTZ), NULL)"
    if isinstance(data_type, StringType):
        return expr
    raise TypeError(f"cannot read {data_type.simpleString()} from CSV text")


def parse_lenient(expr: str, data_type: DataType) -> str:
    """Like ``parse_strict``, but trim spaces and accept timestamps such as ``31/12/2025 23:59``."""
    expr = f"trim({expr})"
    if isinstance(data_type, TimestampNTZType):
        expr = f"regexp_replace({expr}, {_DAY_FIRST_PATTERN}, '$3-$2-$1 $4:00')"
    return parse_strict(expr, data_type)


def is_null_placeholder(expr: str, data_type: DataType) -> str:
    """Build a predicate that matches the trimmed string against the type's null placeholders."""
    if isinstance(data_type, TimestampNTZType):
        return (
            f"({is_null_token(f'trim({expr})')} OR trim({expr}) = {literal(ZERO_TIME)})"
        )
    return is_null_token(f"trim({expr})")

"""Helpers for building SQL expressions with safely escaped identifiers and literals."""

from collections.abc import Iterable
from datetime import date


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def literals(values: Iterable[str | int | float | date]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def integer_array(values: Iterable[int]) -> str:
    """Build a constant ``ARRAY<BIGINT>`` expression.

    The values are encoded as one string, which parses quickly at any length and is split once.
    """
    values_csv = ",".join(map(str, values))
    array_expr = f"split('{values_csv}', ',')" if values_csv else "array()"
    return f"CAST({array_expr} AS ARRAY<BIGINT>)"


def count_at_most(sorted_array: str, value: str, max_length: int) -> str:
    """Count the elements of a sorted array that are at most ``value``, using binary search.

    ``max_length`` is an upper bound on the array's length.
    """
    strides = literals(
        1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))
    )
    step_expr = f"_n + IF(get({sorted_array}, _n + _stride - 1) <= {value}, _stride, 0)"
    return f"aggregate(array({strides}), 0, (_n, _stride) -> {step_expr})"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the named columns. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(map(quoted, columns))})"


def matching_condition_names(conditions: dict[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving input order."""
    name_exprs = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(name_exprs)}))"


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression so the optimizer does not inline it into downstream filters."""
    return f"explode(array({expr}))"


def let(body: str, /, **bindings: str) -> str:
    """Bind names for use in ``body``. Each binding is evaluated once and may use earlier ones.

    Otherwise, the optimizer may inline a column's expression into a lambda, where it is
    evaluated once per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body

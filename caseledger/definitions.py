"""Reference SQL definitions of the named queries.

``<query>.sql``, next to a query's code, defines its expected result in DuckDB SQL over the same
tables and is not written to scale. Tests compare the two. ``{{name}}`` expands to ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named result has an exact SQL definition."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named SQL definition with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its SQL definition."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_definition(match[1])}\n", sql
    )

"""Name resolution for CSV columns that are not in the history schema.

CSV headers are case-sensitive, while Spark column names are not, and the jobs reserve some names.
A header that cannot be used as a column name gets a suffix: ``<header>~1``, ``<header>~2`` and so
on. CSV exports restore the original header.
"""

import itertools
import re
from collections.abc import Sequence

from caseledger.schemas import HISTORY_COLUMNS

RESERVED_COLUMNS = (
    *HISTORY_COLUMNS,
    *("line_no", "n_copies", "n_fresh", "source_run", "written_by"),
    *("file_id", "file_name", "record_no", "bad_columns"),
    *("repaired_columns", "lost_columns", "usable"),
)

_SUFFIX_PATTERN = re.compile(r"~\d+\Z")


def resolve_column_names(
    headers: Sequence[str], existing: Sequence[str] = ()
) -> list[str]:
    """Map each extra header to a unique column name, reusing a matching ``existing`` column."""
    name_by_header = {
        header_of(name): name for name in existing if name not in RESERVED_COLUMNS
    }
    used_names = {name.upper().casefold() for name in (*RESERVED_COLUMNS, *existing)}
    for header in (header for header in headers if header not in name_by_header):
        is_valid_name = (
            header and not header.startswith("_") and not _SUFFIX_PATTERN.search(header)
        )
        candidates = (
            f"{header}~{n}" if n else header
            for n in itertools.count(0 if is_valid_name else 1)
        )
        name_by_header[header] = next(
            name for name in candidates if name.upper().casefold() not in used_names
        )
        used_names.add(name_by_header[header].upper().casefold())
    return [name_by_header[header] for header in headers]


def header_of(column: str) -> str:
    """Return a column's original CSV header by removing any ``~<n>`` suffix."""
    return _SUFFIX_PATTERN.sub("", column)

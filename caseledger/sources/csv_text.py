"""Strict CSV parsing of history downloads stored as text, one file per row.

Spark's CSV reader assumes one schema for all files and tolerates malformed quoting. This module
parses each file using its own header and rejects a malformed file entirely, recording the reason.
It uses only built-in expressions. The regexes use possessive quantifiers, so they run in linear
time and constant stack space regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseledger.functions.sql import evaluate_once, literal, literals
from caseledger.operators.frames import aggregate, with_columns, ensure_parallelism
from caseledger.schemas import HISTORY_COLUMNS, HISTORY_KEY

# Columns that identify a record's source file and position.
LINEAGE_COLUMNS = ("file_id", "file_name", "record_no")

IS_ACCEPTED = "(verdict = 'ok')"

# Maximum number of columns a spreadsheet can display.
MAX_COLUMNS = 16_384

_RECORD_PATTERN = literal(r'(?:[^"\r\n]++|"[^"]*+")++')


def is_well_formed(text: str, separator: str) -> str:
    """Build a SQL predicate that checks CSV syntax.

    CR may appear only before LF or inside quotes, and quotes must enclose whole fields.
    """
    escaped_sep = _escape_separator(separator)
    quoted_field = rf'(?<![^{escaped_sep}\n])(?:"[^"]*+")++(?![^{escaped_sep}\r\n])'
    pattern = rf'\A(?:[^"\r]++|\r\n|{quoted_field})*+\z'
    return f"({text} RLIKE {literal(pattern)})"


def split_fields(record: str, separator: str) -> str:
    """Build a SQL expression that splits a well-formed record into field values."""
    escaped_sep = _escape_separator(separator)
    field_pattern = literal(
        rf'"?+((?<=")(?:[^"]++|"")*+|[^{escaped_sep}]*+)"?{escaped_sep}'
    )
    raw_fields = (
        f"regexp_extract_all({record} || {literal(separator)}, {field_pattern}, 1)"
    )
    return f"""IF(contains({record}, '"'),
        transform({raw_fields}, field -> replace(field, '""', '"')),
        split({record}, {literal(escaped_sep)}))"""


def strip_bom(text: str) -> str:
    """Build a SQL expression that removes one leading byte order mark (U+FEFF)."""
    return rf"IF(startswith({text}, '\uFEFF'), substr({text}, 2), {text})"


def validate_files(files_df: DataFrame, separator: str = ",") -> DataFrame:
    """Return each file's ``verdict`` with ``header`` and ``records``, or ``content`` if rejected.

    The verdict is the first match among: an existing ``refusal``, ``empty``, ``bad_syntax``,
    ``missing_key`` (the header lacks a history key column) and ``long_record`` (a record has more
    fields than the header). Otherwise it is ``ok``.
    """
    text_expr = f"coalesce({strip_bom('content')}, '')"
    lines_expr = f"""IF({is_well_formed('text', separator)},
        transform(regexp_extract_all(text, {_RECORD_PATTERN}, 0), line -> {split_fields('line', separator)}),
        NULL)"""
    verdict_expr = f"""CASE
        {"WHEN refusal IS NOT NULL THEN refusal" if "refusal" in files_df.columns else ""}
        WHEN lines IS NULL THEN 'bad_syntax'
        WHEN size(lines) = 0 THEN 'empty'
        WHEN size(array_except(array({literals(HISTORY_KEY)}), lines[0])) > 0 THEN 'missing_key'
        WHEN exists(lines, line -> size(line) > size(lines[0])) THEN 'long_record'
        ELSE 'ok' END"""
    return (
        ensure_parallelism(files_df, "file_name")
        .selectExpr("*", f"{text_expr} AS text")
        .selectExpr("*", f"{evaluate_once(lines_expr)} AS lines")
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            "file_id",
            "file_name",
            "verdict",
            f"IF({IS_ACCEPTED}, lines[0], NULL) AS header",
            f"IF({IS_ACCEPTED}, slice(lines, 2, size(lines)), NULL) AS records",
            f"IF({IS_ACCEPTED}, NULL, content) AS content",
        )
    )


def resolve_extra_columns(validated_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the validated files and the sorted non-history column names of the accepted ones.

    If the merged schema would exceed ``MAX_COLUMNS``, the files with the most extra columns are
    rejected as ``too_many_columns`` until it fits, since they are unlikely to be history downloads.
    """
    extra_names = f"array_except(header, array({literals(HISTORY_COLUMNS)}))"
    priority = f"array(size({extra_names}), ~file_id, xxhash64(file_name))"
    accepted_df = validated_df.filter(IS_ACCEPTED).selectExpr(
        f"{priority} AS claim", f"{extra_names} AS names"
    )
    names_df = accepted_df.selectExpr("claim", "explode(names) AS name")
    priorities_df = aggregate(names_df, ["name"], claim="min(claim)")
    max_extra_columns = MAX_COLUMNS - len(HISTORY_COLUMNS)
    candidates = priorities_df.orderBy("claim").take(max_extra_columns + 1)
    if len(candidates) > max_extra_columns:
        exceeds_limit = (
            f"{IS_ACCEPTED} AND {priority} >= array({literals(candidates[-1].claim)})"
        )
        validated_df = with_columns(
            validated_df, verdict=f"IF({exceeds_limit}, 'too_many_columns', verdict)"
        )
        candidates = [row for row in candidates if row.claim < candidates[-1].claim]
    return validated_df, sorted(row.name for row in candidates)


def rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the rejected files with their full content and rejection reason."""
    return validated_df.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        "file_id", "file_name", "verdict AS reason", "content"
    )


def read_records(
    validated_df: DataFrame, extra_columns: Sequence[str] = (), null_text: str = ""
) -> DataFrame:
    """Return one row per data record in the accepted files (see ``map_fields_to_columns``)."""
    column_names = f"array({literals([*HISTORY_COLUMNS, *extra_columns])})"
    field_indices = (
        f"transform({column_names}, name -> INT(array_position(header, name)) - 1)"
    )
    records_df = validated_df.selectExpr("*", f"{field_indices} AS places").selectExpr(
        "file_id",
        "file_name",
        "places",
        f"posexplode(IF({IS_ACCEPTED}, records, NULL)) AS (position, fields)",
    )
    return map_fields_to_columns(
        records_df.selectExpr("*", "position + 1L AS record_no"), null_text
    )


def map_fields_to_columns(records_df: DataFrame, null_text: str = "") -> DataFrame:
    """Select ``LINEAGE_COLUMNS``, the history columns as untrimmed strings and an ``extras`` array.

    ``places`` holds each history or extra column's index in ``fields``, or -1 if absent. Empty
    fields, fields missing from a short record and columns missing from the header become null.
    """
    field_expr = "get(fields, place)"
    values_expr = f"transform(places, place -> IF({field_expr} IN ('', {literal(null_text)}), NULL, {field_expr}))"
    return records_df.selectExpr("*", f"{values_expr} AS values").selectExpr(
        *LINEAGE_COLUMNS,
        *(
            f"get(values, {index}) AS {column}"
            for index, column in enumerate(HISTORY_COLUMNS)
        ),
        f"slice(values, {len(HISTORY_COLUMNS) + 1}, size(values)) AS extras",
    )


def expand_extra_columns(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``extras`` array with trailing columns that have the given names."""
    extra_exprs = (f"get(extras, {index})" for index in range(len(names)))
    base_columns = [name for name in records_df.columns if name != "extras"]
    return records_df.selectExpr(*base_columns, *extra_exprs).toDF(
        *base_columns, *names
    )


def describe_files(validated_df: DataFrame) -> DataFrame:
    """Return each file's verdict and, if accepted, its record counts and schema differences."""
    expected_columns = f"array({literals(HISTORY_COLUMNS)})"
    return validated_df.selectExpr(
        "file_id",
        "verdict",
        "BIGINT(array_size(records)) AS n_records",
        "BIGINT(array_size(filter(records, fields -> size(fields) < size(header)))) AS n_short",
        f"array_except({expected_columns}, header) AS missing_columns",
        f"filter(header, name -> NOT array_contains({expected_columns}, name)) AS extra_columns",
    )


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields")
    return "\\" + separator

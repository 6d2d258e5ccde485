"""Strict, parallel parsing of a single CSV file of any size.

Quoted line breaks make a file unsplittable for Spark's CSV reader. It can still be split into
lines, and a line starts inside a quoted field if and only if an odd number of quotes precedes it.
Running sums therefore assign each line to its record. The parsing rules match ``csv_text``.

Sizes, parse errors and the header are collected as observed metrics while intermediate results are
materialized, so they need no extra pass.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from caseledger.operators.frames import (
    aggregate,
    get_row_and_task_counts,
    with_columns,
    to_aliased_columns,
    size_aggregates,
    union_by_name,
)
from caseledger.operators.sequences import overall, scan, sum_before
from caseledger.sources.csv_files import STANDARD_CSV, CsvFormat, decode_content
from caseledger.sources.csv_text import split_fields, is_well_formed, strip_bom
from caseledger.workspace import materialize, materialized

# True if a line is part of a multiline record.
_IS_PARTIAL_RECORD = "(starts_quoted OR ends_quoted)"

_LAYOUT_AGGREGATES = {
    "header": "max(IF(record_no = 0, fields, NULL))",
    "most_fields": "coalesce(max(array_size(fields)), 0)",
}


class RejectedFileError(ValueError):
    """Raised when a file fails strict parsing. ``reason`` is a ``csv_text`` verdict."""

    def __init__(self, path: str, reason: str, detail: str) -> None:
        super().__init__(f"{path} is refused as {reason}: {detail}")
        self.reason = reason


def split_records(
    spark: SparkSession, path: str, csv_format: CsvFormat = STANDARD_CSV
) -> tuple[list[str], DataFrame]:
    """Return the header and the records as ``record_no`` (1-based, in file order) and ``fields``."""
    file_metrics = Observation()
    line_metrics = Observation()
    multiline_metrics = Observation()
    raw_df = _read_lines(spark, path, csv_format.encoding)
    with materialized(
        raw_df.observe(file_metrics, *to_aliased_columns(size_aggregates(raw_df)))
    ) as unnumbered_df:
        numbered_df = _number_lines(unnumbered_df, file_metrics.get)
        lines_df = materialize(
            _parse_lines(numbered_df, csv_format.separator, line_metrics)
        )

    # Check for parse errors first: a stray quote could merge half the file into one record.
    _raise_if_malformed(line_metrics.get["first_fault"], path)
    assembled_df = _assemble_multiline_records(
        lines_df.filter("line IS NOT NULL"), line_metrics.get
    )
    multiline_df = _with_fields(assembled_df, "line", csv_format.separator).drop("line")
    multiline_df = materialize(
        multiline_df.observe(multiline_metrics, *to_aliased_columns(_LAYOUT_AGGREGATES))
    )
    records_df = union_by_name(
        [
            lines_df.filter("fields IS NOT NULL").select("record_no", "fields"),
            multiline_df,
        ]
    )

    header = line_metrics.get["header"] or multiline_metrics.get["header"]
    if header is None:
        raise RejectedFileError(path, "empty", "it has no header")
    if max(line_metrics.get["most_fields"], multiline_metrics.get["most_fields"]) > len(
        header
    ):
        long_records_df = records_df.filter(f"size(fields) > {len(header)}")
        first_record_no = long_records_df.selectExpr("min(record_no)").first()[0]
        raise RejectedFileError(
            path, "long_record", f"record {first_record_no} is longer than the header"
        )
    return header, records_df.filter("record_no > 0")


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each ``line`` with its sort keys: ``block`` (file split) and ``place`` (order within it).

    ``n_quotes`` and ``is_empty`` are precomputed so that sums over the materialized lines do not
    have to read the text column.
    """
    if encoding.upper() in ("UTF-16", "UTF-32"):
        raise ValueError(
            f"the lines of a file cannot be found without its byte order: {encoding}"
        )
    lines_df = spark.read.options(lineSep="\n", encoding=encoding).text(path)
    if len(lines_df.inputFiles()) > 1:
        raise ValueError(f"{path} is not one file")
    indexed_df = lines_df.selectExpr(
        "0 AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "CAST(value AS BINARY) AS content",
    )
    line = f"IF(block = 0 AND place % {1 << 33} = 0, {strip_bom('content')}, content)"
    decoded_df = with_columns(decode_content(indexed_df, encoding), line=line).drop(
        "content"
    )
    n_quotes = """octet_length(line) - octet_length(replace(line, '"'))"""
    return with_columns(decoded_df, n_quotes=n_quotes, is_empty=r"line IN ('', '\r')")


def _number_lines(lines_df: DataFrame, size_stats: Mapping[str, int]) -> DataFrame:
    """Add ``line_no``, ``record_no`` (0 for the header) and each line's quote state."""
    starts_quoted = "quotes_before % 2 = 1"
    ends_quoted = "(quotes_before + n_quotes) % 2 = 1"
    is_blank = f"is_empty AND NOT {starts_quoted}"
    running_counts_df = scan(
        lines_df,
        ["file"],
        ["block", "place"],
        # Spark computes a phase's aggregates just once, provided the next phase uses all its steps.
        {"quotes_before": sum_before("n_quotes")},
        {
            "record_no": sum_before(f"IF({ends_quoted} OR {is_blank}, 0L, 1L)"),
            "lines_before": sum_before("1L"),
            "n_lines": overall("sum", "1L"),
        },
        size=size_stats,
    )
    return running_counts_df.selectExpr(
        "line",
        "is_decoded",
        "lines_before + 1 AS line_no",
        "lines_before + 1 = n_lines AS is_last",
        "record_no",
        f"{starts_quoted} AS starts_quoted",
        f"{ends_quoted} AS ends_quoted",
        f"{is_blank} AS is_blank",
    )


def _parse_lines(
    lines_df: DataFrame, separator: str, observation: Observation
) -> DataFrame:
    """Parse single-line records into ``fields``, keeping the raw ``line`` for multiline records.

    The next write populates ``observation`` with ``first_fault``, ``_LAYOUT_AGGREGATES`` and the
    size of the multiline records.
    """
    validated_df = with_columns(lines_df, fault=_parse_error_expr(separator))
    record_expr = (
        f"IF(is_blank OR {_IS_PARTIAL_RECORD} OR fault IS NOT NULL, NULL, line)"
    )
    first_error = "min(IF(fault IS NULL, NULL, struct(line_no, record_no, fault)))"
    metrics = {
        "first_fault": first_error,
        **_LAYOUT_AGGREGATES,
        **size_aggregates(lines_df, _IS_PARTIAL_RECORD),
    }
    return (
        _with_fields(validated_df, record_expr, separator)
        .observe(observation, *to_aliased_columns(metrics))
        .selectExpr(
            "record_no",
            "fields",
            "line_no",
            f"IF({_IS_PARTIAL_RECORD}, line, NULL) AS line",
        )
    )


def _assemble_multiline_records(
    fragments_df: DataFrame, size_stats: Mapping[str, int]
) -> DataFrame:
    """Concatenate the lines of each ``record_no``, in order, into a single ``line`` value."""
    _, n_partitions = get_row_and_task_counts(fragments_df, size_stats)
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    return aggregate(
        fragments_df.repartition(n_partitions, "record_no"),
        ["record_no"],
        line=concat_expr,
    )


def _with_fields(df: DataFrame, record_expr: str, separator: str) -> DataFrame:
    """Add a ``fields`` array parsed from ``record_expr``, or null if the record is null."""
    trimmed_df = with_columns(df, record=rf"regexp_replace({record_expr}, '\r\\z', '')")
    return with_columns(trimmed_df, fields=split_fields("record", separator)).drop(
        "record"
    )


def _parse_error_expr(separator: str) -> str:
    """Build a SQL expression for a numbered line's error code and message, or null if valid."""
    balanced_line = (
        r"""concat(IF(starts_quoted, '"', ''), line, IF(ends_quoted, '"', ''), '\n')"""
    )
    return f"""CASE
        WHEN NOT is_decoded THEN array('bad_encoding', 'invalid bytes')
        WHEN NOT {is_well_formed(balanced_line, separator)}
            THEN array('bad_syntax', 'a stray quote or CR, or a quote left unclosed before,')
        WHEN is_last AND ends_quoted THEN array('bad_syntax', 'a quote is still unclosed') END"""


def _raise_if_malformed(first_error: Row | None, path: str) -> None:
    if first_error:
        reason, message = first_error.fault
        location = f"line {first_error.line_no}, record {first_error.record_no}"
        raise RejectedFileError(path, reason, f"{message} in {location}")

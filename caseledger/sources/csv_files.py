"""Read and write CSV files with lossless round trips."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import literal
from caseledger.operators.frames import with_columns, union_by_name
from caseledger.operators.sanitize import (
    COMPLEX_TO_TEXT_RULES,
    TO_UTC_RULES,
    apply_by_type,
)
from caseledger.schemas import TEXT, schema_of
from caseledger.session import setting


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect. Quotes are always escaped by doubling, lines end in LF and nothing is trimmed.

    Most readers cannot split a file with quoted line breaks, so ``records_per_file`` caps its size.
    """

    encoding: str = "UTF-8"
    separator: str = ","
    null_text: str = ""
    records_per_file: int = 1_000_000

    def options(self) -> dict[str, str | bool]:
        """Return the options shared by Spark's CSV reader and writer."""
        return {
            "header": True,
            "encoding": self.encoding,
            "sep": self.separator,
            "nullValue": self.null_text,
            "escape": '"',
        }


STANDARD_CSV = CsvFormat()

# Each download is loaded as a single value. Use ``large_csv`` to read larger files in splits.
MAX_DOWNLOAD_BYTES = 256 << 20

_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)


def write_csv(
    df: DataFrame,
    output_dir: str,
    csv_format: CsvFormat = STANDARD_CSV,
    partition_by: str | None = None,
    header: Sequence[str] | None = None,
) -> None:
    """Write CSV files to a new directory, each with ``header`` (default: the column names)."""
    serialized_df = apply_by_type(df, {**TO_UTC_RULES, **COMPLEX_TO_TEXT_RULES})
    # Spark otherwise rejects header names that differ only in case.
    with setting(df.sparkSession, "spark.sql.caseSensitive", "true"):
        writer = (
            serialized_df.toDF(*header) if header else serialized_df
        ).write.options(
            **csv_format.options(),
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
            emptyValue="",
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=csv_format.records_per_file,
        )
        writer.save(output_dir, format="csv", partitionBy=partition_by)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Read CSV files that share a schema, with all columns as strings and empty fields as null.

    Column names come from the header unless ``columns`` assigns them by position. Use
    ``read_csv_texts`` for files that have different schemas or may be malformed.
    """
    # By default the parser treats NUL as an escape character and drops it next to a quote.
    reader = spark.read.options(
        **csv_format.options(), multiLine=True, charToEscapeQuoteEscaping='"'
    )
    if columns is None:
        return reader.options(enforceSchema=False, mode="FAILFAST").csv(path)
    positional_schema = schema_of(
        **{f"_c{position}": TEXT for position in range(len(columns))}
    )
    df = reader.option("lineSep", "\n").schema(positional_schema).csv(path)
    return df.toDF(*columns, *df.columns[len(columns) :])


def read_csv_texts(
    spark: SparkSession,
    input_dir: str,
    encoding: str = "UTF-8",
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read each ``*.csv`` file as one row with ``file_id``, ``file_name`` and ``content``.

    The id is the modification time and the name is the full path, so only the pair is unique.
    Unreadable files have ``refusal`` set to ``bad_encoding`` or ``too_large``.
    """
    reader = spark.readStream.schema(_FILE_SCHEMA) if streaming else spark.read
    files_df = (
        reader.format("binaryFile").option("pathGlobFilter", "*.csv").load(input_dir)
    )
    lineage_exprs = ("unix_millis(modificationTime) AS file_id", "path AS file_name")
    decoded_df = decode_content(
        files_df.filter(f"length <= {MAX_DOWNLOAD_BYTES}"), encoding
    )
    oversized_df = files_df.filter(f"length > {MAX_DOWNLOAD_BYTES}")
    return union_by_name(
        [
            decoded_df.selectExpr(
                *lineage_exprs,
                "content",
                "IF(is_decoded, NULL, 'bad_encoding') AS refusal",
            ),
            oversized_df.selectExpr(*lineage_exprs, "'too_large' AS refusal"),
        ]
    )


def decode_content(df: DataFrame, encoding: str) -> DataFrame:
    """Decode the binary ``content`` column to a string and add an ``is_decoded`` success flag."""
    text = f"decode(content, {literal(encoding)})"
    is_utf8 = encoding.upper() == "UTF-8"
    is_valid = (
        "is_valid_utf8(STRING(content))"
        if is_utf8
        else rf"NOT contains({text}, '\uFFFD')"
    )
    # The expression captures this setting. Without it, one invalid byte would fail the whole job.
    with setting(df.sparkSession, "spark.sql.legacy.codingErrorAction", "true"):
        return with_columns(df, content=text, is_decoded=is_valid)

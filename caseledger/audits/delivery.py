"""Audits for valid history data that can still mislead consumers of the CSV export."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.parsing import strip_float_suffix
from caseledger.functions.sql import literal, matching_condition_names, struct_of
from caseledger.functions.text import clean_text, is_null_token
from caseledger.operators.frames import aggregate
from caseledger.operators.history import deduplicate_history
from caseledger.operators.lookups import lookup
from caseledger.schemas import HISTORY_KEY, HISTORY_TEXT_COLUMNS
from caseledger.sources import csv_text
from caseledger.sources.tables import read_table

# Maximum length of a spreadsheet cell, in UTF-16 code units.
MAX_CELL_LENGTH = 32_767

# Maps each hazard name to the SQL predicate that detects it in cleaned text.
EXPORT_HAZARD_RULES = {
    "runs_as_formula": "left(cell, 1) IN ('=', '+', '-', '@')",
    "overflows_cell": f"length(encode(cell, 'UTF-16BE')) > {2 * MAX_CELL_LENGTH}",
    "reads_as_missing": f"cell != '' AND {is_null_token('cell')}",
}


def find_export_hazards(history_df: DataFrame) -> DataFrame:
    """Return one row per cleaned history text cell and matching rule in ``EXPORT_HAZARD_RULES``.

    Exports preserve these values, because modifying them would alter the note's content.
    """
    stack_args = [
        f"{literal(name)}, {clean_text(name)}" for name in HISTORY_TEXT_COLUMNS
    ]
    return (
        deduplicate_history(history_df, *HISTORY_TEXT_COLUMNS)
        .selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, cell)",
        )
        .selectExpr(
            *HISTORY_KEY,
            "column_name",
            f"explode({matching_condition_names(EXPORT_HAZARD_RULES)}) AS hazard",
        )
    )


def find_inconsistent_key_formats(files_df: DataFrame) -> DataFrame:
    """Return keys that appear in the files in multiple formats, such as ``123`` and ``123.0``."""
    records_df = csv_text.read_records(csv_text.validate_files(files_df))
    return aggregate(
        records_df.selectExpr(
            *(f"{strip_float_suffix(key)} AS {key}" for key in HISTORY_KEY),
            f"{struct_of(HISTORY_KEY)} AS spelling",
            "file_id",
        ),
        HISTORY_KEY,
        n_spellings="count(DISTINCT spelling)",
        n_records="count(*)",
        newest_file_id="max(file_id)",
    ).filter("n_spellings > 1")


def find_work_group_mismatches(history_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Return history rows whose case now has a different work group, or none."""
    deduplicated_df = deduplicate_history(
        history_df, "id_processo", "GrupoTrabalho AS filed_under"
    )
    owners_df = cases_df.selectExpr("pj AS id_processo", "grupo_trabalho AS owned_by")
    return (
        lookup(
            deduplicated_df,
            owners_df,
            ["id_processo"],
            spread_by="line_no",
            how="inner",
        )
        .filter("filed_under IS DISTINCT FROM owned_by")
        .selectExpr(
            *HISTORY_KEY, "id_processo", "posting_month", "filed_under", "owned_by"
        )
    )


def spreadsheet_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history text that a spreadsheet would evaluate, truncate or treat as missing."""
    return find_export_hazards(read_table(spark, data_dir, "stored_history"))


def split_csv_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equivalent keys in CSV downloads that a string comparison would treat as distinct."""
    return find_inconsistent_key_formats(read_table(spark, data_dir, "csv_files"))


def misfiled_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that would be exported to a work group that no longer owns the case."""
    history_df = read_table(spark, data_dir, "stored_history")
    return find_work_group_mismatches(
        history_df, read_table(spark, data_dir, "cad_processo")
    )

"""Filters and comparisons for tables with the history schema."""

from pyspark.sql import DataFrame

from caseledger.functions.sql import literals, struct_of
from caseledger.functions.times import in_range, month_of
from caseledger.operators.merge import keep_first
from caseledger.schemas import HISTORY_COLUMNS, HISTORY_KEY
from caseledger.scope import ExtractScope

POSTING_MONTH = f"{month_of('MenorLancamentoPrincipal')} AS posting_month"

# All history columns in one struct, for full-row comparisons.
HISTORY_STRUCT = struct_of(HISTORY_COLUMNS)


def is_in_scope(scope: ExtractScope) -> str:
    """Build a predicate matching the scope's date range and work groups; false for nulls."""
    in_date_range = in_range(
        "MenorLancamentoPrincipal", scope.range_start, scope.cutoff
    )
    return f"coalesce({in_date_range} AND GrupoTrabalho IN ({literals(scope.work_groups)}), false)"


def deduplicate_history(history: DataFrame, *columns: str) -> DataFrame:
    """Keep the row with the lowest ``line_no`` for each history key.

    Selects only ``line_no``, the key, ``posting_month`` and ``columns``, so other columns are
    pruned from the scan and the shuffle.
    """
    return keep_first(
        history.selectExpr("line_no", *HISTORY_KEY, POSTING_MONTH, *columns)
    )


def filter_latest_run(extracts: DataFrame) -> DataFrame:
    """Return the rows with the highest ``run_id``."""
    return extracts.filter(
        extracts["run_id"] == extracts.selectExpr("max(run_id)").scalar()
    )


def filter_earliest_run(extracts: DataFrame) -> DataFrame:
    """Return the rows with the lowest ``run_id``."""
    return extracts.filter(
        extracts["run_id"] == extracts.selectExpr("min(run_id)").scalar()
    )

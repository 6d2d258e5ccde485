"""Recurring refresh job: extract the settled months, then clean, upsert and publish them."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal, struct_of
from caseledger.operators.changes import apply_changes
from caseledger.operators.frames import aggregate, with_columns
from caseledger.operators.history import POSTING_MONTH, is_in_scope
from caseledger.operators.merge import MergeCounts
from caseledger.operators.rollup import extract_history
from caseledger.operators.sanitize import clean
from caseledger.schemas import HISTORY_KEY, SourceTables
from caseledger.scope import ExtractScope
from caseledger.sources.csv_files import STANDARD_CSV
from caseledger.sources.history_store import HistoryStore
from caseledger.sources.tables import read_source, read_table
from caseledger.workspace import new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillCounts:
    """Row counts for a single backfill run."""

    rows_discarded: int
    rows_added: int


def extract_clean_history(source: SourceTables, scope: ExtractScope) -> DataFrame:
    """Extract and clean the history. Cleaning runs last, so ``min`` can pick a placeholder date."""
    return clean(extract_history(source, scope))


def refresh(
    store: HistoryStore,
    source: SourceTables,
    scope: ExtractScope,
    run_number: int | None = None,
) -> MergeCounts:
    """Upsert the rows extracted for ``scope`` and publish the history. Keys are never deleted.

    The extract is passed directly to the merge without being staged. If ``run_number`` is given,
    it is stored in the ``written_by`` column of the extracted rows.
    """
    log.info(
        "refreshing [%s, %s), groups %s",
        scope.range_start,
        scope.cutoff,
        scope.work_groups,
    )
    extract_df = extract_clean_history(source, scope)
    if run_number is not None:
        extract_df = with_columns(extract_df, written_by=literal(run_number))
    return store.merge(extract_df)


def backfill(
    store: HistoryStore, source: SourceTables, scope: ExtractScope
) -> BackfillCounts:
    """Like ``refresh``, but first delete the existing rows in ``scope`` so no stale rows remain."""
    with store.snapshots.publishing() as draft:
        merge_counts = store.write_merge(
            draft, extract_clean_history(source, scope), discard=is_in_scope(scope)
        )
        draft.facts["rows_added"] = merge_counts.rows_extracted
    return BackfillCounts(draft.facts["rows_discarded"], merge_counts.rows_extracted)


def compute_monthly_totals(history: DataFrame) -> DataFrame:
    """Count rows, distinct keys and sub-events per ``posting_month`` as an integrity check."""
    return aggregate(
        history,
        [POSTING_MONTH],
        n_rows="count(*)",
        n_keys=f"count(DISTINCT {struct_of(HISTORY_KEY)})",
        n_subevents="coalesce(sum(QtdAgendas), 0)",
    )


def simulate_restart(
    store: HistoryStore, source: SourceTables, scope: ExtractScope
) -> DataFrame:
    """Simulate a refresh that crashes between writing and publishing, then rerun it.

    Returns the monthly totals visible to readers in the ``after_stop`` and ``after_restart``
    phases. Orphaned files are left in place, as they would be after a real crash.
    """
    store.write_merge(store.snapshots.draft(), extract_clean_history(source, scope))
    after_stop = compute_monthly_totals(store.read()).selectExpr(
        "'after_stop' AS phase", "*"
    )
    refresh(store, source, scope)
    after_restart = compute_monthly_totals(store.read()).selectExpr(
        "'after_restart' AS phase", "*"
    )
    return after_stop.unionByName(after_restart)


def refresh_history(
    spark: SparkSession,
    data_dir: str,
    scope: ExtractScope = defaults.SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored history end to end and publish it as a table and as CSV."""
    store = HistoryStore(
        spark,
        output or new_temp_path(spark, "history"),
        inherited=read_table(spark, data_dir, "stored_history"),
        delivery=STANDARD_CSV,
    )
    refresh(store, read_source(spark, data_dir), scope)
    return store.read()


def refresh_after_stop(
    spark: SparkSession, data_dir: str, scope: ExtractScope = defaults.SCOPE
) -> DataFrame:
    """Demonstrate on a copy of the stored history that a refresh is atomic and restartable."""
    store = HistoryStore(spark, new_temp_path(spark, "restart-drill"))
    store.replace(read_table(spark, data_dir, "stored_history"))
    return simulate_restart(store, read_source(spark, data_dir), scope)


def refresh_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh, apply the change feed and refresh a month later, tagging rows by run number."""
    stored_history = read_table(spark, data_dir, "stored_history")
    store = HistoryStore(
        spark, output or new_temp_path(spark, "history"), inherited=stored_history
    )
    source = read_source(spark, data_dir)
    refresh(store, source, defaults.SCOPE, run_number=1)
    updated_activities = apply_changes(
        source.activities, read_table(spark, data_dir, "activity_changes")
    )
    refresh(
        store,
        replace(source, activities=updated_activities),
        defaults.NEXT_SCOPE,
        run_number=2,
    )
    return with_columns(store.read(), written_by="coalesce(written_by, 0)")


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    scope: ExtractScope = defaults.BACKFILL_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the history for the months in ``scope`` from the source, dropping stale rows."""
    stored_history = read_table(spark, data_dir, "stored_history")
    store = HistoryStore(
        spark, output or new_temp_path(spark, "history"), inherited=stored_history
    )
    backfill(store, read_source(spark, data_dir), scope)
    return store.read()

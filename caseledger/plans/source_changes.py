"""Apply a change data capture (CDC) batch to the activity log and compute the history delta."""

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.operators import changes as feed
from caseledger.operators import rollup
from caseledger.operators.frames import aggregate
from caseledger.operators.history import HISTORY_STRUCT
from caseledger.schemas import HISTORY_KEY, SourceTables
from caseledger.scope import ExtractScope
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_source, read_table
from caseledger.workspace import materialize, new_temp_path


def compute_history_delta(
    source: SourceTables, changes: DataFrame, scope: ExtractScope
) -> DataFrame:
    """Return the history rows that ``changes`` insert, update or delete, with ``change_kind``.

    Only groups that a changed activity leaves or enters are aggregated, both before and after the
    changes. Deletes contain the old row values.
    """
    latest_changes = materialize(feed.get_latest_changes(changes))
    affected_keys = materialize(
        feed.get_affected_group_keys(source.activities, latest_changes, scope)
    )
    members = feed.get_group_members(
        affected_keys, source.activities, latest_changes, scope
    ).selectExpr("*", "stack(2, 'old', is_old, 'new', is_new) AS (side, is_present)")
    summaries = rollup.summarize_work_groups(
        members.filter("is_present"), source.cases, scope, [*rollup.GROUP_KEY, "side"]
    )
    row_pairs = aggregate(
        rollup.build_history_rows(summaries, source, "side"),
        HISTORY_KEY,
        old=f"max(IF(side = 'old', {HISTORY_STRUCT}, NULL))",
        new=f"max(IF(side = 'new', {HISTORY_STRUCT}, NULL))",
    )
    change_kind = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        row_pairs.filter("old IS DISTINCT FROM new")
        .selectExpr(f"{change_kind} AS change_kind", "coalesce(new, old) AS shown")
        .selectExpr("change_kind", "shown.*")
    )


def apply_activity_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a copy of the activity log with its change feed applied, including deletes."""
    updated_activities = feed.apply_changes(
        read_table(spark, data_dir, "tramitacao"),
        read_table(spark, data_dir, "activity_changes"),
    )
    with SnapshotStore(
        spark, output or new_temp_path(spark, "activities")
    ).publishing() as draft:
        return draft.write("activities", updated_activities)


def history_delta(
    spark: SparkSession, data_dir: str, scope: ExtractScope = defaults.SCOPE
) -> DataFrame:
    """Compute the history rows that the change feed inserts, updates or deletes."""
    changes = read_table(spark, data_dir, "activity_changes")
    return compute_history_delta(read_source(spark, data_dir), changes, scope)

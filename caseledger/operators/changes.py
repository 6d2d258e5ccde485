"""Apply a change data capture (CDC) feed to the activity log and find affected history groups."""

from pyspark.sql import DataFrame

from caseledger.operators.frames import union_by_name
from caseledger.operators.lookups import lookup, filter_by_bounds
from caseledger.operators.merge import descending, keep_first
from caseledger.operators.rollup import GROUP_KEY, assign_activity_groups
from caseledger.schemas import ACTIVITY_COLUMNS
from caseledger.scope import ExtractScope

IS_DELETE = "(op = 'D')"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each activity's change with the highest ``change_id``, deduplicating redeliveries."""
    return keep_first(changes, ["id_tramitacao"], [descending("change_id")])


def get_upserts(latest_changes: DataFrame) -> DataFrame:
    """Return the inserted and updated activities in ``latest_changes``, excluding deletes."""
    return latest_changes.filter(f"NOT {IS_DELETE}").selectExpr(*ACTIVITY_COLUMNS)


def apply_changes(activities: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each activity's latest change to the log as a delete or an upsert."""
    changed_ids = changes.selectExpr("id_tramitacao").distinct()
    unchanged = activities.join(changed_ids, "id_tramitacao", "left_anti")
    return unchanged.unionByName(get_upserts(get_latest_changes(changes)))


def get_affected_group_keys(
    versions: DataFrame, latest_changes: DataFrame, scope: ExtractScope
) -> DataFrame:
    """Return the keys of groups containing the new or any earlier ``versions`` of changed rows."""
    superseded = versions.join(
        latest_changes.selectExpr("id_tramitacao"), "id_tramitacao", "left_semi"
    )
    affected_rows = union_by_name([superseded, get_upserts(latest_changes)])
    return (
        assign_activity_groups(affected_rows, scope).selectExpr(*GROUP_KEY).distinct()
    )


def get_group_members(
    groups: DataFrame,
    activities: DataFrame,
    latest_changes: DataFrame,
    scope: ExtractScope,
) -> DataFrame:
    """Return the ``assign_activity_groups`` rows in ``groups`` before or after ``latest_changes``.

    ``is_old`` and ``is_new`` flag membership before and after. The log is filtered to the groups
    first, so with few groups only their months are scanned and the log is never shuffled.
    """

    def filter_to_groups(df: DataFrame) -> DataFrame:
        grouped = assign_activity_groups(df, scope)
        return lookup(
            grouped, groups, GROUP_KEY, spread_by="id_tramitacao", how="left_semi"
        )

    months = groups.selectExpr("CAST(posting_month AS TIMESTAMP_NTZ) AS data_hora_lan")
    candidates = filter_by_bounds(
        activities, months, "data_hora_lan", margin="INTERVAL 31 DAYS"
    )
    old_members = filter_to_groups(candidates).join(
        latest_changes.selectExpr("id_tramitacao", "op"), "id_tramitacao", "left"
    )
    return union_by_name(
        [
            old_members.selectExpr("*", "true AS is_old", "op IS NULL AS is_new").drop(
                "op"
            ),
            filter_to_groups(get_upserts(latest_changes)).selectExpr(
                "*", "false AS is_old", "true AS is_new"
            ),
        ]
    )

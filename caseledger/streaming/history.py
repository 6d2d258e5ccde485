"""Incremental maintenance of the monthly history from new activities or the change feed.

Both jobs upsert history rows on the group key rather than the history key. When a group's first
principal changes, the new row therefore replaces the old one instead of being added alongside it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import struct_of
from caseledger.operators import rollup
from caseledger.operators.activities import filter_cases_by_work_group
from caseledger.operators.changes import IS_DELETE, get_latest_changes
from caseledger.operators.frames import create_empty_df, union_by_name
from caseledger.operators.lookups import lookup
from caseledger.operators.merge import descending, keep_first, semi_join, anti_join
from caseledger.operators.rollup import GROUP_KEY
from caseledger.schemas import ACTIVITY_COLUMNS, HISTORY, HISTORY_COLUMNS, SourceTables
from caseledger.scope import ExtractScope
from caseledger.sources.ranged_table import RangePartitionedTable
from caseledger.sources.snapshots import StagedSnapshot
from caseledger.sources.tables import read_source, stream_table
from caseledger.streaming.job import StreamJob
from caseledger.workspace import materialized, new_temp_path

CASES_TABLE = RangePartitionedTable("cases", "pj")
MEMBERS_TABLE = RangePartitionedTable(
    "members", "ID", then_by=("posting_month", "id_tramitacao")
)
PLACEMENTS_TABLE = RangePartitionedTable("placements", "id_tramitacao")

# Rows that predate the change feed have a null change id and sort last.
_NEWEST_FIRST = ("change_id IS NULL", descending("change_id"))


def _get_latest_members(members: DataFrame) -> DataFrame:
    return keep_first(
        members, [*GROUP_KEY, "id_tramitacao"], [*_NEWEST_FIRST, "has_left"]
    )


def _get_latest_placements(placements: DataFrame) -> DataFrame:
    return keep_first(placements, ["id_tramitacao"], _NEWEST_FIRST)


class _HistoryJob(StreamJob):
    """Base class for jobs that maintain a scope's monthly history in the ``history`` table."""

    history = RangePartitionedTable("history", "ID")

    def __init__(
        self, source: SourceTables, scope: ExtractScope, folder: str, **options: int
    ) -> None:
        super().__init__(source.cases.sparkSession, folder, **options)
        self.source = source
        self.scope = scope

    def identity(self) -> str:
        groups = sorted(set(self.scope.work_groups))
        return f"{super().identity()} {groups} in [{self.scope.range_start}, {self.scope.cutoff})"

    def result(self) -> DataFrame:
        return self.table("history")

    def _in_scope(self, activities: DataFrame, cases: DataFrame) -> DataFrame:
        grouped = rollup.assign_activity_groups(activities, self.scope)
        return rollup.filter_to_work_groups(grouped, cases, self.scope)

    @staticmethod
    def _summarize(activities: DataFrame) -> DataFrame:
        return rollup.summarize(activities, [*GROUP_KEY, "grupo_trabalho"])

    def _replace_groups(
        self, staged: StagedSnapshot, groups: DataFrame, updates: DataFrame
    ) -> None:
        """Replace these groups' history rows with ``updates``, deleting any with no replacement."""

        def replace_rows(target: DataFrame) -> DataFrame:
            unaffected = anti_join(rollup.with_group_key(target), groups, GROUP_KEY)
            return union_by_name([unaffected.selectExpr(*HISTORY_COLUMNS), updates])

        self.history.rewrite(staged, groups, replace_rows)


class HistoryFromActivities(_HistoryJob):
    """Aggregates a stream of new activities; ``source`` supplies only the cases and labels.

    The state store holds one summary per workflow and month for the selected work groups, never
    raw activities. Each batch emits its updated summaries. Standalone principals skip aggregation.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        activities = self._in_scope(stream, self.source.cases)
        summaries = self._summarize(activities.filter("NOT standalone"))
        standalone = rollup.build_standalone_rows(
            activities.filter("standalone"), self.source.statuses
        )
        return union_by_name(
            [summaries, standalone.selectExpr("struct(*) AS finished")]
        )

    def initial_tables(self) -> Mapping[str, DataFrame]:
        return {"history": create_empty_df(self.store.spark, HISTORY)}

    def absorb(self, batch: DataFrame, staged: StagedSnapshot) -> None:
        # Spark commits state only if the whole batch is consumed, which a join does not guarantee.
        with materialized(batch) as full_batch:
            standalone = full_batch.filter("finished IS NOT NULL").selectExpr(
                "finished.*"
            )
            updates = union_by_name(
                [rollup.build_history_rows(full_batch, self.source), standalone]
            )
            self._replace_groups(staged, rollup.with_group_key(updates), updates)


class HistoryFromChanges(_HistoryJob):
    """Applies the change feed of ``source``, whose activities and cases are read only once.

    A minimum cannot be updated incrementally when its row is deleted, so each batch recomputes the
    affected groups. ``placements`` maps each activity to its last known group and change id.
    ``members`` stores each group's activities, with tombstones for those removed from it.
    """

    indexed = (CASES_TABLE, MEMBERS_TABLE, PLACEMENTS_TABLE)
    folds = {"members": _get_latest_members, "placements": _get_latest_placements}

    def initial_tables(self) -> Mapping[str, DataFrame]:
        initial_activities = self.source.activities.selectExpr(
            "*", "BIGINT(NULL) AS change_id"
        )
        members = self._members(initial_activities, self.source.cases)
        return {
            "history": rollup.extract_history(self.source, self.scope),
            "cases": filter_cases_by_work_group(
                self.source.cases, self.scope.work_groups
            ),
            "members": members,
            "placements": members.selectExpr("id_tramitacao", "change_id", *GROUP_KEY),
        }

    def absorb(self, batch: DataFrame, staged: StagedSnapshot) -> None:
        with (
            materialized(get_latest_changes(batch)) as latest_changes,
            materialized(self._with_former_groups(latest_changes, staged)) as changes,
        ):
            tombstones = changes.filter("former.ID IS NOT NULL").selectExpr(
                "former.*", "id_tramitacao", "change_id", "true AS has_left"
            )
            upserts = changes.filter(f"NOT {IS_DELETE}")
            cases = CASES_TABLE.near(staged, upserts.selectExpr("id_processo AS pj"))
            new_members = self._members(upserts, cases)
            member_deltas = MEMBERS_TABLE.append(
                staged, union_by_name([new_members, tombstones])
            )
            new_groups = member_deltas.filter("NOT has_left").selectExpr(
                "id_tramitacao", *GROUP_KEY
            )
            changed_ids = changes.selectExpr("id_tramitacao", "change_id")
            PLACEMENTS_TABLE.append(
                staged, changed_ids.join(new_groups, "id_tramitacao", "left")
            )

        affected_groups = member_deltas.selectExpr(*GROUP_KEY).distinct()
        members = lookup(
            MEMBERS_TABLE.near(staged, affected_groups),
            affected_groups,
            GROUP_KEY,
            spread_by="id_tramitacao",
            how="left_semi",
            no_larger_than=member_deltas,
        )
        summaries = self._summarize(_get_latest_members(members).filter("NOT has_left"))
        self._replace_groups(
            staged, affected_groups, rollup.build_history_rows(summaries, self.source)
        )

    def _members(self, activities: DataFrame, cases: DataFrame) -> DataFrame:
        active_members = activities.selectExpr(
            *ACTIVITY_COLUMNS, "change_id", "false AS has_left"
        )
        return self._in_scope(active_members, cases)

    @staticmethod
    def _with_former_groups(changes: DataFrame, staged: StagedSnapshot) -> DataFrame:
        """Drop stale or duplicate changes and add each activity's previous group as ``former``."""
        placements = semi_join(
            PLACEMENTS_TABLE.near(staged, changes), changes, ["id_tramitacao"]
        )
        placements = _get_latest_placements(placements).selectExpr(
            "id_tramitacao",
            "change_id AS last_seen",
            f"{struct_of(GROUP_KEY)} AS former",
        )
        joined = changes.join(placements, "id_tramitacao", "left")
        return joined.filter("last_seen IS NULL OR change_id > last_seen")


def stream_monthly_history(
    spark: SparkSession,
    data_dir: str,
    scope: ExtractScope = defaults.SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Maintain the monthly history from an activity stream, handling late and out-of-order data."""
    folder = output or new_temp_path(spark, "live-history")
    job = HistoryFromActivities(read_source(spark, data_dir), scope, folder)
    return job.catch_up(stream_table(spark, data_dir, "tramitacao"))


def stream_history_from_changes(
    spark: SparkSession,
    data_dir: str,
    scope: ExtractScope = defaults.LIVE_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Maintain the monthly history from the change feed, retracting rows that no longer qualify."""
    folder = output or new_temp_path(spark, "live-history")
    job = HistoryFromChanges(read_source(spark, data_dir), scope, folder)
    return job.catch_up(stream_table(spark, data_dir, "activity_changes"))

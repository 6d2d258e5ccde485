"""Streaming count aggregations over the change feed."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.times import days_between, midnight, plausible
from caseledger.operators.changes import IS_DELETE
from caseledger.operators.frames import aggregate, union_by_name
from caseledger.operators.merge import semi_join
from caseledger.scope import DEFAULT_LAG_DAYS
from caseledger.sources.ranged_table import RangePartitionedTable
from caseledger.sources.snapshots import StagedSnapshot
from caseledger.sources.tables import read_table, stream_table
from caseledger.streaming.job import StreamJob
from caseledger.workspace import materialized, new_temp_path

SEEN_TABLE = RangePartitionedTable("seen", "change_id")
STATES_TABLE = RangePartitionedTable("states", "id_tramitacao")


def _sum_rates(rates: DataFrame) -> DataFrame:
    return aggregate(
        rates,
        ["window_start", "window_end", "op"],
        n_changes="sum(n_changes)",
        n_settled="sum(n_settled)",
    )


def _sum_counts(tallies: DataFrame) -> DataFrame:
    group_keys = ["id_pessoa_atribuida", "is_overdue", "coming_deadline"]
    return aggregate(tallies, group_keys, n="sum(n)").filter("n != 0")


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest = aggregate(states, ["id_tramitacao"], state="max(struct(change_id, entry))")
    return latest.selectExpr("id_tramitacao", "state.*")


class ChangeRates(StreamJob):
    """Counts changes per operation in one-hour windows that slide every 15 minutes.

    ``n_settled`` counts changes to activities older than the extract lag window. The ``seen``
    table deduplicates redelivered changes, however late they arrive. Unlike a streaming
    ``dropDuplicates``, this collapses large bursts of duplicates before the shuffle.
    """

    indexed = (SEEN_TABLE,)
    folds = {"rates": _sum_rates}

    def prepare(self, stream: DataFrame) -> DataFrame:
        age_days = days_between(plausible("data_hora_lan"), "changed_at")
        is_settled = f"{age_days} > {DEFAULT_LAG_DAYS}"
        return stream.selectExpr(
            "change_id", "op", "changed_at", f"{is_settled} AS is_settled"
        )

    def absorb(self, batch: DataFrame, staged: StagedSnapshot) -> None:
        with materialized(batch.distinct()) as changes:
            if staged.parts_of("seen"):
                changes = changes.join(
                    SEEN_TABLE.near(staged, changes), "change_id", "left_anti"
                )
            new_changes = SEEN_TABLE.append(staged, changes)
        rates = aggregate(
            new_changes,
            ["window(changed_at, '1 hour', '15 minutes')", "op"],
            n_changes="count(*)",
            n_settled="count_if(is_settled)",
        )
        window_bounds = ("window.start AS window_start", "window.end AS window_end")
        staged.append(
            "rates", rates.selectExpr(*window_bounds, "op", "n_changes", "n_settled")
        )

    def result(self) -> DataFrame:
        return self.table("rates")


class OverdueBoard(StreamJob):
    """Counts open and overdue activities per assignee as of ``today``, using the change feed.

    Each change retracts the activity's previous state from ``tallies`` and adds the new one. Each
    upcoming deadline is counted separately, so the next is known when the earliest is retracted.
    ``states`` stores each activity's contribution to the counts and the change id that set it.
    """

    indexed = (STATES_TABLE,)
    folds = {"tallies": _sum_counts, "states": _get_latest_states}

    def __init__(
        self, activities: DataFrame, today: date, folder: str, **options: int
    ) -> None:
        super().__init__(activities.sparkSession, folder, **options)
        self.today = today
        columns = ("id_tramitacao", "BIGINT(NULL) AS change_id", self._entry("true"))
        self.start_states = activities.selectExpr(*columns).filter("entry IS NOT NULL")

    def identity(self) -> str:
        return f"{super().identity()} as of {self.today}"

    def initial_tables(self) -> Mapping[str, DataFrame]:
        initial_counts = self._tally(self.start_states.selectExpr("entry", "1 AS n"))
        return {"tallies": initial_counts, "states": self.start_states}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "id_tramitacao", "change_id", self._entry(f"NOT {IS_DELETE}")
        )

    def absorb(self, batch: DataFrame, staged: StagedSnapshot) -> None:
        updates = STATES_TABLE.append(staged, _get_latest_states(batch))
        existing = semi_join(
            STATES_TABLE.near(staged.parent, updates), updates, ["id_tramitacao"]
        )
        # Initial states have a null change id, so they sort before every change.
        transitions = aggregate(
            union_by_name([existing, updates.selectExpr("*", "true AS is_new")]),
            ["id_tramitacao"],
            before="max(IF(is_new, NULL, struct(change_id, entry))).entry",
            after="max(struct(change_id, entry)).entry",
        )
        deltas = transitions.selectExpr("stack(2, before, -1, after, 1) AS (entry, n)")
        staged.append("tallies", self._tally(deltas))

    def result(self) -> DataFrame:
        return aggregate(
            self.table("tallies"),
            ["id_pessoa_atribuida"],
            n_open="sum(n)",
            n_overdue="sum(IF(is_overdue, n, 0))",
            next_deadline="min(coming_deadline)",
        )

    def _entry(self, exists_expr: str) -> str:
        """Build the SQL for an activity's ``entry`` struct, null if it is completed or deleted."""
        deadline = plausible("ag_data_hora")
        today = midnight(self.today)
        return f"""IF({exists_expr} AND {plausible('cumprido_em')} IS NULL, struct(
            id_pessoa_atribuida,
            {deadline} < {today} AS is_overdue,
            IF({deadline} >= {today}, {deadline}, NULL) AS coming_deadline), NULL) AS entry"""

    @staticmethod
    def _tally(deltas: DataFrame) -> DataFrame:
        return _sum_counts(
            deltas.filter("entry IS NOT NULL").selectExpr("entry.*", "n")
        )


def stream_change_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count inserts, updates and deletes in sliding one-hour windows, ignoring redeliveries."""
    job = ChangeRates(spark, output or new_temp_path(spark, "change-rates"))
    return job.catch_up(stream_table(spark, data_dir, "activity_changes"))


def stream_overdue_board(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.END_OF_FEED,
    output: str | None = None,
) -> DataFrame:
    """Maintain open and overdue activity counts per assignee from the change feed."""
    activities = read_table(spark, data_dir, "tramitacao")
    job = OverdueBoard(
        activities, today, output or new_temp_path(spark, "overdue-board")
    )
    return job.catch_up(stream_table(spark, data_dir, "activity_changes"))

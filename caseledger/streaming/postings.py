"""Streaming first-response matching and sessionization of new activities."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.events import IS_SUBEVENT
from caseledger.functions.times import is_plausible, seconds_since_1900
from caseledger.mining.traces import TRACE_KEY, select_trace_rows
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import lookup
from caseledger.operators.sequences import following, scan
from caseledger.sources.ranged_table import RangePartitionedTable
from caseledger.sources.snapshots import StagedSnapshot
from caseledger.sources.tables import stream_table
from caseledger.streaming.job import StreamJob
from caseledger.workspace import new_temp_path

RESPONSE_WINDOW_SECONDS = 48 * 60 * 60
SESSION_GAP_SECONDS = 30 * 60

EVENTS_TABLE = RangePartitionedTable(
    "events", "id_workflow_instancia", then_by=("id_tramitacao",)
)


def _get_earliest_responses(responses: DataFrame) -> DataFrame:
    return aggregate(responses, ["id_tramitacao"], response="min(response)")


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each case's posting intervals that overlap or are within ``SESSION_GAP_SECONDS``.

    Intervals that start in the same gap-sized time bucket always share a session, so they are
    merged before the shuffle. The window then sees at most 48 rows per case per day, even with skew.
    """
    aggregations = {
        "first_posted": "min(first_posted)",
        "last_posted": "max(last_posted)",
        "n_activities": "sum(n_activities)",
        "n_subevents": "sum(n_subevents)",
    }
    bucket = f"{seconds_since_1900('first_posted')} DIV {SESSION_GAP_SECONDS} AS slot"
    window = "PARTITION BY id_processo ORDER BY slot"
    prev_end = f"max(last_posted) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = (
        f"first_posted - {prev_end} > INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    )
    sessionized = (
        aggregate(spans, ["id_processo", bucket], **aggregations)
        .selectExpr("*", f"{is_new_session} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window}) AS session")
    )
    return aggregate(sessionized, ["id_processo", "session"], **aggregations).drop(
        "session"
    )


class FirstResponses(StreamJob):
    """Matches each principal to the next sub-event in its trace within ``RESPONSE_WINDOW_SECONDS``.

    A single backward scan per trace finds each principal's next sub-event without a pairwise join.
    Later input can only make a response earlier, so batch results are merged by taking the minimum.
    """

    indexed = (EVENTS_TABLE,)
    folds = {"responses": _get_earliest_responses}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            select_trace_rows(stream)
            .filter("posted IS NOT NULL")
            .selectExpr(
                *TRACE_KEY, "id_tramitacao", "posted", f"{IS_SUBEVENT} AS is_subevent"
            )
        )

    def absorb(self, batch_df: DataFrame, staged: StagedSnapshot) -> None:
        events = EVENTS_TABLE.append(staged, batch_df)
        if staged.parent:
            stored_events = EVENTS_TABLE.near(staged.parent, events)
            events = events.unionByName(self._within_reach(stored_events, events))
        # Principals sort first on ties, so a sub-event with the same timestamp counts as a response.
        with_next_subevent = scan(
            events,
            TRACE_KEY,
            ["posted", "is_subevent", "id_tramitacao"],
            {
                "subevent": following(
                    "IF(is_subevent, struct(posted, id_tramitacao), NULL)"
                )
            },
        )
        is_within_window = (
            f"subevent.posted - posted <= INTERVAL {RESPONSE_WINDOW_SECONDS} SECONDS"
        )
        response = f"IF({is_within_window}, subevent, NULL) AS response"
        principals = with_next_subevent.filter("NOT is_subevent")
        staged.append("responses", principals.selectExpr("id_tramitacao", response))

    def result(self) -> DataFrame:
        return self.table("responses").selectExpr(
            "id_tramitacao",
            "response.id_tramitacao AS response_id",
            "response.posted AS response_at",
        )

    @staticmethod
    def _within_reach(stored_events: DataFrame, new_events: DataFrame) -> DataFrame:
        """Return stored events in a new event's trace and in the same or an adjacent time bucket."""
        bucket = f"{seconds_since_1900('posted')} DIV {RESPONSE_WINDOW_SECONDS}"
        keys = new_events.selectExpr(
            *TRACE_KEY, f"explode(sequence({bucket} - 1, {bucket} + 1)) AS slot"
        )
        return lookup(
            stored_events.selectExpr("*", f"{bucket} AS slot"),
            keys.distinct(),
            [*TRACE_KEY, "slot"],
            spread_by="id_tramitacao",
            how="left_semi",
        ).drop("slot")


class CaseSessions(StreamJob):
    """Groups each case's postings into sessions. A late-arriving posting may merge two sessions."""

    folds = {"sessions": merge_sessions}

    def prepare(self, stream: DataFrame) -> DataFrame:
        postings = stream.filter(
            f"id_processo IS NOT NULL AND {is_plausible('data_hora_lan')}"
        )
        return postings.selectExpr(
            "id_processo",
            "data_hora_lan AS first_posted",
            "data_hora_lan AS last_posted",
            "1 AS n_activities",
            f"IF({IS_SUBEVENT}, 1, 0) AS n_subevents",
        )

    def absorb(self, batch_df: DataFrame, staged: StagedSnapshot) -> None:
        staged.append("sessions", merge_sessions(batch_df))

    def result(self) -> DataFrame:
        return self.table("sessions")


def stream_first_response(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each workflow principal to its first sub-event within 48 hours, or null if none."""
    job = FirstResponses(spark, output_dir or new_temp_path(spark, "first-responses"))
    return job.catch_up(stream_table(spark, data_dir, "tramitacao"))


def stream_case_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each case's postings as they arrive."""
    job = CaseSessions(spark, output_dir or new_temp_path(spark, "case-sessions"))
    return job.catch_up(stream_table(spark, data_dir, "tramitacao"))

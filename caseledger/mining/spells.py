"""Status spells: the intervals that activities spend in each status."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators.changes import IS_DELETE
from caseledger.operators.sequences import (
    following,
    overall,
    preceding,
    scan,
    sum_before,
)
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize


def build_status_spells(changes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive changes to an activity with the same status.

    A spell is keyed by its first change. It ends when the status changes or the activity is
    deleted; ``ended_at`` is null while it is still open.
    """
    change_events = changes.selectExpr(
        "change_id",
        "id_tramitacao",
        "id_tramitacao_situacao",
        "changed_at",
        f"{IS_DELETE} AS is_delete",
    )
    state = "struct(is_delete, id_tramitacao_situacao)"
    is_boundary = f"previous_state IS DISTINCT FROM {state}"
    windowed_changes = scan(
        materialize(change_events.distinct()),
        ["id_tramitacao"],
        ["change_id"],
        {
            "previous_state": preceding(state),
            "place": sum_before("1"),
            "n": overall("sum", "1"),
        },
        {"boundary": following(f"IF({is_boundary}, struct(changed_at, place), NULL)")},
    )
    return windowed_changes.filter(f"{is_boundary} AND NOT is_delete").selectExpr(
        "change_id",
        "id_tramitacao",
        "id_tramitacao_situacao",
        "changed_at AS started_at",
        "boundary.changed_at AS ended_at",
        "coalesce(boundary.place, n) - place AS n_changes",
    )


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each activity's status intervals from the change feed."""
    return build_status_spells(read_table(spark, data_dir, "activity_changes"))

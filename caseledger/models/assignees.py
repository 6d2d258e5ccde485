"""Suggest assignees for a case's next activities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal, literals
from caseledger.functions.times import days_between, midnight
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import lookup
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize

# Half-life of the exponential decay applied to past activities.
HALF_LIFE_DAYS = 180


def suggest_assignees(
    activities: DataFrame, training_end: date, top_n: int = 3
) -> DataFrame:
    """Suggest ``top_n`` distinct people for each case that had an assignee before ``training_end``.

    People are ranked by their recency-weighted activity on the case. Remaining slots are filled
    with the case lead's closest colleagues (those most active on the cases that person leads), and
    then with the most active people overall.
    """
    age_days = days_between("data_hora_lan", literal(training_end))
    training = activities.filter(
        "id_processo IS NOT NULL AND id_pessoa_atribuida IS NOT NULL"
        f" AND data_hora_lan < {midnight(training_end)}"
    )
    assignee_weights = materialize(
        aggregate(
            training,
            ["id_processo", "id_pessoa_atribuida AS person"],
            weight=f"sum(1 + BIGINT(1e6 * pow(0.5, {age_days} / {HALF_LIFE_DAYS})))",
        )
    )
    teams = _top_assignees(assignee_weights, "id_processo", top_n).selectExpr(
        "*", "people[0] AS leader"
    )
    teams = materialize(teams)
    weights_with_leader = lookup(
        assignee_weights, teams, ["id_processo"], spread_by="person"
    )
    colleague_weights = aggregate(
        weights_with_leader, ["leader", "person"], weight="sum(weight)"
    )
    colleagues = _top_assignees(colleague_weights, "leader", top_n).withColumnRenamed(
        "people", "colleagues"
    )
    person_totals = aggregate(assignee_weights, ["person"], lightness="-sum(weight)")
    most_active = [
        row.person for row in person_totals.orderBy("lightness", "person").take(top_n)
    ]

    candidates = (
        f"array_distinct(concat(people, colleagues, array({literals(most_active)})))"
    )
    return (
        lookup(teams, materialize(colleagues), ["leader"], spread_by="id_processo")
        .selectExpr(
            "id_processo", f"posexplode(slice({candidates}, 1, {literal(top_n)}))"
        )
        .selectExpr("id_processo", "pos + 1 AS suggestion_rank", "col AS person_id")
    )


def _top_assignees(weights: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the top ``people`` by weight per key. Spark applies the limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY weight DESC, person)"
    top_ranked = weights.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {literal(top_n)}"
    )
    return aggregate(
        top_ranked,
        [key],
        people="sort_array(collect_list(struct(place, person))).person",
    )


def assignee_suggestion(
    spark: SparkSession, data_dir: str, training_end: date = defaults.TRAINING_END
) -> DataFrame:
    """Suggest three people for each case's next activities, based on assignment history."""
    return suggest_assignees(read_table(spark, data_dir, "tramitacao"), training_end)

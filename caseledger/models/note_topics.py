"""Recurring themes in the notes of late activities.

Notes are a line or two, too short for a topic model, but they repeat boilerplate phrases. A theme
is therefore a bigram, and each note is assigned to its bigram most associated with lateness. This
groups all bigrams of a boilerplate sentence under the highest-scoring one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal, literals
from caseledger.functions.text import extract_words
from caseledger.functions.times import hours_between, midnight, plausible
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import lookup
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize

# Portuguese stop words of three letters or more. Shorter words are filtered out by length.
STOP_WORDS = (
    "ainda ante antes aos após até com como das dos entre esta este mais mas nas nesta neste nos "
    "outra outro para pela pelas pelo pelos por que seu sob sobre sua uma"
).split()

# Minimum support: a phrase must appear in at least this number and this fraction of late notes.
MIN_NOTES = 3
MIN_SHARE = 0.005

# Minimum z-score of a theme's late rate for it to be flagged as associated with delay.
MIN_Z_SCORE = 3


def select_due_notes(activities: DataFrame, today: date) -> DataFrame:
    """Select activities due before ``today`` with no reason code, with ``days_late`` if late."""
    end_time = f"least({plausible('cumprido_em')}, {midnight(today)})"
    return activities.filter(
        f"id_tramitacao_motivo IS NULL AND {plausible('ag_data_hora')} < {midnight(today)}"
    ).selectExpr(
        "id_tramitacao",
        "texto",
        f"nullif(greatest({hours_between('ag_data_hora', end_time)}, 0), 0) / 24 AS days_late",
    )


def _explode_phrases(notes: DataFrame) -> DataFrame:
    """Explode each note into its distinct content-word bigrams, or its only content word."""
    is_content_word = f"length(word) > 2 AND word NOT IN ({literals(STOP_WORDS)})"
    words = f"filter({extract_words('texto')}, word -> {is_content_word})"
    bigrams = """transform(
        slice(words, 1, greatest(size(words) - 1, 1)),
        (word, place) -> concat_ws(' ', word, get(words, place + 1)))"""
    return notes.selectExpr("*", f"{words} AS words").selectExpr(
        "id_tramitacao", "days_late", f"explode(array_distinct({bigrams})) AS phrase"
    )


def find_themes(notes: DataFrame) -> DataFrame:
    """Summarize the late notes from ``select_due_notes`` by ``theme`` (null if a note has none).

    ``late_rate`` is the fraction of all notes with the phrase that were late. ``lift`` and
    ``z_score`` compare it to the overall rate. ``example_note`` is the theme's shortest note.
    """
    n_due, n_late = notes.selectExpr("count(*)", "count(days_late)").first()
    overall_rate = literal((n_late + 0.5) / (n_due + 1))
    phrase_stats = materialize(
        aggregate(
            _explode_phrases(notes), ["phrase"], n="count(*)", n_late="count(days_late)"
        )
        .filter(f"n_late >= {literal(max(MIN_NOTES, MIN_SHARE * n_late))}")
        .selectExpr(
            "phrase",
            "n_late / n AS late_rate",
            f"(n_late - n * {overall_rate}) / sqrt(n * {overall_rate} * (1 - {overall_rate}))"
            " AS z_score",
        )
    )
    late_notes = notes.filter("days_late IS NOT NULL")
    scored = lookup(
        _explode_phrases(late_notes),
        phrase_stats,
        ["phrase"],
        spread_by="id_tramitacao",
        how="inner",
    )
    top_phrases = aggregate(
        scored, ["id_tramitacao"], best="max(struct(z_score, phrase, late_rate))"
    )
    return aggregate(
        late_notes.join(top_phrases, "id_tramitacao", "left"),
        ["best.phrase AS theme"],
        n_notes="count(*)",
        note_share=f"count(*) / {max(n_late, 1)}",
        late_rate="max(best.late_rate)",
        lift=f"max(best.late_rate) / {overall_rate}",
        z_score="max(best.z_score)",
        goes_with_delay=f"coalesce(max(best.z_score) >= {MIN_Z_SCORE}, false)",
        median_days_late="percentile_approx(days_late, 0.5, 1000)",
        example_note="min(struct(length(texto), texto)).texto",
    )


def late_note_topics(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Find the recurring themes in the notes of late activities that have no reason code."""
    return find_themes(
        select_due_notes(read_table(spark, data_dir, "tramitacao"), today)
    )

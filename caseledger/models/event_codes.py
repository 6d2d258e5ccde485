"""Suggest an event code from the words in an activity's note, using a naive Bayes classifier."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal
from caseledger.functions.text import extract_words
from caseledger.functions.times import midnight
from caseledger.operators.frames import aggregate, with_columns
from caseledger.operators.lookups import lookup
from caseledger.session import get_shuffle_partitions
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize

# Pseudo-count for smoothing each code's word frequencies towards the overall word distribution.
PRIOR_WORDS = 100

# Weights are fixed-point integers, so their sums are exact regardless of summation order.
WEIGHT_SCALE = 1_000_000

# Every note gets the empty string as a sentinel word, so that word's entry lists all codes.
_FEATURES = f"array_union({extract_words('texto')}, array(''))"


def fit_word_weights(training: DataFrame) -> DataFrame:
    """Return the ``codes`` seen with each ``word``, each with a ``weight``, ``prior`` and ``cost``.

    Up to a constant, a code's log-likelihood for a note is its prior plus the weights of the note's
    words, minus its cost per in-vocabulary word. Unobserved word-code pairs thus need no entry.
    """
    words = training.selectExpr("evento AS code", f"explode({_FEATURES}) AS word")
    counts = materialize(aggregate(words, ["word", "code"], n="count(*)"))
    total_words = counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    word_totals = aggregate(counts, ["word"], n_word="sum(n)")
    # The sentinel word occurs in every note, so max(n) is the code's note count.
    code_totals = aggregate(counts, ["code"], n_code="sum(n)", n_notes="max(n)")
    joined = lookup(counts, word_totals, ["word"], spread_by="code")
    joined = lookup(joined, code_totals, ["code"], spread_by="word")
    log_weight = f"log1p(n / n_word * {literal(total_words / PRIOR_WORDS)})"
    entry = f"""struct(
        code,
        BIGINT({WEIGHT_SCALE} * {log_weight}) AS weight,
        BIGINT({WEIGHT_SCALE} * ln(n_notes)) AS prior,
        BIGINT({WEIGHT_SCALE} * log1p(n_code / {PRIOR_WORDS})) AS cost)"""
    return materialize(aggregate(joined, ["word"], codes=f"collect_list({entry})"))


def suggest_codes(activities: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each activity's actual ``evento`` and a ``suggested_evento`` based only on its note.

    Many notes are duplicates once numbers are stripped, so each distinct word set is scored once,
    and only against codes it shares a word with. The best of the remaining codes depends only on
    the number of in-vocabulary words.
    """
    notes = materialize(
        activities.selectExpr(
            "id_tramitacao", "evento", f"sort_array({_FEATURES}) AS words"
        )
    )
    word_sets = aggregate(notes, ["words"], wording="min(id_tramitacao)")
    # Repartition by word set before exploding, so its many weights can be summed locally.
    words = word_sets.repartition(
        get_shuffle_partitions(notes.sparkSession), "wording"
    ).selectExpr("wording", "explode(array_remove(words, '')) AS word")
    matched_weights = lookup(
        words, weights, ["word"], spread_by="wording", how="inner"
    ).selectExpr("wording", "posexplode(codes) AS (place, vote)")
    code_scores = aggregate(
        matched_weights,
        ["wording", "vote.code AS code"],
        weight="sum(vote.weight) + max(vote.prior)",
        cost="max(vote.cost)",
        n_words="count_if(place = 0)",
    )
    best_matches = aggregate(
        with_columns(code_scores, n_known="sum(n_words) OVER (PARTITION BY wording)"),
        ["wording", "n_known"],
        best="min(struct(n_known * cost - weight AS surprise, code))",
    )
    scored = materialize(
        word_sets.join(best_matches, "wording", "left").fillna({"n_known": 0})
    )
    all_codes = weights.filter("word = ''").select("codes").scalar()
    baseline_scores = (
        "transform(codes, c -> struct(n_known * c.cost - c.prior AS surprise, c.code))"
    )
    known_word_counts = (
        scored.select("n_known").distinct().withColumn("codes", all_codes)
    )
    fallbacks = materialize(
        known_word_counts.selectExpr(
            "n_known", f"array_min({baseline_scores}) AS fallback"
        )
    )
    suggestions = lookup(
        scored, fallbacks, ["n_known"], spread_by="wording"
    ).selectExpr("words", "least(best, fallback).code AS suggested_evento")
    suggestions = materialize(suggestions)
    return lookup(notes, suggestions, ["words"], spread_by="id_tramitacao").drop(
        "words"
    )


def event_code_suggestion(
    spark: SparkSession, data_dir: str, training_end: date = defaults.TRAINING_END
) -> DataFrame:
    """Suggest an event code from each activity's note, so that missing codes can be imputed."""
    activities = read_table(spark, data_dir, "tramitacao")
    is_training = f"(evento IS NOT NULL AND data_hora_lan < {midnight(training_end)})"
    weights = fit_word_weights(activities.filter(is_training))
    return suggest_codes(activities.filter(f"{is_training} IS NOT TRUE"), weights)

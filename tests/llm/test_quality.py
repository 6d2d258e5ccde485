"""Tests for quality metrics against plain Python, and policies and ablations on fixed bitmasks."""

import random
import re
from collections import Counter

import pytest

from caseledger.llm import quality
from caseledger.llm.quality import (
    RULE_BITS,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    get_rule_mask,
)
from tests.llm.samples import (
    WORD_PATTERN,
    to_sorted_tuples,
    documents,
    generate_prose,
    table,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def assert_metrics_match(spark, rows):
    metrics_df = apply_policy(compute_quality_metrics(documents(spark, rows))).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert to_sorted_tuples(metrics_df.collect()) == to_sorted_tuples(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_metrics_match_python_reference(spark, rows):
    assert_metrics_match(spark, rows)


def test_overlapping_repeats_and_duplicate_lines_are_counted_exactly(spark):
    rng = random.Random(0)
    fragments, weights = ["a ", "b ", "a\n", "#\r\n", " \n"], [20, 2, 4, 1, 1]
    texts = ("".join(rng.choices(fragments, weights, k=n % 70)) for n in range(400))
    assert_metrics_match(spark, list(enumerate(texts)))


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_prose(7, seed) for seed in range(12)]
    words = generate_prose(100, seed=0).split()
    failing_texts = {
        "too_few_words": generate_prose(19, seed=0),
        "repeated_passages": " ".join(words[:20] * 2) + ".",
        "many_symbols": "# ".join(words),
        "few_lettered_words": " ".join(
            f"{n:04} {word}" for n, word in enumerate(words)
        ),
        "odd_word_length": "abcdefgh ".join(words),
        "repeated_lines": "\nagain.\n".join(lines),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "many_ellipses": "..\n".join(lines),
        "few_sentences": " and\n".join(lines),
        "too_many_words": generate_prose(100_001, seed=0),
    }
    metrics_df = compute_quality_metrics(
        documents(
            spark, enumerate([*failing_texts.values(), generate_prose(20, seed=0)])
        )
    )
    results = apply_policy(metrics_df).orderBy("doc_id").collect()
    assert [row.failed_rules for row in results] == [
        *([name] for name in quality.QUALITY_RULES),
        [],
    ]
    assert [row.kept for row in results] == [False] * 5 + [True] * 6


def test_policies_and_ablations_are_computed_from_failure_bits(spark):
    short_rule = "too_few_words"
    symbols_rule = "many_symbols"
    lines_rule = "repeated_lines"
    ellipses_rule = "many_ellipses"
    failures = [
        [],
        [short_rule],
        [short_rule, symbols_rule],
        [lines_rule],
        [lines_rule, ellipses_rule],
        [lines_rule, ellipses_rule],
    ]
    rows = [
        (get_rule_mask(failed_rules), 10 + n) for n, failed_rules in enumerate(failures)
    ]
    metrics_df = table(spark, rows, "failure_bits bigint, n_words bigint")
    policy = QualityPolicy(
        version=7, hard=(short_rule, symbols_rule), soft=(lines_rule, ellipses_rule)
    )

    assert [
        row.n_words for row in apply_policy(metrics_df, policy).filter("kept").collect()
    ] == [10, 13]
    ablations = {
        row.rule: row[2:]
        for row in compute_rule_ablations(metrics_df, [policy]).collect()
    }
    assert ablations.keys() == RULE_BITS.keys()
    assert ablations[short_rule] == (2, 2, 1, 11, [])
    assert ablations[symbols_rule] == (1, 2, 0, 0, [short_rule])
    assert ablations[lines_rule] == (3, 2, 2, 29, [])
    assert ablations[ellipses_rule] == (2, 2, 2, 29, [lines_rule])
    assert ablations["mostly_bullets"] == (0, 2, 0, 0, [])
    assert compute_rule_ablations(metrics_df.limit(0)).isEmpty()


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no_such_rule"):
        QualityPolicy(version=3, hard=("no_such_rule",))


def test_drop_low_quality_returns_accepted_rows_unchanged(spark, rows):
    input_df = documents(spark, rows)
    accepted_ids = {
        row.doc_id
        for row in apply_policy(compute_quality_metrics(input_df))
        .filter("kept")
        .collect()
    }
    filtered_df = quality.drop_low_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        row for row in input_df.collect() if row.doc_id in accepted_ids
    )


def test_quality_decisions_agree_with_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    quality_df = quality.document_quality(spark, sample_dir).filter("NOT base_failed")
    accuracy_df = quality_df.join(labels_df, "doc_id").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.99


def test_drop_low_quality_splits_text_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    filtered_df = quality.drop_low_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate") == 1
    assert not re.search("Exchange|Python|Arrow", plan)

"""Rule-based document quality filtering with a bitmask of failed rules.

Scanning the text is expensive, so ``compute_quality_metrics`` does it once and records each
document's metrics with one bit per failed rule. A policy is a pair of masks over those bits, so
evaluating another policy or ablating a rule reads only the metrics table. Everything is Spark SQL.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import let, literal, matching_condition_names
from caseledger.llm.corpus import read_corpus, unwrap_rows, wrap_rows
from caseledger.operators.frames import aggregate, with_columns
from caseledger.workspace import materialize

WINDOW_WORDS = 8

_WHITESPACE = r"\x20\x09-\x0D"
_WORD = literal(f"[^{_WHITESPACE}]+")
_SYMBOL = literal("[#*$%&|<>]")
_FROM_FIRST_LETTER = literal(rf"\p{{L}}[^{_WHITESPACE}]*")
_BULLET = literal(r"^\s*[-*•‣◦]\s")
_LINE_END = r"right(rtrim(' \t\r', line), 3)"

# Maps each rule name to its failure condition. A rule's position determines its bit in stored
# metrics, so add new rules at the end. Most thresholds follow Rae et al., "Scaling Language
# Models: Methods, Analysis & Insights from Training Gopher" (2021), appendix A.
QUALITY_RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_lettered_words": "100 * n_lettered_words < 70 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(QUALITY_RULES)}
BASE_RULES = ("too_few_words", "repeated_passages")


def get_rule_mask(rules: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any ``hard`` rule or more than ``tolerated`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 1

    def __post_init__(self) -> None:
        if unknown := {*self.hard, *self.soft} - set(QUALITY_RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def keeps(self, bits_expr: str = "failure_bits") -> str:
        """Build a SQL predicate that is true when the failure bitmask passes this policy."""
        return (
            f"(({bits_expr}) & {get_rule_mask(self.hard)}) = 0 "
            f"AND bit_count(({bits_expr}) & {get_rule_mask(self.soft)}) <= {self.tolerated}"
        )


# Never change a published version, so past selections stay reproducible from their stored metrics.
BASE_POLICY = QualityPolicy(version=1, hard=BASE_RULES)
CURRENT_POLICY = QualityPolicy(
    version=2,
    hard=(*BASE_RULES, "many_symbols", "few_lettered_words", "odd_word_length"),
    soft=(
        "repeated_lines",
        "mostly_bullets",
        "many_ellipses",
        "few_sentences",
        "too_many_words",
    ),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text metrics and ``failure_bits`` for each row, without a shuffle.

    Words are split on ASCII whitespace, and only lines containing a word are counted. Null text
    has no words. Rows are processed independently, so null ids and duplicate rows pass through.
    """
    metrics = documents.selectExpr("doc_id", _text_metrics())
    return with_columns(metrics, failure_bits=_failure_bits())


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``policy_version`` and the names of the ``failed_rules``."""
    return with_columns(
        metrics,
        base_failed=f"NOT ({BASE_POLICY.keeps()})",
        kept=policy.keeps(),
        policy_version=literal(policy.version),
        failed_rules=_rule_names("failure_bits"),
    )


def drop_low_quality(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return rows that pass the policy, unchanged and including duplicates, without a shuffle."""
    return unwrap_rows(
        wrap_rows(documents, _text_metrics()).filter(policy.keeps(_failure_bits()))
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. Empty input returns no rows.

    ``n_failed`` documents fail the rule, and ``n_kept`` pass the policy. Without the rule,
    ``n_regained`` more would pass, adding ``words_regained`` words. ``implies`` lists the other
    rules failed by every document that fails this one.
    """
    mask_counts = aggregate(
        metrics, ["failure_bits"], n="count(*)", n_words="sum(n_words)"
    )
    ablation_structs = ", ".join(
        f"struct({policy.version} AS policy_version, {literal(rule)} AS rule, {bit}L AS bit, "
        f"{policy.keeps()} AS kept, {policy.keeps(f'failure_bits & ~{bit}L')} AS kept_without)"
        for policy in policies
        for rule, bit in RULE_BITS.items()
    )
    fails_rule = "(failure_bits & bit) != 0"
    is_regained = "kept_without AND NOT kept"
    totals = aggregate(
        mask_counts.selectExpr("*", f"inline(array({ablation_structs}))"),
        ["policy_version", "rule"],
        n_failed=f"sum(IF({fails_rule}, n, 0))",
        n_kept="sum(IF(kept, n, 0))",
        n_regained=f"sum(IF({is_regained}, n, 0))",
        words_regained=f"sum(IF({is_regained}, n_words, 0))",
        implies=f"bit_and(IF({fails_rule}, failure_bits & ~bit, NULL))",
    )
    return with_columns(totals, implies=_rule_names("implies"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and keep decision under the current policy."""
    evaluated = apply_policy(
        materialize(compute_quality_metrics(read_corpus(spark, data_dir)))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def _failure_bits() -> str:
    return " | ".join(
        f"IF({cond}, {RULE_BITS[name]}L, 0L)" for name, cond in QUALITY_RULES.items()
    )


def _rule_names(bits_expr: str) -> str:
    return matching_condition_names(
        {name: f"({bits_expr} & {bit}) != 0" for name, bit in RULE_BITS.items()}
    )


def _text_metrics() -> str:
    """Build all ``text`` metrics as a SQL generator so downstream filters do not recompute them."""
    metric_exprs = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": f"regexp_count(_text, {_SYMBOL})",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": f"IF(size(_words) <= {WINDOW_WORDS}, 0, {_repeated_word_count()})",
        "n_lettered_words": f"regexp_count(_text, {_FROM_FIRST_LETTER})",
        "n_lines": "size(_lines)",
        "n_bullet_lines": f"size(filter(_lines, line -> left(line, 16) RLIKE {_BULLET}))",
        "n_ellipsis_lines": "size(filter(_ends, tail -> tail = '...' OR endswith(tail, '…')))",
        "n_sentence_lines": "size(filter(_ends, tail -> tail RLIKE '[.!?。！？\"”»]$'))",
    }
    fields = ", ".join(
        f"CAST({expr} AS bigint) AS {name}" for name, expr in metric_exprs.items()
    )
    metrics_struct = let(
        f"struct({fields})",
        _text="coalesce(text, '')",
        _words=f"regexp_extract_all(_text, {_WORD}, 0)",
        _lines=rf"filter(split(_text, '\n'), line -> line RLIKE {_WORD})",
        _ends=f"transform(_lines, line -> {_LINE_END})",
    )
    return f"inline(array({metrics_struct}))"


def _repeated_word_count() -> str:
    """Build a SQL expression counting the ``_words`` covered by a repeated n-gram.

    Most texts have no duplicate n-gram hashes and short-circuit. Otherwise, sorting by hash makes
    equal n-grams adjacent, and their words are compared to confirm the match.
    """

    def ngram_at(start: str) -> str:
        return f"slice(_words, {start}, {WINDOW_WORDS})"

    matches_previous = (
        f"i > 0 AND w.hash = _sorted[i - 1].hash "
        f"AND {ngram_at('w.start')} = {ngram_at('_sorted[i - 1].start')}"
    )
    newly_covered = f"least({WINDOW_WORDS}, start - get(_starts, i - 1))"
    covered_count = let(
        f"aggregate(transform(_starts, (start, i) -> {newly_covered}), 0, (sum, n) -> sum + n)",
        _sorted="sort_array(transform(_hashes, (h, i) -> struct(h AS hash, i + 1 AS start)))",
        _again=f"transform(_sorted, (w, i) -> {matches_previous})",
        _starts="sort_array(filter(_sorted, (w, i) -> _again[i] OR get(_again, i + 1)).start)",
    )
    starts = f"sequence(1, size(_words) - {WINDOW_WORDS - 1})"
    return let(
        f"IF(size(array_distinct(_hashes)) = size(_hashes), 0, {covered_count})",
        _hashes=f"transform({starts}, start -> xxhash64({ngram_at('start')}))",
    )

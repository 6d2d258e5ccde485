"""Detect and redact credentials in text using known patterns and Shannon entropy.

Three regexes produce the *base* findings. Every long run of key-like characters is then scanned
with a sliding window for each character class. A run containing a high-entropy window is also
reported, unless the allow-list suppresses it. No shuffle is required.
"""

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, isnull, when

from caseledger.functions.sql import literals
from caseledger.llm.corpus import (
    read_corpus,
    select_texts,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from caseledger.llm.tasks import map_partitions
from caseledger.workspace import distribute_library

MASK = "[SECRET]"

# Base patterns: an assignment to a credential-like name, a cloud access key id, a long hex string.
BASE_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_LENGTH = 6
SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# SECRET_PATTERNS and the character classes are only searched within matches of this pattern.
CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_=-]{20,}")

# Known false positives. A high-entropy run is suppressed if these patterns cover most of it. They
# are matched against the candidate and the ALLOW_CONTEXT characters before it.
ALLOW_LIST = (
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"\bsha(?:1|256|384|512)[-:][A-Za-z0-9+/=]+",  # checksums with an algorithm prefix
    r";base64,[A-Za-z0-9+/=]+",  # embedded files
    r"(?i:(?<![\w+/=-])[\w+/=-]*?(?:example|abcdefgh|01234567)[\w+/=-]*)",  # examples, alphabets
    r"[A-Z/_-][a-z]{3,15}(?![a-z])",  # words in identifiers and paths
    r"(?:[b-df-hj-np-tv-xz]{1,3}[aeiouy]{1,2}){3,}[a-z]{0,2}",  # pronounceable strings
)
ALLOW_CONTEXT = 16
MAX_ALLOWED_SHARE = 0.6


class Finding(NamedTuple):
    """A span in code points, end exclusive. The secret itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of ``alphabet`` characters.

    A run matches if it has a character from each ``required`` set and ``window`` consecutive
    characters with an entropy of at least ``min_bits`` per character.
    """

    kind: str
    alphabet: str
    required: tuple[str, ...]
    window: int
    min_bits: float

    def random_runs(self, text: str, start: int, end: int) -> Iterator[Finding]:
        """Yield a finding for each matching high-entropy run in ``text[start:end]``."""
        for run in re.compile(f"[{self.alphabet}]{{{self.window},}}").finditer(
            text, start, end
        ):
            has_required = all(
                re.search(f"[{charset}]", run[0]) for charset in self.required
            )
            if has_required and any(
                b >= self.min_bits for b in window_entropies(run[0], self.window)
            ):
                yield Finding(self.kind, *run.span(), run.start())


# Narrower alphabets first. About 99% of random windows meet their class's entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_hex", "0-9A-Fa-f", ("0-9", "A-Fa-f"), window=32, min_bits=3.25
    ),
    CharacterClass("entropy_upper", "0-9A-Z", ("0-9", "A-Z"), window=24, min_bits=3.6),
    CharacterClass("entropy_lower", "0-9a-z", ("0-9", "a-z"), window=32, min_bits=3.9),
    CharacterClass(
        "entropy_base64", "0-9A-Za-z+/_=-", ("0-9", "A-Z", "a-z"), 24, min_bits=3.9
    ),
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, in O(1) per step.

    Entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts ``n``, so each
    step only updates the terms for the outgoing and incoming characters.
    """
    terms = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for index, incoming in enumerate(text):
        if index >= window:
            outgoing = text[index - window]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if index >= window - 1:
            yield math.log2(window) - total / window


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using configurable character classes and a false-positive allow-list."""

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, text: str) -> list[Finding]:
        """Return all findings, sorted by start offset and then by kind in definition order.

        Base findings are always reported and may overlap if their kinds differ. A high-entropy run
        is omitted if base findings or a longer run fully cover it.
        """
        findings = [
            Finding("assign", *match.span(), match.start(2))
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= MIN_ASSIGNED_LENGTH
        ]
        candidates = [
            candidate.span() for candidate in CANDIDATE_PATTERN.finditer(text)
        ]
        for (kind, pattern), span in itertools.product(
            SECRET_PATTERNS.items(), candidates
        ):
            findings += [
                Finding(kind, *m.span(), m.start())
                for m in pattern.finditer(text, *span)
            ]
        if candidates:
            findings += self._random_runs(
                text, candidates, _Coverage(len(text), findings)
            )
        kinds = [*BASE_KINDS, *(char_class.kind for char_class in self.classes)]
        return sorted(
            findings, key=lambda finding: (finding.start, kinds.index(finding.kind))
        )

    def redact(self, text: str) -> str:
        """Replace each secret with ``MASK``, merging overlapping secrets into a single mask."""
        parts, cursor = [], 0
        for start, end in sorted((f.value_start, f.end) for f in self.scan(text)):
            if start >= cursor:
                parts += [text[cursor:start], MASK]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _random_runs(
        self, text: str, candidates: list[tuple[int, int]], reported: "_Coverage"
    ) -> Iterator[Finding]:
        allowed = _Coverage(len(text))
        for start, end in candidates:
            runs = [
                run
                for char_class in self.classes
                for run in char_class.random_runs(text, start, end)
            ]
            for pattern in self.allow_list if runs else ():
                for match in re.compile(pattern).finditer(
                    text, max(0, start - ALLOW_CONTEXT), end
                ):
                    allowed.add(*match.span())
            for run in sorted(runs, key=lambda run: run.start - run.end):
                if reported.share(run) < 1 and allowed.share(run) <= MAX_ALLOWED_SHARE:
                    reported.add(run.start, run.end)
                    yield run


class _Coverage:
    """Tracks which character positions are covered by a set of spans."""

    def __init__(self, length: int, findings: Sequence[Finding] = ()) -> None:
        self._marks = bytearray(length)
        for finding in findings:
            self.add(finding.start, finding.end)

    def add(self, start: int, end: int) -> None:
        self._marks[start:end] = b"\1" * (end - start)

    def share(self, finding: Finding) -> float:
        return self._marks.count(1, finding.start, finding.end) / (
            finding.end - finding.start
        )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and the ``findings`` in its full text, without the secret values.

    Null text has no findings. Rows are scanned independently, so null ids and duplicate rows pass
    through.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, scanner.scan(text)) for doc_id, text in rows)

    finding_type = (
        "struct<kind: string, start: bigint, end: bigint, value_start: bigint>"
    )
    return map_partitions(
        select_texts(documents),
        scan_partition,
        f"doc_id bigint, findings array<{finding_type}>",
    )


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Mask secrets in ``text`` and update ``n_chars`` if present, keeping all rows and columns.

    Rows without findings, including those with null text, are unchanged.
    """
    distribute_library(documents.sparkSession)

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        pairs = (
            (text, scanner.redact(text)) for text in map(pa.StringScalar.as_py, texts)
        )
        return pa.array(
            [None if new == old else new for old, new in pairs], pa.string()
        )

    masked = redact_or_null(expr(sanitize_text("row.text")))
    redacted_row = col("row").withField("text", col("masked"))
    if "n_chars" in documents.columns:
        length = F.length("masked").cast(documents.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    row = when(isnull("masked"), col("row")).otherwise(redacted_row)
    return unwrap_rows(
        wrap_rows(documents).withColumn("masked", masked).withColumn("row", row)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's findings as ``kind:start:end``, with base-finding counts and hash."""

    def format_spans(findings: str) -> str:
        spans = f"transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end))"
        return f"array_join({spans}, ',')"

    base_findings = f"filter(findings, f -> f.kind IN ({literals(BASE_KINDS)}))"
    return find_secrets(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{k}'))) AS n_{k}"
            for k in BASE_KINDS
        ),
        f"sha2({format_spans(base_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )

"""Small synthetic documents for tests."""

import os
import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the folder of vocabulary files",
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column and variable names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row kept n_words length start ids serial rank place arc point size component digest masked "
    "payload json _words _salt odd.name`"
).split()


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random words that pass every quality rule."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulmnrstçé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words)) + "."


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, unusual characters, and duplicate texts and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (
            5,
            "Ünï\u00a0côde 😀 \x00 \x1c \u2028 中文 e\u0301 it's <|endoftext|> <s>\r\n\r\n  x\t ",
        ),
        (6, generate_prose(30_000, seed=1)),
        (7, generate_prose(60, seed=2)),
        (8, generate_prose(60, seed=2)),
        (9, generate_prose(80, seed=3)),
        (9, generate_prose(80, seed=3)),
        (None, generate_prose(40, seed=4)),
        (-5, "z" * 3_000),
        (1 << 62, generate_prose(25, seed=5)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (id, text) DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column, which Spark cannot sort or hash, under each conflicting name."""
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr("*", *(f"map('k', 1) AS `{name}`" for name in escaped_names))


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order, preserving nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)

"""Corpus table schemas, and helpers for filtering rows with minimal shuffling of their text."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import quoted, struct_of
from caseledger.llm.key_bitmap import MAX_BITS, KeyBitmap
from caseledger.operators.frames import aggregate
from caseledger.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Broadcasting this many keys (tens of megabytes) is cheaper than shuffling the texts.
MAX_BROADCAST_KEYS = 500_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str) -> str:
    """Make text safe to read in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce(CAST({column} AS string), ''))"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, applying ``sanitize_text`` to the text."""
    return documents.selectExpr(
        "CAST(doc_id AS bigint)", f"{sanitize_text('text')} AS text"
    )


def wrap_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions, and also select ``columns``."""
    return df.selectExpr(f"{struct_of(df.columns)} AS row", *columns)


def unwrap_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Flatten the ``wrap_rows`` struct and append ``columns``, which replace same-named fields."""
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    return df.selectExpr(*(f"row.{quoted(name)}" for name in fields), *columns)


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Run an exact ``semi`` or ``anti`` join against materialized keys, minimizing the shuffle.

    Small key sets are broadcast. For larger ones, a bitmap is broadcast as a prefilter and only
    possible matches are shuffled. If there are more keys than bitmap bits, the prefilter would
    exclude few rows, so a regular shuffle join is used.
    """

    def join_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, keys.columns, how).select(*map(quoted, df.columns))

    n_keys = keys.count()
    if n_keys <= MAX_BROADCAST_KEYS:
        return join_keys(df, keys.hint("broadcast"))
    if n_keys > MAX_BITS:
        return join_keys(df, keys)
    bitmap = KeyBitmap(keys, n_keys)
    joined = join_keys(bitmap.possible(df), keys)
    return joined if how == "semi" else joined.union(bitmap.impossible(df))


def deduplicate_kept_rows(df: DataFrame, keep_flags: DataFrame, key: str) -> DataFrame:
    """Return one row per key marked ``kept`` in ``keep_flags``, which has one row per input row.

    Among rows with the same key, the one whose JSON serialization sorts first is retained. All rows
    with a null key are retained.
    """
    stats = aggregate(
        keep_flags.dropna(subset=key), [key], kept="bool_or(kept)", n_rows="count(*)"
    )
    dropped_or_duplicate_keys = materialize(stats.filter("NOT kept OR n_rows > 1"))
    unique = filter_by_keys(df, dropped_or_duplicate_keys.select(key), "anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("kept").select(key)
    if duplicate_keys.isEmpty():
        return unique
    duplicates = wrap_rows(filter_by_keys(df, duplicate_keys, "semi"), key)
    return unique.union(
        unwrap_rows(aggregate(duplicates, [key], row="min_by(row, to_json(row))"))
    )

"""Key-based deduplication and upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caseledger.functions.sql import literals, quoted, struct_of
from caseledger.operators.frames import aggregate, union_by_name
from caseledger.operators.lookups import can_broadcast
from caseledger.schemas import HISTORY_KEY
from caseledger.session import get_shuffle_partitions

# Count duplicates in buckets much smaller than a partition to catch hot keys before they cause skew.
BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class MergeCounts:
    """Row counts logged for one merge. ``rows_read`` includes both incoming and existing rows."""

    rows_extracted: int
    rows_read: int
    rows_kept: int
    rows_removed: int


def descending(int_expr: str) -> str:
    """Build a descending sort key for an integer. Unlike negation, bitwise NOT cannot overflow."""
    return f"~({int_expr})"


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = HISTORY_KEY,
    order: Sequence[str] = ("line_no",),
    **extra_aggs: str,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row that sorts first by the ``order`` expressions.

    Keys are null-safe and ties are broken by row values, so the result never depends on
    partitioning. ``extra_aggs`` are computed over all rows of a key and replace columns of the same
    name. Partial aggregation removes duplicates before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    sort_keys = [f"{expr} AS _rank_{position}" for position, expr in enumerate(order)]
    first_rows = aggregate(
        df,
        [quoted(key) for key in keys],
        _winner=f"min(struct({', '.join([*sort_keys, *map(quoted, value_columns)])}))",
        **extra_aggs,
    )
    output_columns = dict.fromkeys([*df.columns, *extra_aggs])
    return first_rows.selectExpr(
        *(
            f"_winner.{quoted(name)}" if name in value_columns else quoted(name)
            for name in output_columns
        )
    )


def keep_first_grouped(
    df: DataFrame, group_keys: Sequence[str], row_keys: Sequence[str]
) -> DataFrame:
    """Apply ``keep_first`` by ``group_keys`` and ``row_keys``, partitioned for windows per group.

    The deduplication and the windows share one shuffle, but it includes every duplicate. To keep a
    hot key from overloading a task, a pass over the key columns first finds the buckets of groups
    that are mostly duplicates, and only those are deduplicated in a separate shuffle. The result
    does not depend on which buckets are selected.
    """
    keys = [*group_keys, *row_keys]
    n_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket = f"pmod(xxhash64({struct_of(group_keys)}), {n_buckets})"
    n_keys = f"approx_count_distinct({struct_of(keys)}, 0.1)"
    bucket_stats = aggregate(
        df, [f"{bucket} AS bucket"], n_rows="count(*)", n_keys=n_keys
    )
    # Deduplicating first shuffles retained rows twice, so it only helps above two rows per key.
    if hot_buckets := [
        row.bucket for row in bucket_stats.filter("n_rows > 2 * n_keys").collect()
    ]:
        is_hot = f"{bucket} IN ({literals(hot_buckets)})"
        df = union_by_name(
            [df.filter(f"NOT {is_hot}"), keep_first(df.filter(is_hot), keys)]
        )
    return keep_first(df.repartition(*map(quoted, group_keys)), keys)


def observe_merge_counts(merged: DataFrame, observation: Observation) -> DataFrame:
    """Record ``MergeCounts`` metrics in ``observation`` on the next write, without an extra pass.

    ``merged`` has one row per key with ``n_copies`` and ``n_fresh``, which are dropped. Counting
    after the last shuffle keeps the metrics exact when lost tasks are retried.
    """
    return merged.observe(
        observation,
        F.expr("coalesce(sum(n_fresh), 0) AS rows_extracted"),
        F.expr("coalesce(sum(n_copies), 0) AS rows_read"),
        F.expr("count(*) AS rows_kept"),
        F.expr("coalesce(sum(n_copies - 1), 0) AS rows_removed"),
    ).drop("n_copies", "n_fresh")


def upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per key: the entire incoming row, including nulls, or else the existing row.

    Each input is also deduplicated; if it has a ``line_no``, the lowest is kept and the column is
    dropped. The result has the columns of both inputs, with null where a row's input lacks one.
    """
    return upsert_with_counts(incoming, existing).drop("n_copies", "n_fresh")


def upsert_with_counts(
    incoming: DataFrame, existing: DataFrame, prefer_existing: bool = False
) -> DataFrame:
    """Upsert, adding each key's total (``n_copies``) and incoming (``n_fresh``) row counts.

    With ``prefer_existing``, existing rows take precedence over incoming ones.
    """
    combined = union_by_name(
        [
            existing.selectExpr("*", "true AS _is_old"),
            incoming.selectExpr("*", "false AS _is_old"),
        ]
    )
    order = [
        "NOT _is_old" if prefer_existing else "_is_old",
        *({"line_no"} & set(combined.columns)),
    ]
    merged = keep_first(
        combined, order=order, n_copies="count(*)", n_fresh="count_if(NOT _is_old)"
    )
    return merged.drop("_is_old", "line_no")


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str] = HISTORY_KEY
) -> DataFrame:
    """Return the rows whose key is in ``other``, using null-safe key comparison."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str] = HISTORY_KEY
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe key comparison."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(f"{struct_of(keys)} AS _key")
    if can_broadcast(other_keys):
        other_keys = other_keys.hint("broadcast")
    return df.join(other_keys, F.expr(f"{struct_of(keys)} = _key"), how)

"""Window calculations over ordered sequences with potentially skewed keys.

A standard window sends all rows for a key to one task. ``scan`` splits skewed keys into chunks at
sampled split points and evaluates the window within each chunk. Values carried across chunks, such
as the previous value or the running total, are computed from one summary row per chunk and joined
back. Sampling only affects load balancing: results are exact for any choice of split points. If no
key needs splitting, a standard window is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caseledger.functions.sql import struct_of
from caseledger.operators.frames import (
    aggregate,
    get_row_and_task_counts,
    with_columns,
    estimate_size_bytes,
)
from caseledger.session import get_shuffle_partitions

# Below the minimum chunk size, sequences are not split and tables are not sampled.
# The Spark config setting overrides both the default and the ``min_piece_rows`` argument.
MIN_CHUNK_ROWS_SETTING = "spark.caseledger.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 10_000
TYPICAL_ROW_BYTES = 64

# Approximate cap on the number of split points, which bounds the sample and both broadcasts.
MAX_CHUNKS = 1 << 16
CHUNKS_PER_PARTITION = 4
SAMPLED_ROWS_PER_CHUNK = 20

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowStep:
    """A window calculation defined by SQL expression templates.

    ``window`` computes the result within a chunk. It is also applied to the per-chunk ``summary``
    values to compute each chunk's carry-over value. ``merge`` combines the two results.
    """

    value: str
    window: str
    summary: str
    merge: str


def preceding(value: str) -> WindowStep:
    """Build a step that returns the nearest non-null value from a preceding row."""
    return WindowStep(
        value,
        window="last({value}, true) OVER ({partition} ORDER BY {order} "
        + _PRECEDING_FRAME
        + ")",
        summary="max_by({value}, IF(({value}) IS NULL, NULL, {position}))",
        merge="coalesce({own}, {inherited})",
    )


def following(value: str) -> WindowStep:
    """Build a step that returns the nearest non-null value from a following row."""
    return WindowStep(
        value,
        window="last({value}, true) OVER ({partition} ORDER BY {reverse_order} "
        + _PRECEDING_FRAME
        + ")",
        summary="min_by({value}, IF(({value}) IS NULL, NULL, {position}))",
        merge="coalesce({own}, {inherited})",
    )


def sum_before(value: str) -> WindowStep:
    """Build a step that sums all preceding rows, returning 0 for the first row."""
    return WindowStep(
        value,
        window="coalesce(sum({value}) OVER ({partition} ORDER BY {order} "
        + _PRECEDING_FRAME
        + "), 0)",
        summary="sum({value})",
        merge="{own} + coalesce({inherited}, 0)",
    )


def overall(agg_func: str, value: str) -> WindowStep:
    """Build a step that computes the ``sum``, ``min`` or ``max`` over the whole sequence."""
    return WindowStep(
        value,
        window=agg_func + "({value}) OVER ({partition})",
        summary=agg_func + "({value})",
        merge="coalesce({inherited}, {own})",
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *phases: Mapping[str, WindowStep],
    min_piece_rows: int = DEFAULT_MIN_CHUNK_ROWS,
    size: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add one column per named step, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within each key, and may be null only if every step aggregates the
    whole sequence. Steps can reference columns from earlier phases without reshuffling unsplit
    sequences. ``df`` is read several times, so materialize it if it is expensive to compute.
    Passing ``size``, in the format accepted by ``get_row_and_task_counts``, saves one read.
    """
    split_plan = _find_split_points(df, keys, order_by, min_piece_rows, size)
    if split_plan is None:
        for steps in phases:
            df = with_columns(
                df,
                **{
                    n: _window_expr(s, s.value, keys, order_by)
                    for n, s in steps.items()
                },
            )
        return df
    split_points, max_splits, n_tasks = split_plan
    df = _assign_chunks(df, keys, order_by, split_points, max_splits)
    repartitioned_df = (
        df.repartition(n_tasks, *keys, "_piece", "_is_cut") if n_tasks > 1 else df
    )
    for steps in phases:
        df = repartitioned_df = _scan_chunks(
            df, repartitioned_df, keys, order_by, steps
        )
    return df.drop("_piece", "_is_cut")


def _window_expr(
    step: WindowStep, value: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    return step.window.format(
        value=value,
        partition=f"PARTITION BY {', '.join(keys)}",
        order=", ".join(order_by),
        reverse_order=", ".join(f"{column} DESC" for column in order_by),
    )


def _sort_key(order_by: Sequence[str]) -> str:
    return order_by[0] if len(order_by) == 1 else struct_of(order_by)


def _key_hash(keys: Sequence[str]) -> str:
    """Return the hash expression used to look up a key's split points.

    Collisions are harmless: a key that shares its hash with a skewed key is simply split too.
    """
    return f"xxhash64({', '.join(keys)}) AS _hash"


def _find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_piece_rows: int,
    size: Mapping[str, int] | None,
) -> tuple[DataFrame, int, int] | None:
    """Sample ``df`` to choose split points for skewed keys.

    Returns the sorted split points (``_cuts``) per ``_hash``, the maximum number of split points
    for any hash, and the task count. Returns None if no key needs splitting.
    """
    spark = df.sparkSession
    min_piece_rows = int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(min_piece_rows)))
    if estimate_size_bytes(df) <= min_piece_rows * TYPICAL_ROW_BYTES:
        return None
    n_rows, n_tasks = get_row_and_task_counts(df, size)
    if n_tasks > 1:
        # With wide rows, even a minimum-size chunk can exceed one task's share of the data.
        min_piece_rows = min(min_piece_rows, n_rows // n_tasks + 1)
    n_chunks = min(
        CHUNKS_PER_PARTITION * max(get_shuffle_partitions(spark), n_tasks), MAX_CHUNKS
    )
    rows_per_chunk = max(min_piece_rows, n_rows // n_chunks)
    stride = min(SAMPLED_ROWS_PER_CHUNK, rows_per_chunk)
    sampled_df = (
        df.sample(fraction=stride / rows_per_chunk, seed=0)
        .selectExpr(_key_hash(keys), f"{_sort_key(order_by)} AS position")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _hash ORDER BY position) AS place"
        )
        .filter(f"place >= {stride}")
    )
    chunk_starts = aggregate(
        sampled_df, ["_hash", f"place DIV {stride}"], position="min(position)"
    )
    split_points = aggregate(
        chunk_starts, ["_hash"], _cuts="sort_array(collect_list(position))"
    )
    # Collect the split points to the driver so every use and task retry sees the same values.
    arrow_table = split_points.toArrow()
    if not arrow_table.num_rows:
        return None
    return (
        spark.createDataFrame(arrow_table, split_points.schema),
        max(map(len, arrow_table["_cuts"])),
        n_tasks,
    )


def _assign_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_points: DataFrame,
    max_splits: int,
) -> DataFrame:
    """Assign each row a chunk index (``_piece``) by binary search over its key's split points."""
    df = df.selectExpr("*", _key_hash(keys), "0 AS _piece")
    df = df.join(split_points.hint("broadcast"), "_hash", "left")
    for bit in reversed(range(max_splits.bit_length())):
        stride = 1 << bit
        is_at_or_after_split = (
            f"get(_cuts, _piece + {stride - 1}) <= {_sort_key(order_by)}"
        )
        df = with_columns(
            df, _piece=f"_piece + IF({is_at_or_after_split}, {stride}, 0)"
        )
    return df.selectExpr("*", "_cuts IS NOT NULL AS _is_cut").drop("_cuts", "_hash")


def _scan_chunks(
    df: DataFrame,
    repartitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    """Evaluate one phase within each chunk, then merge in the values carried from other chunks.

    ``repartitioned_df`` holds the same rows as ``df``, partitioned for the window sort. Chunk
    summaries are computed from ``df`` because they do not need that shuffle.
    """
    summary_exprs = {}
    carry_exprs = {}
    local_exprs = {}
    merge_exprs = {}
    for name, step in steps.items():
        carry_col = f"_inherited_{name}"
        summary_exprs[carry_col] = step.summary.format(
            value=step.value, position=_sort_key(order_by)
        )
        carry_exprs[carry_col] = _window_expr(step, carry_col, keys, ["_piece"])
        local_exprs[name] = _window_expr(
            step, step.value, [*keys, "_piece", "_is_cut"], order_by
        )
        merge_exprs[name] = step.merge.format(own=name, inherited=carry_col)

    carry_df = with_columns(
        aggregate(df.filter("_is_cut"), ["_piece", *keys], **summary_exprs),
        **carry_exprs,
    )
    carry_df = carry_df.selectExpr(f"{struct_of(keys)} AS _key", "_piece", *carry_exprs)
    windowed_df = with_columns(repartitioned_df, **local_exprs).selectExpr(
        "*", f"IF(_is_cut, {struct_of(keys)}, NULL) AS _key"
    )
    joined_df = windowed_df.join(carry_df.hint("broadcast"), ["_key", "_piece"], "left")
    return with_columns(joined_df, **merge_exprs).drop("_key", *summary_exprs)

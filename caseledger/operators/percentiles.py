"""Exact percentiles for groups of any size.

Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory, and
sorting would shuffle every row. Instead, a first pass builds a fine-grained histogram to find the
buckets that contain the target ranks. A second pass ranks only the few values in those buckets.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from caseledger.functions.sql import literal, struct_of
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import lookup
from caseledger.operators.sequences import scan, sum_before
from caseledger.workspace import materialize

# Buckets are about 1.5% wide, so values up to a million need fewer than a thousand buckets.
BUCKETS_PER_LOG_UNIT = 64


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    spread_by: str,
    **quantiles: float,
) -> DataFrame:
    """Compute ``n_rows``, the ``mean`` of ``value`` and each ``name=quantile`` column per key.

    A percentile lies at position ``quantile * (n - 1)`` among the sorted non-null values and is
    interpolated linearly. ``df`` is read twice, and ``spread_by`` should identify its rows.
    """
    bucket = f"floor(sign(value) * log1p(abs(value)) * {BUCKETS_PER_LOG_UNIT})"
    bucketed = df.selectExpr(
        *keys, f"{value} AS value", f"{spread_by} AS row_id"
    ).selectExpr("*", f"{bucket} AS band")
    bucket_key = f"{struct_of([*keys, 'band'])} AS cell"
    target_buckets = materialize(
        _find_percentile_buckets(bucketed, keys, quantiles.values()).selectExpr(
            bucket_key, "n_below", "n_values", "n_rows", "mean"
        )
    )
    candidates = lookup(
        bucketed.selectExpr("*", bucket_key),
        target_buckets,
        ["cell"],
        spread_by="row_id",
        how="left_semi",
    )
    value_counts = materialize(
        aggregate(candidates, ["cell", "value"], n="count(value)")
    )
    ranked = scan(value_counts, ["cell"], ["value"], {"n_lower": sum_before("n")})
    return aggregate(
        lookup(ranked, target_buckets, ["cell"], spread_by="value"),
        [f"cell.{key} AS {key}" for key in keys],
        n_rows="max(n_rows)",
        mean="max(mean)",
        **{
            name: _interpolate_percentile(quantile)
            for name, quantile in quantiles.items()
        },
    )


def _percentile_position(quantile: float) -> str:
    return f"({literal(quantile)} * (n_values - 1))"


def _find_percentile_buckets(
    bucketed: DataFrame, keys: Sequence[str], quantiles: Iterable[float]
) -> DataFrame:
    """Return the buckets with a value adjacent to a percentile position, with group statistics."""
    window_spec = f"PARTITION BY {', '.join(keys)}"
    rank_conditions = (
        f"(n_below <= ceil({_percentile_position(quantile)}) AND floor({_percentile_position(quantile)}) < n_below + n)"
        for quantile in quantiles
    )
    return (
        aggregate(
            bucketed,
            [*keys, "band"],
            size="count(*)",
            n="count(value)",
            total="sum(value)",
        )
        .selectExpr(
            "*",
            f"sum(n) OVER ({window_spec} ORDER BY band) - n AS n_below",
            f"sum(n) OVER ({window_spec}) AS n_values",
            f"sum(size) OVER ({window_spec}) AS n_rows",
            f"try_divide(sum(total) OVER ({window_spec}), sum(n) OVER ({window_spec})) AS mean",
        )
        .filter(" OR ".join(["n_values = 0", *rank_conditions]))
    )


def _interpolate_percentile(quantile: float) -> str:
    position = _percentile_position(quantile)
    low = f"max(IF(n_below + n_lower <= floor({position}), value, NULL))"
    high = f"max(IF(n_below + n_lower <= ceil({position}), value, NULL))"
    return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

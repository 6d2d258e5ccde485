"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseledger.functions.sql import quoted
from caseledger.operators.frames import estimate_size_bytes

# Manually maintained tables, such as labels or run requests, do not grow with the data. Up to this
# size they are broadcast regardless of the session's threshold.
MAX_LOOKUP_BYTES = 1 << 20

# A salted join splits each key's rows across the salts and replicates the lookup table per salt.
MIN_SALTS, MAX_SALTS = 2, 8
REPLICATION_BUDGET_BYTES = 256 << 20


def can_broadcast(table: DataFrame, row_bytes: int | None = None) -> bool:
    """Check whether a table is known to be within the session's broadcast threshold.

    Spark's size estimate ignores filters. If the estimate is too large and a fixed ``row_bytes``
    is given, the rows are counted to compute the size instead.
    """
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.match(r"\s*(-?\d+)([bkmgtp]?)", threshold.lower()).groups()
    max_bytes = int(amount) * 1024 ** "bkmgtp".index(unit)
    if estimate_size_bytes(table) <= max_bytes:
        return True
    return (
        row_bytes is not None
        and max_bytes > 0
        and table.count() * row_bytes <= max_bytes
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is within ``MAX_LOOKUP_BYTES``."""
    return (
        table.hint("broadcast")
        if estimate_size_bytes(table) <= MAX_LOOKUP_BYTES
        else table
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    no_larger_than: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows`` to a table that has one row per key; ``how`` is left, inner, semi or anti.

    The table is broadcast if it is within the session's broadcast threshold. Otherwise each key's
    rows are salted by the expression ``spread_by``, which should vary within a key. Adaptive query
    execution (AQE) then splits any partitions that are still skewed, however hot the key. It can
    always do so here, because no downstream step can depend on a partitioning that includes the
    salt. A very large table is therefore not worth replicating more than twice.

    Spark cannot estimate the size of a join result. Pass a stored table as ``no_larger_than`` to
    use its size as an upper bound instead. With ``hashed``, the salted join is a shuffle hash join,
    which holds each task's partition of the table in memory and avoids sorting wide rows.
    """
    size_bound_df = table if no_larger_than is None else no_larger_than
    if can_broadcast(size_bound_df):
        return rows.join(table.hint("broadcast"), list(keys), how)
    max_replicas = REPLICATION_BUDGET_BYTES // max(
        estimate_size_bytes(size_bound_df), 1
    )
    n_salts = min(max(max_replicas, MIN_SALTS), MAX_SALTS)
    salted = rows.selectExpr("*", f"pmod(hash({spread_by}), {n_salts}) AS _salt")
    # With explode, Spark estimates all replicas at about the size of one and may broadcast them.
    # With a cross join, it broadcasts them only if their combined size is within the threshold.
    salt_values = table.sparkSession.range(n_salts, numPartitions=1).selectExpr(
        "INT(id) AS _salt"
    )
    replicated = table.crossJoin(salt_values.hint("broadcast"))
    if hashed:
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_labels(
    rows: DataFrame, labels: DataFrame, *, spread_by: str, **ids: str
) -> DataFrame:
    """Add a label column for each ``name=id expression``, looked up in an (id, label) table."""
    id_column, label_column = map(quoted, labels.columns)
    is_small = estimate_size_bytes(labels) <= MAX_LOOKUP_BYTES
    for name, id_expr in ids.items():
        table = labels.selectExpr(
            f"{id_column} AS _label_id", f"{label_column} AS {quoted(name)}"
        )
        rows = rows.selectExpr("*", f"{id_expr} AS _label_id")
        if is_small:
            rows = rows.join(table.hint("broadcast"), "_label_id", "left")
        else:
            rows = lookup(rows, table, ["_label_id"], spread_by=spread_by)
        rows = rows.drop("_label_id")
    return rows


def filter_by_bounds(
    rows: DataFrame, other: DataFrame, column: str, margin: str = "0"
) -> DataFrame:
    """Keep the rows whose ``column`` is within its min/max in ``other``, extended by ``margin``.

    The bounds are pushed down to the scan, which skips the out-of-range parts of a large table.
    """
    lower_bound = other.selectExpr(f"min({column}) - {margin}").scalar()
    upper_bound = other.selectExpr(f"max({column}) + {margin}").scalar()
    return rows.filter(rows[column].between(lower_bound, upper_bound))

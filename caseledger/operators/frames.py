"""Helpers for common DataFrame operations, taking SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from caseledger.functions.sql import quoted

BLOCK_BYTES = 128 << 20
MIN_BYTES_PER_TASK = 64 << 10

# Target average size of a sort task's input, in uncompressed bytes.
SORT_BYTES_SETTING = "spark.caseledger.sortBytes"
DEFAULT_SORT_BYTES = 32 << 20
BYTES_PER_ROW = 40
BYTES_PER_FIELD = 8

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``keys`` expressions and compute the named aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(*to_aliased_columns(aggregates))


def with_total(df: DataFrame, total_expr: str) -> DataFrame:
    """Add a global aggregate as the column ``total``, without moving all rows to one partition."""
    return df.withColumn("total", df.selectExpr(total_expr).scalar())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (huge if the size is unknown) without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def size_aggregates(df: DataFrame, condition: str = "true") -> dict[str, str]:
    """Build the ``n_rows`` and uncompressed ``n_bytes`` aggregates for rows meeting a condition."""
    length_exprs = (
        f"coalesce(octet_length(STRING({quoted(field.name)})), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    row_bytes = " + ".join(
        [f"{BYTES_PER_ROW + BYTES_PER_FIELD * len(df.columns)}L", *length_exprs]
    )
    return {
        "n_rows": f"count_if({condition})",
        "n_bytes": f"coalesce(sum(IF({condition}, {row_bytes}, 0)), 0)",
    }


def get_row_and_task_counts(
    df: DataFrame, size_stats: Mapping[str, int] | None = None
) -> tuple[int, int]:
    """Return the row count and sort task count: one task if the data fits, else at least one per core.

    Spark coalesces partitions by compressed size, which can put a large but repetitive table in a
    single task. It does not coalesce a repartition with an explicit count. To avoid scanning
    ``df``, pass the ``size_stats`` observed with ``size_aggregates`` when it was written.
    """
    spark = df.sparkSession
    size_stats = (
        size_stats or df.select(to_aliased_columns(size_aggregates(df))).first()
    )
    n_rows = size_stats["n_rows"]
    n_bytes = size_stats["n_bytes"]
    n_tasks = (
        n_bytes // int(spark.conf.get(SORT_BYTES_SETTING, str(DEFAULT_SORT_BYTES))) + 1
    )
    return n_rows, (
        max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 1
    )


def ensure_parallelism(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition an input with few file blocks so expensive per-row work can use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(df)
    n_tasks = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks, id_column)
        if n_tasks > 1 and n_bytes < n_cores * BLOCK_BYTES
        else df
    )


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance before a partitioned write to avoid small files and split skewed partitions."""
    return df.hint("rebalance", partition_column)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

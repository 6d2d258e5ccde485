"""Carrying out a plan that was made from group counts alone, by dealing ranked rows to quotas."""

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caseledger.operators.frames import with_columns
from caseledger.operators.sequences import scan, sum_before

# There are few groups and their sizes differ widely, so even modest ones are ranked in pieces.
MIN_PIECE_ROWS = 100


def create_lookup_table(like: DataFrame, integers: pd.DataFrame) -> DataFrame:
    """Integer columns, whose length the caller's parameters bound, as a table to broadcast."""
    schema = ", ".join(f"{name} bigint" for name in integers.columns)
    rows = pa.Table.from_pandas(integers.astype("int64"), preserve_index=False)
    return like.sparkSession.createDataFrame(rows, schema).hint("broadcast")


def assign_quotas(
    rows: DataFrame, group: str, order: Sequence[str], quotas: pd.DataFrame
) -> DataFrame:
    """Hand each group's rows, by rising ``order``, to the group's quotas as they are listed.

    ``quotas`` has the ``group``, the ``n_rows`` that it takes and further integer columns, which
    each row receives together with its ``place`` in the quota, from 0. A group's quotas must add
    up to its rows. Large groups are ranked by many tasks.
    """
    ends = quotas.groupby(group)["n_rows"].cumsum()
    ranges = quotas.assign(first_rank=ends - quotas["n_rows"]).rename(
        columns={group: "owner"}
    )
    ranked = scan(
        rows, [group], order, {"rank": sum_before("1L")}, min_piece_rows=MIN_PIECE_ROWS
    )
    within = expr(
        f"{group} = owner AND rank >= first_rank AND rank < first_rank + n_rows"
    )
    dealt = with_columns(
        ranked.join(create_lookup_table(rows, ranges), within),
        place="rank - first_rank",
    )
    return dealt.drop("owner", "n_rows", "first_rank", "rank")

"""Expected steps to absorption in an absorbing Markov chain.

The linear system is split into square tiles, of which only the non-empty ones are stored, and
solved by block Gauss-Jordan elimination. That takes one pass per block of states, regardless of
the chain's mixing time. Every trace terminates, so each pivot tile is invertible.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf, posexplode

from caseledger.operators.frames import aggregate, with_columns, union_by_name
from caseledger.operators.lookups import lookup
from caseledger.operators.sequences import scan, sum_before
from caseledger.workspace import materialize, distribute_library

# A tile takes at most 8 MB, and a task deserializes three at a time.
STATES_PER_BLOCK = 1000

# Index of the block column that holds the right-hand side and, after elimination, the solution.
_RHS_BLOCK_INDEX = -1


def compute_steps_to_absorption(
    transitions: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Compute ``n_rows``, ``n_ends`` and the expected remaining ``steps`` for each ``state``.

    ``transitions`` has a count ``n`` per (``state``, ``successor``); a null successor ends a trace.
    """
    distribute_library(transitions.sparkSession)
    transitions = materialize(transitions)
    totals = aggregate(
        transitions,
        ["state"],
        n_rows="sum(n)",
        n_ends="sum(IF(successor IS NULL, n, 0))",
    )
    # Rare states mostly lead to common ones, so eliminating them first reduces fill-in.
    by_frequency = with_columns(totals, chain="0", rarity="-n_rows")
    states = materialize(
        scan(by_frequency, ["chain"], ["rarity", "state"], {"number": sum_before("1L")})
    )
    n_states = states.count()
    block_size = max(min(states_per_block, n_states), 1)

    tiles = _build_tiles(transitions, states, block_size, n_states)
    for pivot in reversed(range(-(-n_states // block_size))):
        tiles = _eliminate_block(materialize(tiles), pivot, block_size)

    @pandas_udf("ARRAY<DOUBLE>")
    def flatten_tiles(tiles: pd.Series) -> pd.Series:
        return pd.Series(
            [_deserialize_tile(tile, block_size).ravel() for tile in tiles]
        )

    solution = tiles.select(
        "i", posexplode(flatten_tiles("tile")).alias("place", "steps")
    )
    solved = states.join(solution, expr(f"number = i * {block_size} + place"))
    return solved.selectExpr(
        "state", "n_rows", "n_ends", "IF(n_ends = n_rows, 0, steps) AS steps"
    )


def _build_tiles(
    transitions: DataFrame, states: DataFrame, block_size: int, n_states: int
) -> DataFrame:
    """Build tiles (``i``, ``j``) of: n_rows * steps - sum(n * successor steps) = n_rows - n_ends."""
    indexed = transitions
    for endpoint, axis, other_endpoint in (
        ("state", "row", "successor"),
        ("successor", "column", "state"),
    ):
        state_indices = states.selectExpr(f"state AS {endpoint}", f"number AS {axis}")
        indexed = lookup(
            indexed, state_indices, [endpoint], spread_by=other_endpoint, how="inner"
        )
    rhs_column = f"{_RHS_BLOCK_INDEX * block_size} AS column"
    matrix_entries = union_by_name(
        [
            indexed.selectExpr("row", "column", "-n AS value"),
            states.selectExpr("number AS row", "number AS column", "n_rows AS value"),
            states.selectExpr("number AS row", rhs_column, "n_rows - n_ends AS value"),
        ]
    )

    def assemble_tile(key: tuple[int, int], entries: pd.DataFrame) -> pd.DataFrame:
        i, j = key
        tile = np.zeros((block_size, 1 if j == _RHS_BLOCK_INDEX else block_size))
        if i == j:
            # Pad the last block with identity rows (isolated states) to keep it invertible.
            np.fill_diagonal(tile, i * block_size + np.arange(block_size) >= n_states)
        np.add.at(
            tile,
            (entries["row"] % block_size, entries["column"] % block_size),
            entries["value"].values,
        )
        return pd.DataFrame({"i": [i], "j": [j], "tile": [_serialize_tile(tile)]})

    tiled_entries = with_columns(
        matrix_entries, i=f"row DIV {block_size}", j=f"column DIV {block_size}"
    )
    return tiled_entries.groupBy("i", "j").applyInPandas(
        assemble_tile, "i BIGINT, j BIGINT, tile BINARY"
    )


def _eliminate_block(tiles: DataFrame, pivot: int, block_size: int) -> DataFrame:
    """Solve the pivot block's equations for its states and substitute into all other equations."""

    @pandas_udf("BINARY")
    def normalize_tiles(pivot_tiles: pd.Series, tiles: pd.Series) -> pd.Series:
        pairs = (
            (_deserialize_tile(a, block_size), _deserialize_tile(b, block_size))
            for a, b in zip(pivot_tiles, tiles)
        )
        return pd.Series([_serialize_tile(np.linalg.solve(*pair)) for pair in pairs])

    def subtract_product(
        tile: bytes | None, factor: bytes | None, solved: bytes | None
    ) -> bytes:
        if factor is None:
            return tile
        product = _deserialize_tile(factor, block_size) @ _deserialize_tile(
            solved, block_size
        )
        return _serialize_tile(
            (0 if tile is None else _deserialize_tile(tile, block_size)) - product
        )

    @pandas_udf("BINARY")
    def update_tiles(
        tiles: pd.Series, factors: pd.Series, solved: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(subtract_product, tiles, factors, solved)))

    pivot_tile = tiles.where(f"i = {pivot} AND j = {pivot}").select("tile").scalar()
    pivot_row = tiles.where(f"i = {pivot} AND j < {pivot}").withColumn(
        "tile", normalize_tiles(pivot_tile, "tile")
    )
    pivot_row = materialize(pivot_row)
    factors = tiles.where(f"i != {pivot} AND j = {pivot}").selectExpr(
        "i", "j AS k", "tile factor"
    )
    solved = pivot_row.selectExpr("i AS k", "j", "tile AS solved")
    # Pair only the indices first, then join the tile data to the tasks that process each pair.
    index_pairs = factors.select("i", "k").join(solved.select("k", "j"), "k")
    operands = index_pairs.join(factors, ["i", "k"]).join(solved, ["k", "j"])
    other_rows = tiles.where(f"i != {pivot} AND j < {pivot}").join(
        operands, ["i", "j"], "full"
    )
    return pivot_row.union(
        other_rows.select("i", "j", update_tiles("tile", "factor", "solved"))
    )


def _serialize_tile(tile: np.ndarray) -> bytes:
    """Serialize a tile to compressed bytes, so sparse tiles stay small throughout the job."""
    return zlib.compress(tile.tobytes(), level=1)


def _deserialize_tile(tile: bytes, block_size: int) -> np.ndarray:
    return np.frombuffer(zlib.decompress(tile)).reshape(block_size, -1)

"""Near-duplicate candidate verification within a tile (one block of documents or a pair of blocks).

Each row in a tile has a ``doc_id``, its known connected ``component``, its ``block`` and its
``signature``. No function in this module returns more rows than it receives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from caseledger.llm.minhash import MinHash


def filter_candidate_rows(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return the rows whose signature is similar to that of a row in another component."""
    is_candidate = np.zeros(tile.num_rows, bool)
    for row, candidates in _iter_candidate_matches(
        tile, tile["component"].to_numpy(), minhash
    ):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def find_spanning_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return minimal (``source``, ``target``) edges connecting components with similar ``text``.

    Each match is verified on the full shingle sets. Connected rows are not compared again.
    """
    shingle_sets = [minhash.shingles(text) for text in tile["text"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(unique_shingles), bool)

    components = tile["component"].to_numpy().copy()
    edges = []
    for row, candidates in _iter_candidate_matches(tile, components, minhash):
        shingle_mask[shingle_sets[row]] = True
        hits = shingle_mask[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        shingle_mask[shingle_sets[row]] = False
        n_shared = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=int
        )
        n_union = sizes[row] + sizes[candidates] - n_shared
        for candidate in candidates[100 * n_shared >= minhash.percent * n_union]:
            if components[candidate] != components[row]:
                low, high = sorted((components[row], components[candidate]))
                components[components == high] = low
                edges.append((high, row))
    return pa.table(
        {
            "source": pa.array([source for source, _ in edges], pa.int64()),
            "target": pa.array([components[row] for _, row in edges], pa.int64()),
        }
    )


def _iter_candidate_matches(
    tile: pa.Table, components: np.ndarray, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, candidates) indices for rows in different components with similar signatures.

    ``components`` is read on every iteration, so in-place merges by the caller take effect.
    """
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(tile.num_rows, -1)
    blocks = tile["block"].to_numpy()
    left_rows = np.flatnonzero(blocks == tile["first_block"][0].as_py())
    right_rows = np.flatnonzero(blocks == tile["second_block"][0].as_py())
    is_single_block = tile["first_block"][0] == tile["second_block"][0]
    for row in left_rows:
        other_rows = right_rows[row + 1 :] if is_single_block else right_rows
        other_rows = other_rows[components[other_rows] != components[row]]
        agreement = (signatures[other_rows] == signatures[row]).sum(
            axis=1, dtype=np.int32
        )
        candidates = other_rows[agreement >= minhash.least_agreement]
        if len(candidates):
            yield row, candidates

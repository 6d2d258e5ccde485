"""Prefix filtering for large groups of candidates that are similar but not near duplicates.

Pages built from one template share many buckets, and comparing all pairs is quadratic. With each
set's shingles sorted by ascending frequency, the first one shared by two near duplicates must be
followed by enough others in both sets to reach the threshold, so it falls in a short prefix of each
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Blocking on prefix
shingles therefore misses no matching pairs and excludes the template's own shingles.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from caseledger.llm.minhash import MinHash
from caseledger.llm.tasks import map_partitions
from caseledger.operators.frames import aggregate, with_columns
from caseledger.operators.lookups import lookup
from caseledger.workspace import materialize


def group_by_rare_shingle(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return candidate groups as ``centre`` (the blocking key), ``doc_id`` and ``side``.

    Any two near duplicates share a group. In a bipartite group they are on opposite sides. In
    other groups ``side`` is null.
    """
    prefixes = materialize(_select_prefix_shingles(texts, minhash))
    size_bounds = aggregate(
        prefixes,
        ["shingle"],
        smallest="min(IF(reach >= size, size, NULL))",
        short_reach="max(IF(reach < size, reach, NULL))",
    )
    prefixes = lookup(
        prefixes, size_bounds, ["shingle"], spread_by="doc_id", no_larger_than=prefixes
    )
    # Sets that can only match a smaller set cannot match each other, so they go on the same side.
    has_candidate = "IF(reach < size, reach >= smallest, size <= short_reach)"
    bipartite = prefixes.filter(has_candidate).selectExpr(
        "~shingle", "doc_id", "bigint(reach < size)"
    )
    all_pairs = prefixes.filter("reach >= size").selectExpr(
        "shingle", "doc_id", "bigint(NULL)"
    )
    return all_pairs.union(bipartite).toDF("centre", "doc_id", "side")


def _select_prefix_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Select each ``shingle`` that could be the rarest one a set shares with a near duplicate.

    ``size`` is the set's size. ``reach`` is the size of the largest other set that could still meet
    the similarity threshold if this is their rarest shared shingle.
    """

    def compute_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, minhash.shingles(text).view(np.int64)) for doc_id, text in rows
        )

    shingle_sets = materialize(
        map_partitions(texts, compute_shingles, "doc_id bigint, shingles array<bigint>")
    )
    postings = with_columns(
        shingle_sets, size="size(shingles)", version="xxhash64(shingles)"
    ).selectExpr("doc_id", "version", "size", "explode(shingles) AS shingle")
    shared_shingles = materialize(
        aggregate(postings, ["shingle"], n_uses="count(*)").filter("n_uses > 1")
    )
    ranked = with_columns(
        lookup(postings, shared_shingles, ["shingle"], spread_by="doc_id", how="inner"),
        most_in_common="row_number() OVER (PARTITION BY doc_id, version ORDER BY -n_uses, shingle)",
    )
    max_size_expr = f"{100 + minhash.percent}L * most_in_common DIV {minhash.percent} - size AS reach"
    prefixes = ranked.filter(f"100L * most_in_common >= {minhash.percent}L * size")
    return prefixes.selectExpr("shingle", "doc_id", "size", max_size_expr)

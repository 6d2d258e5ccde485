"""Assign rows to shards using consistent hashing with bounded loads.

Each shard has many virtual nodes on a ring, and a key maps to the next node clockwise. Once a shard
reaches capacity, further keys overflow to the following nodes. This guarantees balance, and adding
rows or a shard moves few keys. See Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with
Bounded Loads" (2018).

All keys in an *arc*, the hash range between two nodes, share a probe sequence. Overflow is
therefore planned from one count per arc, and Spark assigns each arc's rows to its shard quotas.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from caseledger.functions.sql import quoted
from caseledger.llm.corpus import read_corpus, unwrap_rows, wrap_rows
from caseledger.llm.quotas import assign_quotas
from caseledger.operators.frames import with_columns
from caseledger.workspace import materialize


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring over shards 0 to ``n_shards`` - 1.

    ``slack`` is the fraction by which a shard may exceed the average load. With no slack, row
    counts differ by at most one. More slack keeps more keys on their home shard.
    """

    n_shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack that is not negative"
            )

    @cached_property
    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted ring positions of all virtual nodes, and the shard that owns each."""
        names = (
            f"{s}/{n}" for s in range(self.n_shards) for n in range(self.virtual_nodes)
        )
        hashes = (xxh3_64_intdigest(name.encode()) for name in names)
        positions = np.fromiter(hashes, np.uint64).view(np.int64)
        order = np.argsort(positions)
        return positions[order], order // self.virtual_nodes

    def capacities(self, n_rows: int) -> np.ndarray:
        """Return the maximum row count for each shard."""
        if self.slack:
            return np.full(
                self.n_shards, math.ceil(n_rows * (1 + self.slack) / self.n_shards)
            )
        return n_rows // self.n_shards + (
            np.arange(self.n_shards) < n_rows % self.n_shards
        )

    def route(self, arc_counts: np.ndarray) -> pd.DataFrame:
        """Compute row quotas by arc and shard, with at most two entries per node on average.

        All arcs advance one node at a time. A shard without capacity for all incoming rows accepts
        the same fraction from each arc, which spreads its overflow across many other shards.
        """
        owners = self.nodes[1]
        free_capacity = self.capacities(int(arc_counts.sum()))
        unassigned, allocations = arc_counts.copy(), []
        for hops in range(len(owners)):
            arcs = np.flatnonzero(unassigned)
            if not len(arcs):
                break
            target_shards = owners[(arcs + hops) % len(owners)]
            for shard in np.unique(target_shards[free_capacity[target_shards] > 0]):
                incoming_arcs = arcs[target_shards == shard]
                shares = _apportion(
                    unassigned[incoming_arcs], int(free_capacity[shard])
                )
                unassigned[incoming_arcs] -= shares
                free_capacity[shard] -= shares.sum()
                allocations += [
                    (a, n, shard, owners[a]) for a, n in zip(incoming_arcs, shares) if n
                ]
        quotas = pd.DataFrame(
            allocations, columns=["arc", "n_rows", "shard", "home_shard"], dtype=int
        )
        end_slots = quotas.groupby("shard")["n_rows"].cumsum()
        return quotas.assign(first_slot=end_slots - quotas["n_rows"])


def assign_shards(df: DataFrame, key: str, ring: HashRing) -> DataFrame:
    """Add ``shard``, a contiguous zero-based ``slot`` within it, and the key's ``home_shard``.

    Existing columns with these names are replaced. All others are materialized once and shuffled
    once, so drop unneeded columns first. Null is treated as a regular key. Rows with duplicate keys
    each get a slot, in input order, and overflow like any other rows. Otherwise the result is
    independent of input order and partitioning.
    """
    positions = ring.nodes[0]

    @arrow_udf("bigint")
    def find_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(positions, hashes.to_numpy()) % len(positions))

    hash_expr = f"xxhash64(CAST({quoted(key)} AS string)) AS point"
    hashed = wrap_rows(df, hash_expr, "monotonically_increasing_id() AS serial")
    with_arc = materialize(hashed.withColumn("arc", find_arc("point")))
    counts = with_arc.groupBy("arc").count().toArrow()
    arc_counts = np.zeros(len(positions), np.int64)
    arc_counts[counts["arc"].to_numpy()] = counts["count"].to_numpy()
    assigned = assign_quotas(
        with_arc, "arc", ["point", "serial"], ring.route(arc_counts)
    )
    with_slot = with_columns(
        assigned,
        shard="int(shard)",
        slot="first_slot + place",
        home_shard="int(home_shard)",
    )
    return unwrap_rows(with_slot, "shard", "slot", "home_shard")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard, with a sorted, contiguous slot range in each file."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one.

    ``size`` is the text's byte length plus 8 bytes for the id. ``law`` names the balancing metric.
    ``grown_shard`` is null because, with bounded loads, the key alone does not determine the shard.
    """
    entries = read_corpus(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(CAST(coalesce(text, '') AS binary)) AS text_crc32",
    )
    return assign_shards(entries, "doc_id", HashRing(n_shards)).selectExpr(
        *entries.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def _apportion(requested: np.ndarray, capacity: int) -> np.ndarray:
    """Return ``requested`` if it fits, else proportional integer shares summing to ``capacity``."""
    total = int(requested.sum())
    if total <= capacity:
        return requested
    # Use Python integers because the product of two row counts can overflow 64 bits.
    return np.diff(
        [
            0,
            *(
                cumulative * capacity // total
                for cumulative in np.cumsum(requested).tolist()
            ),
        ]
    )

"""Tests for bounded-load consistent hashing: balance, clockwise overflow and limited reassignment."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm.sharding import (
    HashRing,
    assign_shards,
    document_shards,
    write_shards,
)
from tests.llm.samples import to_sorted_tuples, documents


def assert_balanced_and_gapless(assigned_rows: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list, {shard: [] for shard in range(n_shards)})
    for row in assigned_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert len(slots_by_shard) == n_shards
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots) for slots in slots_by_shard.values()]) <= 1


def get_shard_assignments(keys_df, ring: HashRing) -> dict[int, int]:
    return {row.id: row.shard for row in assign_shards(keys_df, "id", ring).collect()}


def test_assign_shards_gives_unique_slots_and_preserves_columns(spark, rows):
    input_df = documents(spark, rows)
    assigned = assign_shards(
        input_df.selectExpr("*", "'old' AS Shard"), "doc_id", HashRing(5)
    )
    assert assigned.columns == [*input_df.columns, "shard", "slot", "home_shard"]
    assigned = assigned.collect()
    assert to_sorted_tuples(row[:-3] for row in assigned) == to_sorted_tuples(
        input_df.collect()
    )
    assert_balanced_and_gapless(assigned, 5)


def test_skewed_key_overflows_to_other_shards(spark, as_if_large):
    keys_df = spark.range(900).selectExpr("IF(id % 3 = 0, NULL, id) AS id")
    assert_balanced_and_gapless(
        assign_shards(keys_df, "id", HashRing(24)).collect(), 24
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 1 << 40), min_size=12, max_size=12),
    st.sampled_from([0, 0.25]),
)
def test_routing_skips_only_full_shards(rows_per_arc, slack):
    ring = HashRing(4, virtual_nodes=3, slack=slack)
    quotas = ring.route(np.array(rows_per_arc))
    owners = ring.nodes[1].tolist() * 2
    loads = np.bincount(quotas["shard"], quotas["n_rows"], 4)
    assert np.bincount(quotas["arc"], quotas["n_rows"], 12).tolist() == rows_per_arc
    assert (loads <= ring.capacities(sum(rows_per_arc))).all()
    for arc, shard in zip(quotas["arc"], quotas["shard"], strict=True):
        skipped_shards = owners[arc : owners.index(shard, arc)]
        assert (
            loads[skipped_shards] == ring.capacities(sum(rows_per_arc))[skipped_shards]
        ).all()


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    keys_df = spark.range(24_000)
    before = get_shard_assignments(keys_df, HashRing(24))

    def compute_moved_fraction(after: dict[int, int]) -> float:
        return np.mean([after[key] != shard for key, shard in before.items()])

    assert (
        compute_moved_fraction(
            get_shard_assignments(keys_df.repartition(5), HashRing(24))
        )
        == 0
    )
    assert compute_moved_fraction(get_shard_assignments(keys_df, HashRing(25))) < 2 / 25
    assert (
        compute_moved_fraction(get_shard_assignments(spark.range(24_240), HashRing(24)))
        < 0.03
    )


def test_slack_keeps_keys_on_home_shard(spark):
    assigned_df = assign_shards(spark.range(8_000), "id", HashRing(8, slack=0.3))
    assert assigned_df.filter("shard != home_shard").isEmpty()


def test_documents_are_written_by_shard_in_slot_order(
    spark, sample_dir, sample_rows, tmp_path
):
    write_shards(document_shards(spark, sample_dir), str(tmp_path / "shards"))
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert all(np.all(np.diff(file["slot"]) == 1) for file in files)
    sizes = Counter(
        pair for file in files for pair in zip(file["doc_id"], file["size"])
    )
    assert sizes == Counter(
        (doc_id, len(text.encode()) + 8) for doc_id, text in sample_rows
    )

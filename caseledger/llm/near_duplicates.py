"""Near-duplicate document clustering with MinHash LSH.

Documents with identical shingle sets are reduced to one representative. Documents that share an LSH
bucket are candidates, but candidate pairs are never enumerated, because connected components need
only a spanning set of links:

1. Each bucket is assigned to the *candidate group* of its centre, the member with the most bucket
   collisions. A cluster of near duplicates is thus compared in a few groups, not once per band.
2. Each document is compared with its top-ranked centre and one block of that group. This takes
   linear time and connects most of each cluster.
3. In groups that still span several components, documents outside the largest component are
   compared with all others, block by block, so that no candidate is missed. A group with many such
   documents is first split by ``rare_shingles``, which also preserves every link.

Within blocks, signatures are compared first. Texts are fetched only for the documents that pass,
and links are verified on the full shingle sets. The large-star/small-star algorithm then labels the
components.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_128_digest

from caseledger.llm.corpus import filter_by_keys, deduplicate_kept_rows, read_corpus
from caseledger.llm.minhash import MinHash
from caseledger.llm.rare_shingles import group_by_rare_shingle
from caseledger.llm.tasks import map_partitions
from caseledger.llm.tiles import find_spanning_links, filter_candidate_rows
from caseledger.operators.frames import aggregate, with_columns
from caseledger.operators.graphs import connected_components
from caseledger.operators.lookups import lookup
from caseledger.workspace import materialize

# Approximate number of documents per block. Long documents count once per SHINGLES_PER_SLOT.
DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_SLOT = 2048

# Above this many blocks outside its largest component, a group is cheaper to split than to compare.
MAX_OPEN_BLOCKS = 4

_TILE_KEY = ("centre", "first_block", "second_block")


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each component is identified by its lowest id, and that document is kept. Texts that are null or
    have no words are never linked. Rows with a null id are never linked either; they are kept and
    have a null component. Rows that share an id count as one document, with the links of all its
    texts. ``block_documents`` bounds task memory and does not affect the result.
    """
    texts = documents.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(coalesce(text, '') AS binary) AS text"
    )
    sketches = materialize(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_links = materialize(_link_exact_duplicates(valid_sketches))
    representatives = filter_by_keys(
        valid_sketches, exact_links.select("doc_id", "digest"), "anti"
    )

    groups = materialize(_build_candidate_groups(representatives, block_documents))
    candidates = materialize(_select_candidates(texts, groups, minhash))
    components = connected_components(
        _find_verified_links(_build_centre_tiles(groups), candidates, minhash)
    )
    unresolved = _find_unresolved_groups(
        _with_component(groups, components), candidates, minhash
    )
    remaining_links = _find_verified_links(
        _build_remaining_tiles(unresolved), candidates, minhash
    )
    links = remaining_links.union(components).union(
        exact_links.select("doc_id", "original")
    )

    labelled = _with_component(
        sketches.select("doc_id", "n_shingles"), connected_components(links)
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` keeps, deduplicated by id."""
    return deduplicate_kept_rows(
        documents, find_near_duplicates(documents, minhash), "doc_id"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus documents at 80% Jaccard similarity of four-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir), MinHash(shingle_words=4))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the size, digest and LSH buckets of each row's shingle set."""

    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = minhash.shingles(text)
            buckets = minhash.buckets(minhash.minima(shingles))
            yield doc_id, len(shingles), xxh3_128_digest(shingles.tobytes()), buckets

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_partitions(texts, sketch_partition, schema)


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each duplicate to its ``original``, the lowest id with the same shingle set."""
    digests = sketches.select("doc_id", "digest")
    groups = aggregate(
        digests, ["digest"], original="min(doc_id)", n="count(*)"
    ).filter("n > 1")
    duplicates = lookup(
        digests,
        groups,
        ["digest"],
        spread_by="doc_id",
        how="inner",
        no_larger_than=digests,
    )
    return duplicates.filter("doc_id != original").select(
        "doc_id", "digest", "original"
    )


def _build_candidate_groups(sketches: DataFrame, block_documents: int) -> DataFrame:
    """Group documents that share an LSH bucket by the bucket's ``centre``.

    ``mates`` is the centre's collision count. ``load`` is the fraction of a block a member uses.
    """
    banded = sketches.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    shared_buckets = materialize(
        aggregate(banded, ["bucket"], size="count(*)").filter("size > 1")
    )
    members = lookup(
        banded, shared_buckets, ["bucket"], spread_by="doc_id", how="inner"
    ).distinct()
    members = materialize(
        with_columns(members, mates="sum(size - 1) OVER (PARTITION BY doc_id)")
    )
    centres = aggregate(members, ["bucket"], best="max(struct(mates, doc_id))")
    assigned = lookup(
        members, centres, ["bucket"], spread_by="doc_id", no_larger_than=members
    )
    # Decimal sums are order-independent, so a retried task produces the same blocks.
    block_fraction = (
        f"least(1, ceil(n_shingles / {SHINGLES_PER_SLOT}) / {block_documents})"
    )
    load = f"CAST({block_fraction} AS decimal(8, 7)) AS load"
    return assigned.selectExpr(
        "best.doc_id AS centre", "best.mates", "doc_id", load
    ).distinct()


def _select_candidates(
    texts: DataFrame, groups: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``signature`` and ``text`` of each document in a candidate group."""

    def add_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, minhash.signature(text), text)
            for doc_id, text in rows
            if text.strip()
        )

    matched = filter_by_keys(
        texts, groups.select("doc_id").distinct(), "semi"
    ).distinct()
    return map_partitions(
        matched, add_signatures, "doc_id bigint, signature binary, text binary"
    )


def _build_centre_tiles(groups: DataFrame) -> DataFrame:
    """Assign each document to one block of its top-ranked group.

    Each centre is replicated to all blocks of its own group.
    """
    rank_expr = "rank() OVER (PARTITION BY doc_id ORDER BY mates DESC, centre DESC)"
    members = with_columns(groups, choice=rank_expr).filter(
        "choice = 1 OR doc_id = centre"
    )
    sizes = aggregate(members, ["centre"], n_blocks="int(ceil(sum(load)))")
    with_sizes = lookup(
        members, sizes, ["centre"], spread_by="doc_id", no_larger_than=groups
    )
    blocks = "IF(doc_id = centre, sequence(0, n_blocks - 1), array(pmod(hash(doc_id), n_blocks)))"
    assigned = with_sizes.selectExpr("centre", "doc_id", f"explode({blocks}) AS block")
    return with_columns(
        assigned, component="doc_id", first_block="block", second_block="block"
    )


def _find_unresolved_groups(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return groups that span multiple components, splitting oversized ones by rare shingle."""
    groups = materialize(
        _filter_multi_side_groups(with_columns(members, side="component"))
    )
    oversized = groups.filter(f"n_open > {MAX_OPEN_BLOCKS}")
    if oversized.isEmpty():
        return groups
    oversized = materialize(
        aggregate(oversized, ["doc_id", "component"], load="max(load)")
    )
    texts = candidates.join(oversized, "doc_id", "semi").select("doc_id", "text")
    regrouped = group_by_rare_shingle(texts, minhash).join(oversized, "doc_id")
    subgroups = _filter_multi_side_groups(
        with_columns(regrouped, side="coalesce(side, component)")
    )
    return groups.filter(f"n_open <= {MAX_OPEN_BLOCKS}").unionByName(subgroups)


def _filter_multi_side_groups(members: DataFrame) -> DataFrame:
    """Keep groups with more than one ``side``. Members on the same side need no comparison.

    Unless the whole group fits in one block, its largest side is flagged ``is_main`` and occupies
    ``n_main`` blocks. The other sides together occupy ``n_open`` blocks. Groups with identical
    members are deduplicated.
    """
    checksum = "sum(CAST(xxhash64(doc_id, side) AS decimal(20, 0)))"
    sides = aggregate(members, ["centre", "side"], load="sum(load)", checksum=checksum)
    groups = aggregate(
        sides,
        ["centre"],
        checksum="sum(checksum)",
        main="max(struct(load, side)).side",
        n_main="IF(sum(load) <= 1, 0, int(ceil(max(load))))",
        n_open="int(ceil(sum(load) - max(load)))",
    ).filter("n_open > 0")
    distinct = aggregate(
        groups, ["checksum", "main", "n_main", "n_open"], centre="min(centre)"
    )
    joined = lookup(
        members, distinct.drop("checksum"), ["centre"], spread_by="doc_id", how="inner"
    )
    is_main = "n_main > 0 AND side = main AS is_main"
    return joined.selectExpr(
        "centre", "doc_id", "component", "load", is_main, "n_main", "n_open"
    )


def _build_remaining_tiles(unresolved_groups: DataFrame) -> DataFrame:
    """Build tiles covering all member pairs in each group, except pairs within its main side."""
    assigned = with_columns(
        unresolved_groups,
        block="IF(is_main, n_open + pmod(hash(doc_id), n_main), pmod(hash(doc_id), n_open))",
        n_others="IF(is_main, n_open, n_open + n_main)",
    ).selectExpr("*", "explode(sequence(0, n_others - 1)) AS other")
    return with_columns(
        assigned,
        first_block="least(block, other)",
        second_block="greatest(block, other)",
    )


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links between components connected by a near-duplicate pair within a tile."""

    def prefilter(tile: pa.Table) -> pa.Table:
        return filter_candidate_rows(tile, minhash)

    def verify_links(tile: pa.Table) -> pa.Table:
        return find_spanning_links(tile, minhash)

    members = tiles.select(*_TILE_KEY, "block", "component", "doc_id")
    signatures = members.join(candidates.drop("text"), "doc_id")
    filtered = materialize(
        signatures.groupBy(*_TILE_KEY).applyInArrow(prefilter, signatures.schema)
    )
    with_texts = filtered.join(candidates, ["doc_id", "signature"])
    return with_texts.groupBy(*_TILE_KEY).applyInArrow(
        verify_links, "source bigint, target bigint"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_columns(joined, component="coalesce(component, doc_id)")

"""Cluster similar documents, using a similarity method's blocking keys to generate candidates.

1. Documents with identical bags (multisets) are deduplicated into one node, so copies add no further cost.
2. Nodes that share a key form a bucket. Its pivot is the member with the largest total bucket size, which tends to be
   the original of a set of near-duplicates. All buckets of one pivot, and of the lower-ranked pivots in them, form a
   neighbourhood, so a text is shuffled once or twice rather than once per bucket.
3. Neighbourhoods are partitioned into blocks of bounded size. Each block is compared exactly, together with its pivot,
   and emits one edge per node instead of all pairs. This resolves every group of true near-duplicates in linear time.
4. In a multi-block neighbourhood, nodes not yet linked to the pivot must also be compared with the other blocks,
   unless they have too many unique elements to reach the threshold with any node. This is the only superlinear step,
   and it is distributed as one task per pair of blocks.
5. The clusters (similarity classes) are the connected components of the resulting graph.

Nodes that share a key and reach the threshold always end up in one cluster, and no other pair is directly linked
unless it also reaches the threshold.
"""

from collections.abc import Iterator
from itertools import compress, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.llm.arrays import (
    RaggedArray,
    multisets_to_sets,
    hash_combine,
    run_bounds,
)
from clickledger.llm.batches import Columns, map_groups, map_slices
from clickledger.llm.documents import ROW_KEY, hint_large_side, select_texts_with_hash
from clickledger.plans.checkpoints import (
    new_scratch_path,
    settle_sized,
    temporary_tables,
)
from clickledger.plans.components import connected_components
from clickledger.plans.totals import with_group_aggregates
from clickledger.storage import publish_table

# Target number of nodes per block. Blocks hold fewer when bags have more than _NODE_ELEMENTS elements.
BLOCK_NODES = 100
_NODE_ELEMENTS = 2000
_MATRIX_COLUMNS = 4096
_SHARD_ELEMENTS = 250_000
_MULTIPLE_OWNERS = -1


class SimilarityMethod(Protocol):
    """A Jaccard similarity measure over texts, with blocking keys that similar texts share."""

    threshold: float

    def bags(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted element hashes, including duplicates."""

    def keys(self, bags: RaggedArray) -> RaggedArray:
        """Return each bag's distinct blocking keys."""


def similarity_classes(
    docs: DataFrame, method: SimilarityMethod, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Cluster documents by the transitive closure of their similar pairs.

    Returns:
        One row per input row: ``doc_id``; ``class_id``, the cluster's smallest id, null only if all its ids are null;
        ``class_size``; ``kept``, true for exactly one row with that id; and ``text_hash``, which distinguishes rows
        that share an id.
    """
    texts = select_texts_with_hash(docs)

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        bags = method.bags(batch["text"])
        digests = [xxhash.xxh3_128_digest(bag) for bag in bags]
        return {
            "digest": digests,
            "size": bags.sizes,
            "keys": method.keys(bags).as_arrays(),
        }

    signatures = map_slices(
        texts,
        compute_signatures,
        "doc_id BIGINT, text_hash BIGINT, digest BINARY, size BIGINT, keys ARRAY<BIGINT>",
    )
    # Materialise the generated ids to a table so that they stay stable if an executor is lost.
    signatures = settle_sized(
        signatures.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    with temporary_tables():
        clusters = publish_table(
            _compute_classes(signatures, texts, method, block_nodes),
            new_scratch_path(docs.sparkSession, "classes"),
        )
    return signatures.join(clusters, "digest").selectExpr(
        "doc_id",
        "keeper.doc_id AS class_id",
        "class_size",
        "node = keeper.node AS kept",
        "text_hash",
    )


def _compute_classes(
    signatures: DataFrame, texts: DataFrame, method: SimilarityMethod, block_nodes: int
) -> DataFrame:
    """Compute ``keeper`` and ``class_size`` for each bag ``digest``, using its first row as the representative."""
    representatives = settle_sized(
        signatures.groupBy("digest")
        .agg(
            *exprs(
                "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash, node)) AS first",
                "count(*) AS copies",
            )
        )
        .selectExpr("*", "first.node")
    )
    members = _build_neighbourhoods(
        signatures.join(hint_large_side(representatives), "node", "left_semi").select(
            "node", "keys"
        )
    )
    block_results = _compare_within_blocks(
        members, signatures, texts, method, block_nodes
    )
    cross_block_edges = _compare_across_blocks(
        block_results, method.threshold, block_nodes
    )
    edges = (
        block_results.select("node", "root")
        .union(cross_block_edges)
        .filter("node != root")
        .toDF("a", "b")
    )

    labelled = representatives.join(connected_components(edges), "node", "left")
    labelled = settle_sized(
        labelled.selectExpr(
            "digest", "first", "copies", "coalesce(component, node) AS component"
        )
    )
    clusters = with_group_aggregates(
        labelled, ["component"], keeper="min(first)", class_size="sum(copies)"
    )
    return clusters.select("digest", "keeper", "class_size")


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every other ``node`` in the buckets it leads, directly or through their leaders."""
    node_keys = nodes.selectExpr("node", "explode(keys) AS key")
    shared_keys = settle_sized(node_keys.groupBy("key").count().filter("count > 1"))
    rank_exprs = [
        "sum(count) OVER (PARTITION BY node) AS company",
        "bit_xor(key) OVER (PARTITION BY node) AS tie",
    ]
    members = settle_sized(
        node_keys.join(hint_large_side(shared_keys), "key").selectExpr(
            "key", "node", *rank_exprs
        )
    )
    node_leaders = with_group_aggregates(
        members, ["key"], leader="max(struct(company, tie, node))"
    ).select("leader", "node")
    node_leaders = settle_sized(node_leaders.distinct())
    leader_pivots = (
        node_leaders.groupBy("node")
        .agg(*exprs("max(leader).node AS pivot"))
        .toDF("leader", "pivot")
    )
    node_pivots = node_leaders.selectExpr("leader.node AS leader", "node").join(
        settle_sized(leader_pivots), "leader"
    )
    return node_pivots.filter("node != pivot").select("pivot", "node").distinct()


def _block_count_expr(block_nodes: int, condition: str = "true") -> str:
    """Build a SQL aggregate for the number of blocks needed to hold the nodes matching ``condition``."""
    capacity = block_nodes * _NODE_ELEMENTS
    return f"ceil(sum(IF({condition}, least(greatest(size, {_NODE_ELEMENTS}), {capacity}), 0)) / {capacity})"


def _compare_within_blocks(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    method: SimilarityMethod,
    block_nodes: int,
) -> DataFrame:
    """Find each member's component ``root`` within its block: the pivot if connected to it, or itself if isolated.

    Members of multi-block neighbourhoods also carry their ``elements``, to avoid reading the text again, and the
    ``novel`` subset of elements that the pivot lacks.
    """
    members = settle_sized(members.join(nodes.select("node", "size"), "node"))
    assignments = with_group_aggregates(
        members, ["pivot"], blocks=_block_count_expr(block_nodes)
    )
    assignments = settle_sized(
        assignments.selectExpr(
            "pivot",
            "pmod(xxhash64(node), blocks) AS block",
            "blocks > 1 AS split",
            "node",
        )
    )
    pivots = assignments.selectExpr(
        "pivot", "block", "split", "pivot AS node"
    ).distinct()
    block_docs = settle_sized(
        assignments.union(pivots).join(
            nodes.selectExpr("node", f"{ROW_KEY} AS document"), "node"
        )
    )

    def compare_members(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        sets = RaggedArray.of_arrays(batch["elements"])
        is_split = batch["split"].to_numpy(zero_copy_only=False)
        is_novel = np.zeros(len(sets.values), bool)
        for start, end in compress(pairwise(bounds), is_split[bounds[:-1]]):
            block = slice(sets.bounds[start], sets.bounds[end])
            is_novel[block] = ~np.isin(
                sets.values[block], sets.between(start, start + 1).values
            )
        return {
            "root": _roots_by_block(batch, bounds, method.threshold),
            "elements": pc.if_else(is_split, batch["elements"], None),
            "novel": RaggedArray.grouped(
                sets.values[is_novel], sets.owners[is_novel], len(sets)
            ).as_arrays(),
        }

    node_elements = map_slices(
        hint_large_side(block_docs)
        .join(texts.selectExpr(f"{ROW_KEY} AS document", "text"), "document")
        .drop("document"),
        lambda batch: {
            "elements": multisets_to_sets(method.bags(batch["text"])).as_arrays()
        },
        "pivot BIGINT, block BIGINT, split BOOLEAN, node BIGINT, elements ARRAY<BIGINT>",
        skip_repeats=["pivot", "block", "node"],
    )
    # Deduplicate again: if the join was split across tasks, each task can still emit one copy of a duplicate row.
    row_number_expr = (
        "row_number() OVER (PARTITION BY pivot, block, node ORDER BY split) AS copy"
    )
    blocks = (
        node_elements.repartition("pivot", "block")
        .selectExpr("*", row_number_expr)
        .filter("copy = 1")
    )
    blocks = blocks.sortWithinPartitions("pivot", "block", *exprs("node != pivot"))
    schema = "pivot BIGINT, split BOOLEAN, node BIGINT, root BIGINT, elements ARRAY<BIGINT>, novel ARRAY<BIGINT>"
    block_results = map_groups(
        blocks, ["pivot", "block"], compare_members, schema
    ).filter("node != pivot")
    return settle_sized(
        block_results.selectExpr("*", "monotonically_increasing_id() AS member")
    )


def _compare_across_blocks(
    block_results: DataFrame, threshold: float, block_nodes: int
) -> DataFrame:
    """Find cross-block ``(node, root)`` edges involving unmatched (``stray``) members, those not linked to their pivot."""
    multi_block = block_results.filter("split")
    members = multi_block.selectExpr(
        "member", "pivot", "node", "root != pivot AS stray", "size(elements) AS size"
    )
    # A pair needs an overlap of t / (1 + t) times its combined size, and only non-unique elements can overlap.
    relaxed_threshold = threshold - 1e-9
    members = derive(
        members.join(_count_unique_elements(multi_block), "member", "left"),
        common="size - coalesce(unique, 0)",
    )
    members = with_group_aggregates(
        settle_sized(members.filter(f"common >= {relaxed_threshold}D * size")),
        ["pivot"],
        least="min(size)",
    )
    members = settle_sized(
        members.filter(
            f"common >= {relaxed_threshold / (1 + relaxed_threshold)}D * (size + least)"
        )
    )

    # Assign unmatched members to the first blocks, then pair each of those blocks with every other block.
    unmatched_blocks = _block_count_expr(block_nodes, "stray")
    matched_blocks = _block_count_expr(block_nodes, "NOT stray")
    block_expr = (
        "IF(stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), rest))"
    )
    block_pairs = (
        with_group_aggregates(
            members, ["pivot"], strays=unmatched_blocks, rest=matched_blocks
        )
        .filter("strays > 0")
        .join(multi_block.select("member", "elements"), "member")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            "explode(sequence(0, strays - 1 + IF(stray, rest, 0))) AS other",
        )
        .filter("other != block OR strays + rest = 1")
        .selectExpr(
            "pivot",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "node",
            "elements",
        )
    )
    pair_keys = ["pivot", "low", "high"]
    return map_groups(
        block_pairs.repartition(*pair_keys).sortWithinPartitions(*pair_keys, "node"),
        pair_keys,
        lambda batch, bounds: {"root": _roots_by_block(batch, bounds, threshold)},
        "node BIGINT, root BIGINT",
    )


def _count_unique_elements(members: DataFrame) -> DataFrame:
    """Count each ``member``'s ``novel`` elements that are ``unique`` within its neighbourhood.

    Elements are shuffled as arrays to shards of bounded size. Those shared by several members are combined map-side.
    """
    [total_elements] = members.selectExpr("coalesce(sum(size(novel)), 0)").first()
    num_shards = 1 + total_elements // _SHARD_ELEMENTS

    def shard_elements(batch: pa.RecordBatch) -> Columns:
        novel = RaggedArray.of_arrays(batch["novel"])
        elements = hash_combine(
            novel.values.view(np.uint64), batch["pivot"].to_numpy()[novel.owners]
        )
        elements, owners = _find_element_owners(
            elements, batch["member"].to_numpy()[novel.owners]
        )
        shard_ids = (elements >> 32) * np.uint64(num_shards) >> 32
        runs = run_bounds(shard_ids)
        arrays = {
            "elements": RaggedArray(elements, runs).as_arrays(),
            "holders": RaggedArray(owners, runs).as_arrays(),
        }
        return {"shard": shard_ids[runs[:-1]], **arrays}

    def count_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 0), np.int64)
        for batch in batches:
            seen = _find_element_owners(
                *np.hstack(
                    [seen, [batch[name].flatten() for name in ("elements", "holders")]]
                )
            )
        owners, counts = np.unique(
            seen[1][seen[1] != _MULTIPLE_OWNERS], return_counts=True
        )
        yield pa.record_batch({"member": owners, "unique": counts})

    shard_schema = "shard BIGINT, elements ARRAY<BIGINT>, holders ARRAY<BIGINT>"
    return (
        map_slices(
            members.select("pivot", "member", "novel"),
            shard_elements,
            shard_schema,
            slice_bytes=4 * _SHARD_ELEMENTS,
        )
        .groupBy("shard")
        .applyInArrow(count_unique, "member BIGINT, unique BIGINT")
        .groupBy("member")
        .agg(*exprs("sum(unique) AS unique"))
    )


def _find_element_owners(
    elements: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct elements, each with its sole owner or ``_MULTIPLE_OWNERS``."""
    distinct, first_indices, counts = np.unique(
        elements, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _MULTIPLE_OWNERS)


def _roots_by_block(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> pa.Array:
    """Return the first node of each row's connected component within its block."""
    sets = RaggedArray.of_arrays(batch["elements"])
    roots = [
        start + _find_component_roots(sets.between(start, end), threshold)
        for start, end in pairwise(bounds.tolist())
    ]
    return batch["node"].take(np.concatenate(roots))


def _find_component_roots(sets: RaggedArray, threshold: float) -> np.ndarray:
    overlaps = _intersection_sizes(sets)
    adjacency = overlaps / (sets.sizes + sets.sizes[:, None] - overlaps) >= threshold
    roots = np.arange(len(sets))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = np.minimum(roots, min_roots)
        roots = roots[roots]
    return roots


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets using incidence matrix products."""
    order = np.argsort(sets.values)
    owner_counts = np.diff(run_bounds(sets.values[order]))
    is_shared = owner_counts > 1
    columns = np.arange(is_shared.sum()).repeat(owner_counts[is_shared])
    owners_by_element = RaggedArray.grouped(
        sets.owners[order[is_shared.repeat(owner_counts)]], columns, is_shared.sum()
    )
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, len(owners_by_element), _MATRIX_COLUMNS):
        chunk = owners_by_element.between(start, start + _MATRIX_COLUMNS)
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[chunk.owners, chunk.values] = 1
        overlaps += incidence.T @ incidence
    return overlaps

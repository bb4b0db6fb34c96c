"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitwise OR of many unrelated signatures saturates.
The corpus is therefore split into neighbourhoods first, each with its own trees:

1. Prefix filtering: shingles are sorted by document frequency, and two similar sets must share a shingle in their
   prefixes. Most documents have only unique shingles in their prefix and are pruned here.
2. Identical shingle sets are deduplicated to one representative document.
3. Each prefix shingle picks a leader among its documents. A neighbourhood contains all documents that have a shingle
   with the same leader, so a document is shuffled once per leader rather than once per shingle.
4. A dual-tree traversal finds the similarity edges in each neighbourhood. `join_similar` returns all of them, while
   `find_near_duplicates` only searches for enough edges to span each connected component.

A neighbourhood too large for one task is hash-partitioned into blocks, each first joined with itself and the leader.
Blocks are then joined pairwise, unless their set sizes differ too much or both are already in the same component.
No edges are lost, and no step caps its candidates. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    distinct,
    to_list_array,
    lengths_to_parent_indices,
    lengths_to_positions,
)
from reelhouse.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from reelhouse.llm.components import connected_components
from reelhouse.llm.exchange import decode_responses
from reelhouse.llm.frames import (
    join_salted,
    left_join_by_doc_id,
    pack_original_columns,
    salts_in_use,
    store,
    materialize_with_metrics,
    materialize_with_cleanup,
    restore_original_columns,
    with_group_aggregates,
)
from reelhouse.llm.signature_tree import SignatureTree
from reelhouse.llm.words import ngram_hashes
from reelhouse.operators.keyed import top_n_per_key

# Upper bound on the average number of shingles per neighbourhood block. A task holds two blocks.
SHINGLES_PER_TREE = 400_000
# Weight of a set when sizing blocks. The minimum weight also bounds the number of sets per block.
_WEIGHT_EXPR = "greatest(n_shingles, 100)"
# Pads texts that are shorter than one shingle.
_PADDING_HASH = np.uint64(1)
_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, oddity float, prefix array<long>, shared binary"
_EDGE_SCHEMA = "node long, other long"
_PAIR_SCHEMA = "class_id long, other_id long, similarity double"
_IS_MATCHABLE = "doc_id IS NOT NULL AND digest IS NOT NULL"
_MEMBER_COLUMNS = ("leader", "doc_id", "n_shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the shingle length in words (`shingle_words`) and the minimum Jaccard similarity (`threshold`)."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarityJoinResult(NamedTuple):
    """Result of `join_similar`. Documents with identical shingle sets form a class, identified by its smallest id.

    `pairs` has one row per pair of matching classes: `class_id`, the larger `other_id`, and their `similarity`.
    `members` has one row per document: `doc_id`, `n_shingles`, `class_id`, and `n_links` (count of other matching rows).
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tree_shingles: int = SHINGLES_PER_TREE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each input row.

    Text is split on whitespace and ASCII-lowercased. A text shorter than one shingle yields a single shingle. Null or
    blank text yields none and matches nothing. The similarity threshold is inclusive. Rows that share an id belong to
    the same component. Rows with a null id match nothing and have a null component. Other columns are ignored.
    `tree_shingles` and `block_bytes` bound per-task memory and do not affect the result.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        partial(_find_components, docs, similarity, tree_shingles, block_bytes),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one unmodified row per component, keeping the smallest id. All rows with a null id are kept."""
    duplicates = find_near_duplicates(docs, similarity).where("doc_id != component_id")
    packed = pack_original_columns(docs, doc_id=docs["doc_id"].cast("long"))
    unique_by_id = top_n_per_key(
        packed.where("doc_id IS NOT NULL"),
        ["doc_id"],
        [F.hash("original.text")],
        1,
        "rank",
    ).drop("rank")
    return restore_original_columns(
        unique_by_id.join(duplicates, "doc_id", "left_anti").unionByName(
            packed.where("doc_id IS NULL")
        )
    )


def join_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tree_shingles: int = SHINGLES_PER_TREE,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarityJoinResult:
    """Return all matches, as defined by `find_near_duplicates`, as pairs of classes with their exact similarity.

    Identical sets are not expanded into pairs, but the pair count is quadratic in a cluster's distinct texts, so prefer
    components when they suffice. A text without words is a singleton class with no matches. Rows with a null id have no
    class and no matches. Duplicate rows each count. Classes that get the same id from different texts are merged.
    """
    profiles, class_members, shingle_sets = _deduplicate_shingle_sets(
        docs, similarity, block_bytes
    )
    neighbourhoods, has_splits = _build_neighbourhoods(shingle_sets, tree_shingles)
    matches = _find_tile_pairs(
        _route_to_own_blocks(neighbourhoods.where("blocks = 1")),
        shingle_sets,
        similarity,
    )
    if has_splits:
        split_members = neighbourhoods.where("blocks > 1").selectExpr(
            *_MEMBER_COLUMNS, "doc_id AS label"
        )
        matches = matches.union(
            _find_tile_pairs(
                _route_to_block_pairs(split_members, similarity, tree_shingles),
                shingle_sets,
                similarity,
            )
        )
    pairs = store(
        matches.where("class_id < other_id")
        .groupBy("class_id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    unmatchable = profiles.where(~F.expr(_IS_MATCHABLE)).selectExpr(
        "doc_id", "n_shingles", "doc_id AS class_id", "0L AS n_links"
    )
    return SimilarityJoinResult(
        pairs, unmatchable.unionByName(_with_link_counts(store(class_members), pairs))
    )


def _with_link_counts(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `n_links`: the number of other rows in the same class, plus the number of rows in all matching classes."""
    classes = members.groupBy("class_id").agg(
        F.count("*").alias("size"), salts_in_use(["doc_id"])
    )
    directed_edges = pairs.selectExpr(
        "stack(2, class_id, other_id, other_id, class_id) AS (class_id, partner)"
    )
    matched_classes = (
        directed_edges.groupBy("class_id")
        .agg(salts_in_use(["partner"]))
        .join(classes.drop("_salts"), "class_id")
    )
    neighbours_by_class = join_salted(
        directed_edges, matched_classes, ["class_id"], ["partner"]
    ).groupBy(F.col("partner").alias("class_id"))
    class_counts = classes.join(
        neighbours_by_class.agg(F.sum("size").alias("reached")), "class_id", "left"
    )
    link_counts = class_counts.selectExpr(
        "class_id", "_salts", "size - 1 + zeroifnull(reached) AS n_links"
    )
    return join_salted(members, link_counts, ["class_id"], ["doc_id"])


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all document profiles, the `class_id` of each matchable document, and one profile per class."""
    corpus = BlockedCorpus.of(docs, F.lit(True), block_bytes)
    # Truncated keys halve the shuffle size. Collisions are harmless: they only overcount, and do so consistently.
    frequencies = corpus.count(
        partial(_build_frequency_request, similarity), bits_in_shard=32
    )
    profiles = store(
        corpus.apply(partial(_build_profiles, similarity), frequencies, _PROFILE_SCHEMA)
    )

    matchable = profiles.where(_IS_MATCHABLE)
    digests = matchable.select("doc_id", "n_shingles", "digest")
    class_members = with_group_aggregates(
        digests, ["digest"], ["doc_id"], class_id=F.min("doc_id")
    ).drop("digest")
    return (
        profiles,
        class_members,
        store(
            top_n_per_key(matchable, ["digest"], [F.col("doc_id")], 1, "rank").drop(
                "digest", "rank"
            )
        ),
    )


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, tree_shingles: int, block_bytes: int
) -> DataFrame:
    profiles, class_members, shingle_sets = _deduplicate_shingle_sets(
        docs, similarity, block_bytes
    )
    known_edges = class_members.selectExpr("doc_id AS node", "class_id AS other")
    components = _join_neighbourhoods(
        shingle_sets, known_edges, similarity, tree_shingles
    )
    labelled = left_join_by_doc_id(
        profiles.select("doc_id", "n_shingles"),
        components.withColumnRenamed("node", "doc_id"),
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def _build_shingle_sets(
    similarity: SimilarityConfig, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles, and its distinct (document, shingle) pairs as two index arrays."""
    n = similarity.shingle_words
    pad_lengths = np.where(block.lengths > 0, np.maximum(n - block.lengths, 0), 0)
    word_hashes = np.insert(
        block.vocabulary[block.words],
        np.repeat(lengths_to_offsets(block.lengths)[1:], pad_lengths),
        _PADDING_HASH,
    )
    ngrams = ngram_hashes(word_hashes, n)
    doc_indices = lengths_to_parent_indices(block.lengths + pad_lengths)
    within_doc = doc_indices[: len(ngrams)] == doc_indices[n - 1 :]
    shingles, shingle_indices = np.unique(ngrams[within_doc], return_inverse=True)
    pairs = distinct(doc_indices[n - 1 :][within_doc] << 32 | shingle_indices)
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _build_frequency_request(
    similarity: SimilarityConfig, block: Block, _: None
) -> tuple[np.ndarray, list[np.ndarray]]:
    shingles, _, shingle_indices = _build_shingle_sets(similarity, block)
    return shingles, [np.bincount(shingle_indices)]


def _build_profiles(
    similarity: SimilarityConfig, block: Block, answers: pa.Table
) -> pa.Table:
    """Compute each document's shingle count and, for matchable documents, the columns needed by the join.

    These are a digest of the shingle set, the shingles shared with other documents, and the subset in the prefix.
    `oddity` is low when a document's shingles are common, which indicates the centre of a near-duplicate cluster.
    """
    shingles, doc_indices, shingle_indices = _build_shingle_sets(similarity, block)
    doc_frequency = decode_responses(shingles, answers, 1)[0][0]
    n_docs = len(block.lengths)
    threshold = similarity.fraction
    sizes = np.bincount(doc_indices, minlength=n_docs)
    is_shared = doc_frequency[shingle_indices] > 1
    rarity = np.bincount(doc_indices, 1 / doc_frequency[shingle_indices], n_docs) / (
        sizes + 1
    )
    n_shared = np.bincount(doc_indices[is_shared], minlength=n_docs)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)

    offsets = lengths_to_offsets(sizes)
    digests = [None] * n_docs
    for index in np.flatnonzero(prefix_lengths):
        digests[index] = xxhash.xxh3_128_digest(
            shingles[shingle_indices[offsets[index] : offsets[index + 1]]]
        )
    keep_mask = is_shared & (prefix_lengths > 0)[doc_indices]
    shared_lengths = n_shared * (prefix_lengths > 0)
    doc_indices = doc_indices[keep_mask]
    shingle_indices = shingle_indices[keep_mask]
    # The sort is stable, so shingles with equal frequency stay in hash order.
    rarest_first = shingles[
        shingle_indices[np.lexsort((doc_frequency[shingle_indices], doc_indices))]
    ].view(np.int64)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "oddity": rarity.astype(np.float32),
            "prefix": to_list_array(
                prefix_lengths,
                rarest_first[
                    lengths_to_positions(shared_lengths) < prefix_lengths[doc_indices]
                ],
            ),
            "shared": pa.array(
                [
                    hashes.tobytes()
                    for hashes in np.split(
                        rarest_first, lengths_to_offsets(shared_lengths)[1:-1]
                    )
                ],
                pa.binary(),
            ),
        }
    )


def _build_neighbourhoods(
    shingle_sets: DataFrame, tree_shingles: int
) -> tuple[DataFrame, bool]:
    """Return neighbourhood members with their block assignments, and whether any neighbourhood has multiple blocks."""
    postings = shingle_sets.selectExpr(
        "doc_id", "oddity", "n_shingles", "explode(prefix) AS shingle"
    )
    with_leaders = with_group_aggregates(
        postings,
        ["shingle"],
        ["doc_id"],
        "voters > 1",
        voters=F.count("*"),
        best=F.min(F.struct("oddity", "doc_id")),
    )
    members = store(
        with_leaders.selectExpr(
            "best.doc_id AS leader", "doc_id", "n_shingles"
        ).distinct()
    )
    neighbourhoods, metrics = materialize_with_metrics(
        _assign_blocks(members, ["leader"], tree_shingles),
        split=F.expr("count_if(blocks > 1)"),
    )
    return neighbourhoods, metrics["split"] > 0


def _route_to_own_blocks(neighbourhoods: DataFrame) -> DataFrame:
    """Route each member to its own block, and replicate the leader to every block of its neighbourhood."""
    return neighbourhoods.selectExpr(
        *_MEMBER_COLUMNS,
        "doc_id AS label",
        "3 AS side",
        "explode(if(doc_id = leader, sequence(0, blocks - 1), array(block))) AS tile",
    )


def _join_neighbourhoods(
    shingle_sets: DataFrame,
    known_edges: DataFrame,
    similarity: SimilarityConfig,
    tree_shingles: int,
) -> DataFrame:
    """Compute connected components over `known_edges` and all similarity edges between the shingle sets."""
    neighbourhoods, has_splits = _build_neighbourhoods(shingle_sets, tree_shingles)
    components = connected_components(
        known_edges.unionByName(
            _find_tile_edges(
                _route_to_own_blocks(neighbourhoods), shingle_sets, similarity
            )
        )
    )
    if not has_splits:
        return components

    split_members = neighbourhoods.where("blocks > 1").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = store(
        split_members.selectExpr(
            *_MEMBER_COLUMNS, "coalesce(component, doc_id) AS label"
        )
    )
    tile_assignments = _route_to_block_pairs(labelled, similarity, tree_shingles)
    new_edges, metrics = materialize_with_metrics(
        _find_tile_edges(tile_assignments, shingle_sets, similarity), links=F.count("*")
    )
    return (
        connected_components(new_edges.union(components))
        if metrics["links"]
        else components
    )


def _assign_blocks(
    members: DataFrame, keys: list[str], tree_shingles: int
) -> DataFrame:
    """Hash-partition each group, adding the number of `blocks` its total weight requires and each member's `block`."""
    n_blocks = F.expr(f"least(count(*), ceil(sum({_WEIGHT_EXPR}) / {tree_shingles}))")
    with_block_counts = with_group_aggregates(
        members, keys, ["doc_id"], blocks=n_blocks
    )
    return with_block_counts.withColumn(
        "block", F.expr("pmod(xxhash64(leader, doc_id), blocks)")
    )


def _route_to_block_pairs(
    members: DataFrame, similarity: SimilarityConfig, tree_shingles: int
) -> DataFrame:
    """Route each member to the block pairs that may contain a new edge (the top level of the dual-tree traversal).

    Members are bucketed into branches by set size and, for large components, by component. Branches are paired first,
    and a pair's blocks are only joined if it passes the size filter and is not within a single component.
    """
    weighted = with_group_aggregates(
        members, ["leader", "label"], ["doc_id"], weight=F.expr(f"sum({_WEIGHT_EXPR})")
    )
    branch_expr = f"struct(if(4 * weight >= {tree_shingles}, label, NULL) AS crowd, floor(2 * log2(n_shingles)) AS sizes)"
    block_members = store(
        _assign_blocks(
            store(weighted.withColumn("branch", F.expr(branch_expr))),
            ["leader", "branch"],
            tree_shingles,
        )
    )
    branches = store(
        block_members.groupBy("leader", "branch", "blocks").agg(
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            salts_in_use(["doc_id"]),
        )
    )

    numerator, denominator = similarity.fraction.as_integer_ratio()
    branch_pairs = (
        branches.alias("a")
        .join(branches.alias("b"), "leader")
        .where(f"""
        (a.branch.crowd = b.branch.crowd) IS NOT TRUE
        AND {denominator} * least(a.largest, b.largest) >= {numerator} * greatest(a.smallest, b.smallest)
    """)
        .selectExpr(
            "leader",
            "a.branch",
            "a._salts",
            "b.branch AS partner",
            "b.blocks AS partner_blocks",
        )
    )
    block_pairs = join_salted(
        block_members, branch_pairs, ["leader", "branch"], ["doc_id"]
    ).selectExpr(
        *members.columns,
        "struct(branch, block) AS own",
        "explode(transform(sequence(0, partner_blocks - 1), n -> struct(partner AS branch, n AS block))) AS met",
    )
    return block_pairs.selectExpr(
        *members.columns,
        "sort_array(array(own, met)) AS tile",
        "int(own <= met) + 2 * int(own >= met) AS side",
    )


def _find_tile_edges(
    tile_assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build and traverse a signature tree per tile, returning edges between the sets' input `label` values."""
    threshold = similarity.fraction

    def find_edges(tile: pa.Table) -> pa.Table:
        tree, old_labels, _ = _build_tile_tree(tile)
        new_labels = tree.components(threshold, old_labels)
        return pa.table(
            {
                "node": old_labels[old_labels != new_labels],
                "other": new_labels[old_labels != new_labels],
            }
        )

    return _group_by_tile(tile_assignments, shingle_sets).applyInArrow(
        find_edges, _EDGE_SCHEMA
    )


def _find_tile_pairs(
    tile_assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Like `_find_tile_edges`, but return every similar pair. Pairs are streamed out in batches as they are found."""
    threshold = similarity.fraction

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, labels, sizes = _build_tile_tree(pa.Table.from_batches(batches))
        for left, right, overlaps in tree.pairs(threshold):
            yield pa.record_batch(
                {
                    "class_id": np.minimum(labels[left], labels[right]),
                    "other_id": np.maximum(labels[left], labels[right]),
                    "similarity": overlaps / (sizes[left] + sizes[right] - overlaps),
                }
            )

    return _group_by_tile(tile_assignments, shingle_sets).applyInArrow(
        iter_pairs, _PAIR_SCHEMA
    )


def _group_by_tile(tile_assignments: DataFrame, shingle_sets: DataFrame) -> GroupedData:
    with_shingles = tile_assignments.join(
        shingle_sets.select("doc_id", "n_shingles", "shared"), ["doc_id", "n_shingles"]
    )
    return with_shingles.groupBy("leader", "tile")


def _build_tile_tree(tile: pa.Table) -> tuple[SignatureTree, np.ndarray, np.ndarray]:
    """Build a signature tree over a tile's sets, and return it with the label and set size of each leaf."""
    shared = [np.frombuffer(buffer, np.int64) for buffer in tile["shared"].to_pylist()]
    sizes, sides, labels = (
        tile[name].to_numpy() for name in ("n_shingles", "side", "label")
    )
    # Sets of similar size with the same minimum hash tend to be similar, so grouping them gives tight node bounds.
    order = np.lexsort(
        (
            labels,
            sizes,
            [hashes.min() for hashes in shared],
            np.log2(sizes).astype(int),
            sides,
        )
    )
    shared_lengths = np.array([len(shared[index]) for index in order])
    tree = SignatureTree(
        sizes[order],
        shared_lengths,
        np.concatenate([shared[index] for index in order]),
        sides[order],
    )
    return tree, labels[order], sizes[order]

"""Cluster near-duplicates with bottom-k MinHash sketches, verifying each match on the full shingle sets.

1. A document's sketch is the k smallest values of one hash function over its shingles. Documents
   with identical words, by SHA-256, are collapsed to one representative for the remaining steps.
2. Matching documents share most of their sketch values, so they share one of the rarest few. Only
   those are indexed (prefix filtering), so common phrases do not produce long posting lists.
3. Posting lists with the same first document form a candidate pool, whose texts are sent to a tile.
   There the lists give overlaps, the union sketch filters pairs and exact Jaccard similarity verifies them.
4. An oversized pool is hash-partitioned into blocks with two seeds, which connects most of it. Members
   outside its largest component are then compared with every block, unless they have too many unique shingles.

Candidate pairs are never shuffled, and no posting list or pool is truncated.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import sizes_to_offsets
from cohortlens.llm.components import connected_components
from cohortlens.llm.corpus import join_to_documents, select_texts
from cohortlens.llm.sketches import (
    SimilarityConfig,
    split_lowercase_words,
    hash_shingles,
    link_tile,
)
from cohortlens.llm.tasks import Columns, map_groups, map_texts, task_count
from cohortlens.operators.joins import lookup_join
from cohortlens.session import checkpoint

BLOCK_BYTES = 2 << 20

# Per-document overhead added to the text size, which also caps the number of tiny documents in a block.
_DOCUMENT_BYTES = 1024
_SMALL_POOLS_PER_BLOCK = 16


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    unique_ids: bool = False,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest id in its component) and kept for each document.

    ``block_bytes`` limits how much text a task compares at once; it does not affect the result.

    A null or blank text has no shingles and matches nothing. Texts are never truncated. Null and
    duplicate ids are handled by ``corpus.select_texts``, other columns are ignored, and empty
    input returns no rows.
    """
    texts = select_texts(docs, unique_ids)
    sketches = _compute_sketches(texts, config)
    members = _build_candidate_pools(sketches.filter("doc_id = node"), config)
    pool_sizes = checkpoint(members.groupBy("pool").agg(F.sum("weight").alias("load")))
    total_bytes, max_pool_bytes = (
        size or 0 for size in pool_sizes.select(F.sum("load"), F.max("load")).first()
    )
    members = lookup_join(members, pool_sizes, ["pool"], "inner")

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = join_to_documents(
            texts, checkpoint(tiles.distinct()), "inner"
        ).select("tile", "label", "text")
        return map_groups(
            tile_texts, "tile", partial(link_tile, config), "node long, root long"
        )

    num_shared_tiles = max(
        task_count(docs.sparkSession), math.ceil(total_bytes / block_bytes)
    )
    roots = connected_components(
        find_edges(_build_initial_tiles(members, num_shared_tiles, block_bytes))
    )
    if max_pool_bytes > block_bytes:
        large_pool_members = _prune_unmatchable_members(
            texts, members.filter(F.col("load") > block_bytes), config
        )
        labelled = lookup_join(
            large_pool_members, roots.toDF("doc_id", "root"), ["doc_id"]
        )
        labelled = checkpoint(
            labelled.select(
                "pool", "doc_id", "weight", F.coalesce("root", "doc_id").alias("label")
            )
        )
        roots = connected_components(
            roots.unionByName(find_edges(_build_remaining_tiles(labelled, block_bytes)))
        )

    component_id = F.coalesce("root", "node")
    return lookup_join(
        sketches.select("doc_id", "n_shingles", "node"), roots, ["node"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets([len(values) for values in arrays]), np.concatenate(arrays)
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's sketch, and set ``node`` to the smallest doc_id with identical words."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = split_lowercase_words(batch["text"])
        shingle_sets = hash_shingles(words, config.shingle_words)
        bottom_k = _to_list_array(
            [hashes[: config.sketch_size] for hashes in shingle_sets]
        )
        return (
            batch["doc_id"],
            batch["weight"],
            [len(hashes) for hashes in shingle_sets],
            words.digests(),
            bottom_k,
        )

    weighted_texts = texts.withColumn(
        "weight", F.octet_length("text").cast("long") + _DOCUMENT_BYTES
    )
    schema = (
        "doc_id long, weight long, n_shingles long, digest binary, sketch array<long>"
    )
    sketches = checkpoint(map_texts(weighted_texts, sketch_batch, schema))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    duplicates = checkpoint(
        by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return lookup_join(sketches, duplicates, ["digest"]).withColumn(
        "node", F.coalesce("node", "doc_id")
    )


def _summarize_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the length and smallest doc_id of each posting list with at least two documents."""
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("pool")
    )
    return list_stats.filter("length > 1")


def _build_candidate_pools(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return pool, doc_id and weight, such that any two documents with enough sketch overlap share a pool."""
    min_overlap = F.ceil(F.size("sketch") * config.least_agreement / config.sketch_size)
    postings = sketches.select(
        "doc_id",
        "weight",
        min_overlap.alias("needed"),
        F.explode("sketch").alias("value"),
    )
    shared = lookup_join(
        postings,
        checkpoint(_summarize_posting_lists(postings).drop("pool")),
        ["value"],
        "inner",
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "value")))[
        "value"
    ].alias("values")
    candidates = (
        shared.groupBy("doc_id", "weight", "needed")
        .agg(rarest_first)
        .filter("size(values) >= needed")
    )
    # Prefix filter: in both documents, the rarest shared value sorts before all their other shared values.
    prefix = F.slice("values", 1, F.size("values") - F.col("needed") + 1)
    prefix_postings = checkpoint(
        candidates.select("doc_id", "weight", F.explode(prefix).alias("value"))
    )
    pools = checkpoint(_summarize_posting_lists(prefix_postings).drop("length"))
    return checkpoint(
        lookup_join(prefix_postings, pools, ["value"], "inner").drop("value").distinct()
    )


def _assign_block(seed: int, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), num_blocks)


def _build_initial_tiles(
    members: DataFrame, num_shared_tiles: int, block_bytes: int
) -> DataFrame:
    """Assign tiles: small pools share them, single-block pools get one each, and larger pools are split with two seeds."""
    num_blocks = F.ceil(F.col("load") / block_bytes)
    tiles = (
        F.when(
            F.col("load") * _SMALL_POOLS_PER_BLOCK <= block_bytes,
            F.array(F.pmod(F.xxhash64("pool"), num_shared_tiles)),
        )
        .when(num_blocks == 1, F.array(F.xxhash64("pool")))
        .otherwise(
            F.array(
                *(
                    F.xxhash64("pool", F.lit(seed), _assign_block(seed, num_blocks))
                    for seed in (0, 1)
                )
            )
        )
    )
    return members.select(
        "doc_id", F.col("doc_id").alias("label"), F.explode(tiles).alias("tile")
    )


def _prune_unmatchable_members(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold because too many of their shingles are unique."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _to_list_array(
            hash_shingles(split_lowercase_words(batch["text"]), config.shingle_words)
        )

    member_texts = join_to_documents(
        texts, checkpoint(members.select("doc_id").distinct()), "left_semi"
    )
    shingle_sets = map_texts(
        member_texts, shingle_batch, "doc_id long, shingles array<long>"
    )
    postings = shingle_sets.select(
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_stats.filter("holders = 1").groupBy("doc_id", "size").count()
    )
    unmatchable = unique_counts.filter(
        F.col("size") - F.col("count") < F.floor(F.col("size") * config.threshold)
    )
    return lookup_join(
        members, checkpoint(unmatchable.select("doc_id")), ["doc_id"], "left_anti"
    )


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build two-block tiles that pair each member outside its pool's largest component with every other member."""
    components = members.groupBy("pool", "label").agg(F.sum("weight").alias("load"))
    pools = components.groupBy("pool").agg(
        F.max_by("label", F.struct("load", "label")).alias("bulk"),
        F.ceil(F.max("load") / block_bytes).alias("inside"),
        F.ceil((F.sum("load") - F.max("load")) / block_bytes).alias("outside"),
    )
    unresolved = lookup_join(
        members, checkpoint(pools.filter("outside > 0")), ["pool"], "inner"
    )
    n_inside = F.col("inside")
    n_outside = F.col("outside")
    in_largest = F.col("label") == F.col("bulk")
    block = F.when(in_largest, n_outside + _assign_block(0, n_inside)).otherwise(
        _assign_block(0, n_outside)
    )
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(in_largest, n_outside).otherwise(n_outside + n_inside) - 1,
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.xxhash64(
            "pool", F.least(block, other), F.greatest(block, other)
        ),
    )
    return unresolved.select("doc_id", "label", F.explode(tiles).alias("tile"))

"""Exact top-k search by integer inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., "iDistance",
2005). Vectors are range-partitioned on this key into shards of bounded size, which are split into rings.
A query searches its home shard first. The k-th score found there prunes whole shards by the triangle
inequality, and queries are routed to the remaining shards in blocks. Pivot choice affects only performance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrays import to_binary_array, run_offsets
from cohortlens.llm.corpus import bounded_sample, deduplicate_by_key
from cohortlens.llm.rings import NO_SCORE, Annuli, TopKAccumulator, Shard, Sphere
from cohortlens.llm.tasks import Batches, Columns, map_partitions
from cohortlens.operators.joins import sort_merge_join
from cohortlens.operators.reshape import union_all
from cohortlens.session import checkpoint

SAMPLE_ROWS = 8192
SHARD_BYTES = 64 << 20
RING_ROWS = 512
QUERY_BLOCK_ROWS = 512

_SQUARED_NORM_SQL = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
_KMEANS_ITERATIONS = 8
_MAX_BOUNDS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class PivotIndex:
    """The checkpointed rings and a directory with one entry per (shard, pivot) pair.

    Shards are key ranges, so the directory has fewer entries than the number of shards plus pivots.
    """

    rings: DataFrame
    sphere: Sphere
    shards: np.ndarray
    annuli: Annuli


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert vec_id and embedding to vec_id and ``vector``, mapping each component x to the integer floor(scale * x).

    Embeddings that are null or have a null or non-finite component are dropped. Components and
    scores that overflow 64 bits are clamped to that range. Null and duplicate ids are handled by
    ``corpus.deduplicate_by_key``, and other columns are ignored.
    """
    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    scaled = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )
    vectors = deduplicated.select(F.col("vec_id").cast("long"), scaled.alias("vector"))
    return checkpoint(vectors).filter(F.forall("vector", F.isnotnull))


def build_index(
    vectors: DataFrame,
    pivots: int = 64,
    sample_rows: int = SAMPLE_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> PivotIndex:
    """Build an index over ``vectors``, as returned by ``quantise``. Shorter vectors are zero-padded.

    The pivots are k-means centroids of a sample of at most ``sample_rows``. The sort key includes the
    id, so any number of duplicate vectors can be spread across rings and shards.
    """
    spark = vectors.sparkSession
    count, dimensions, max_squared_norm = vectors.selectExpr(
        "count(*)", "max(size(vector))", f"max({_SQUARED_NORM_SQL})"
    ).first()
    dimensions = max(dimensions or 0, 1)
    sample = _to_matrix(
        bounded_sample(vectors, "vec_id", sample_rows)
        .toArrow()["vector"]
        .combine_chunks(),
        dimensions,
    )
    sphere = _fit_pivots(sample, max_squared_norm or 0.0, pivots)

    schema = "pivot int, distance double, vec_id long, vector binary"
    keyed = checkpoint(map_partitions(vectors, partial(_assign_pivots, sphere), schema))
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(count * (4 * dimensions + 8) / shard_bytes),
    )
    sort_key = ("pivot", "distance", "vec_id")
    sorted_vectors = keyed.repartitionByRange(
        num_shards, *sort_key
    ).sortWithinPartitions(*sort_key)
    rings = map_partitions(
        sorted_vectors,
        _split_into_rings,
        "pivot int, inner double, outer double, ids binary, vectors binary",
    )
    rings = checkpoint(rings.withColumn("shard", F.spark_partition_id()))
    directory = (
        rings.groupBy("shard", "pivot")
        .agg(F.min("inner"), F.max("outer"))
        .toArrow()
        .sort_by("shard")
    )
    shard_ids, *annuli = (column.to_numpy() for column in directory.columns)
    return PivotIndex(rings, sphere, shard_ids, Annuli(*annuli))


def top_k(index: PivotIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query: query_id, rank (one-based), vec_id and score.

    ``queries`` are vectors as returned by ``quantise``. The indexed vector with the query's own id is
    excluded, and ties are broken by the smaller vec_id. An empty index or query set returns no rows.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    query_vectors = queries.select(F.col("vec_id").alias("query_id"), "vector")
    home_hits = checkpoint(
        _search_shards(
            index, query_vectors.withColumn("floor", F.lit(NO_SCORE)), k, at_home=True
        )
    )
    min_scores = home_hits.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    other_hits = _search_shards(
        index,
        sort_merge_join(query_vectors, min_scores, ["query_id"], "left"),
        k,
        at_home=False,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        home_hits.union(other_hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``dimensions`` cannot affect a score and are dropped."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _downcast_to_bytes(values: np.ndarray) -> bytes:
    """Serialise integers using the narrowest signed dtype that fits them all."""
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1))
    ).tobytes()


def _fit_pivots(sample: np.ndarray, squared_radius: float, num_pivots: int) -> Sphere:
    sphere = Sphere(squared_radius, np.zeros((1, sample.shape[1] + 1)))
    if not len(sample):
        return sphere
    points = np.random.default_rng(0).permutation(
        np.unique(sphere.lift(sample), axis=0)
    )
    sphere = Sphere(squared_radius, points[:num_pivots])
    for _ in range(_KMEANS_ITERATIONS):
        labels = sphere.distances(points).argmin(axis=1)
        sphere = Sphere(
            squared_radius,
            np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            ),
        )
    return sphere


def _assign_pivots(sphere: Sphere, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        matrix = _to_matrix(batch["vector"], sphere.dimensions)
        distances = sphere.distances(sphere.lift(matrix))
        packed = to_binary_array(
            matrix.ravel(), sphere.dimensions * np.arange(len(batch) + 1)
        )
        yield distances.argmin(axis=1), distances.min(axis=1), batch["vec_id"], packed


def _split_into_rings(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        pivots, distances, ids, vectors = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        offsets = run_offsets(pivots, np.arange(len(batch)) // RING_ROWS)
        first_rows = offsets[:-1]
        last_rows = offsets[1:] - 1
        packed = [
            _downcast_to_bytes(np.frombuffer(b"".join(vectors[slice(*span)]), np.int64))
            for span in pairwise(offsets)
        ]
        yield pivots[first_rows], distances[first_rows], distances[
            last_rows
        ], to_binary_array(ids, offsets), packed


def _search_shards(
    index: PivotIndex, queries: DataFrame, k: int, at_home: bool
) -> DataFrame:
    """Route query blocks to shards and search them. Each task buffers one shard's rings and streams its blocks."""
    route = partial(_route_queries, index.sphere, index.shards, index.annuli, at_home)
    blocks = map_partitions(
        queries, route, "shard int, ids binary, vectors binary, floors binary"
    )
    colocated = union_all([index.rings, blocks]).repartitionById(
        int(index.shards.max(initial=0)) + 1, "shard"
    )
    rings_first = colocated.sortWithinPartitions("shard", F.col("floors").isNotNull())
    return map_partitions(
        rings_first,
        partial(_scan_shards, index.sphere, k),
        "query_id long, vec_id long, score long",
    )


def _route_queries(
    sphere: Sphere, shards: np.ndarray, annuli: Annuli, at_home: bool, batches: Batches
) -> Iterator[Columns]:
    shard_starts = run_offsets(shards)[:-1]
    block_size = min(QUERY_BLOCK_ROWS, _MAX_BOUNDS_PER_CHUNK // max(len(shards), 1) + 1)
    blocks = (
        batch.slice(offset, block_size)
        for batch in batches
        for offset in range(0, len(batch), block_size)
    )
    for block in blocks if len(shards) else ():
        queries = _to_matrix(block["vector"], sphere.dimensions)
        ids = block["query_id"].to_numpy()
        min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
        upper_bounds = sphere.best_scores(queries, annuli)
        distances = sphere.distances(queries)[:, annuli.pivots]
        home_shards = shards[
            np.where(
                distances == distances.min(axis=1, keepdims=True), upper_bounds, -np.inf
            ).argmax(axis=1)
        ]
        should_search = np.logical_or.reduceat(
            upper_bounds >= min_scores[:, None], shard_starts, axis=1
        )
        should_search &= (home_shards[:, None] == shards[shard_starts]) == at_home
        for shard, mask in zip(shards[shard_starts], should_search.T):
            if mask.any():
                yield [shard], [ids[mask].tobytes()], [
                    _downcast_to_bytes(queries[mask])
                ], [min_scores[mask].tobytes()]


def _scan_shards(sphere: Sphere, k: int, batches: Batches) -> Iterator[Columns]:
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        ring_bounds, ring_ids, ring_vectors = [], [], []
        for row in rows:
            ids = np.frombuffer(row["ids"], np.int64)
            itemsize = len(row["vectors"]) // (len(ids) * sphere.dimensions)
            vectors = np.frombuffer(row["vectors"], f"i{itemsize}").reshape(
                len(ids), -1
            )
            if row["floors"] is None:
                ring_bounds.append((row["pivot"], row["inner"], row["outer"]))
                ring_ids.append(ids)
                ring_vectors.append(vectors)
                continue
            accumulator = TopKAccumulator(np.frombuffer(row["floors"], np.int64), k)
            Shard(
                sphere,
                Annuli(*map(np.array, zip(*ring_bounds))),
                ring_ids,
                ring_vectors,
            ).search(ids, vectors, accumulator)
            has_score = accumulator.scores != NO_SCORE
            yield np.repeat(ids, has_score.sum(axis=1)), accumulator.ids[
                has_score
            ], accumulator.scores[has_score]

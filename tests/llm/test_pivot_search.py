import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.pivot_search import build_index, quantise, top_k
from cohortlens.llm.rings import NO_SCORE, Annuli, TopKAccumulator, Shard
from tests.support import assert_same_rows


def create_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(
        {"vector": F.lit("x"), "score": F.lit(1)}
    )


def brute_force_neighbors(rows, is_query, k=10):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    neighbors = []
    for query_id in filter(is_query, vectors):
        scored = [
            (-sum(map(int.__mul__, vectors[query_id], candidate)), vec_id)
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return neighbors


def generate_clustered_vectors(num_vectors):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 8))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(20, size=num_vectors)] + rng.normal(
        scale=0.02, size=(num_vectors, 8)
    )


@pytest.mark.parametrize(
    "shape", ["clusters", "unequal lengths", "a third are copies", "beyond doubles"]
)
def test_top_k_matches_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    points = generate_clustered_vectors(1500)
    if shape == "unequal lengths":
        points = rng.normal(size=points.shape) * rng.lognormal(size=(len(points), 1))
    elif shape == "a third are copies":
        points[::3] = points[0]
    elif shape == "beyond doubles":
        points = points / 100 + 600_000
    rows = list(enumerate(points.tolist(), -700))
    vectors_df = quantise(create_embeddings_df(spark, rows))
    neighbors_df = top_k(
        build_index(vectors_df, pivots=16, sample_rows=300, shard_bytes=5000),
        vectors_df.filter("vec_id % 20 = 0"),
    )
    assert_same_rows(
        neighbors_df, brute_force_neighbors(rows, lambda vec_id: vec_id % 20 == 0)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [2.0]),
        (4, [-1.0, 3.0, 5.0]),
        (5, [2.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
        (10, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantise(
        create_embeddings_df(
            spark, [*valid_rows, *invalid_rows, valid_rows[0], (3, [1.0])]
        )
    )
    assert_same_rows(
        top_k(build_index(vectors_df), vectors_df),
        brute_force_neighbors(valid_rows, lambda vec_id: True),
    )


def test_includes_large_magnitude_vectors_and_saturates_scores_on_int64_overflow(spark):
    vectors_df = quantise(
        create_embeddings_df(
            spark, [(0, [2.0**40]), (1, [1.0]), (2, [1e30]), (3, [-(2.0**40)])]
        )
    )
    neighbors_df = top_k(build_index(vectors_df), vectors_df.filter("vec_id = 0"))
    assert_same_rows(
        neighbors_df, [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**60), (0, 3, 3, 1 - 2**63)]
    )


def test_bounds_prune_most_candidates_on_clustered_vectors(spark):
    points = generate_clustered_vectors(4000)
    index = build_index(
        quantise(create_embeddings_df(spark, list(enumerate(points.tolist()))))
    )
    rings = index.rings.collect()
    annuli = Annuli(
        *(
            np.array([ring[name] for ring in rings])
            for name in ("pivot", "inner", "outer")
        )
    )
    ids = [np.frombuffer(ring.ids, np.int64) for ring in rings]
    shard = Shard(
        index.sphere,
        annuli,
        ids,
        [np.frombuffer(ring.vectors, np.int16).reshape(-1, 8) for ring in rings],
    )
    num_scored = shard.search(
        np.arange(100),
        np.floor(1024 * points[:100]),
        TopKAccumulator(np.full(100, NO_SCORE), 10),
    )
    assert sum(map(len, ids)) == 4000 and num_scored < 0.15 * 100 * 4000


def test_empty_table_and_no_queries(spark):
    empty_df = quantise(create_embeddings_df(spark, []))
    single_vector_df = quantise(create_embeddings_df(spark, [(0, [1.0])]))
    assert (
        top_k(build_index(empty_df), single_vector_df).collect()
        == top_k(build_index(single_vector_df), empty_df).collect()
        == []
    )

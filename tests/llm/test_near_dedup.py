import random

import pyarrow as pa
import pytest

from cohortlens.llm.components import connected_components
from cohortlens.llm.near_dedup import find_near_duplicates
from cohortlens.llm.sketches import SimilarityConfig, split_lowercase_words
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    reference_near_duplicates,
    edge_case_texts,
    generate_random_text,
    reference_connected_components,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, table


def test_handles_edge_case_texts_and_dirty_rows(spark):
    assert_same_rows(
        find_near_duplicates(create_dirty_documents_df(spark, edge_case_texts())),
        reference_near_duplicates(edge_case_texts(), 5, "0.8"),
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(
    spark, without_broadcasts
):
    words = [f"w{i}" for i in range(202)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:172]),
        3: " ".join(words[31:]),
        4: "a b",
        5: "A\nb",
        6: "a b b",
        7: "a",
    }
    expected = [
        (1, 200, 1),
        (2, 170, 1),
        (3, 169, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
    ]
    assert_same_rows(
        find_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(3, 0.85)
        ).drop("kept"),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [12_000, 2_000_000])
def test_large_near_duplicate_cluster_matches_reference_for_any_block_size(
    spark, block_bytes
):
    base_text = generate_random_text(1, 120)
    boilerplate = generate_random_text(2, 60)
    rng = random.Random(0)
    texts = [
        apply_random_edits(base_text, seed, rng.choice([0, 1, 2, 3, 4, 6, 9]))
        for seed in range(200)
    ]
    texts += [
        apply_random_edits(text, seed, 2) for seed, text in enumerate(texts[:80], 500)
    ]
    texts += [
        f"{boilerplate} {generate_random_text(seed % 70, 4 + seed % 30)}"
        for seed in range(100)
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(3, 0.85), block_bytes
    )
    assert_same_rows(result_df, reference_near_duplicates(texts, 3, "0.85"))


def test_ignores_hash_collisions_and_matches_identical_shingle_sets(spark):
    # The first two texts are single words crafted to have the same 64-bit hash.
    texts = {
        1: "p|a\x7f\x14za",
        2: "[\x00\x17\x00[\x00*b",
        3: "la " * 5,
        4: "la " * 9,
        5: " LA\tla la\n\nla la",
    }
    assert len(set(split_lowercase_words(pa.array([texts[1], texts[2]])).hashes())) == 1
    result_df = find_near_duplicates(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result_df, [(1, 1), (2, 2), (3, 3), (4, 3), (5, 3)])


def test_transitive_matches_form_one_component(spark):
    words = generate_random_text(5, 500, 10**6).split()
    starts = random.Random(0).sample(range(0, 400, 8), 50)
    texts = {
        doc_id: " ".join(words[start : start + 100])
        for doc_id, start in enumerate(starts)
    }
    assert {
        row.component_id
        for row in find_near_duplicates(create_documents_df(spark, texts)).collect()
    } == {0}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (5, 5),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    root_by_node = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table(spark, "a bigint, b bigint", edges))
    assert_same_rows(
        components_df,
        [(node, root) for node, root in root_by_node.items() if node != root],
    )


def test_rejects_sketch_size_too_small_for_target_recall():
    assert (
        SimilarityConfig(3, 0.85).least_agreement
        > SimilarityConfig(5, 0.8).least_agreement
        > 16
    )
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, {})).collect() == []

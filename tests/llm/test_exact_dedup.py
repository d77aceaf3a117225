import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import golomb
from cohortlens.llm.exact_dedup import find_exact_duplicates, find_duplicate_candidates
from tests.llm.support import (
    digest,
    create_documents_df,
    edge_case_texts,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows


def reference_exact_dedup(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(doc_ids), len(doc_ids), doc_id == min(doc_ids), digest(text))
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    ]


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 5)))
def test_golomb_code_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_code_length_is_within_two_bits_of_log2_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12


def test_handles_edge_case_texts_and_dirty_rows(spark):
    assert_same_rows(
        find_exact_duplicates(create_dirty_documents_df(spark, edge_case_texts())),
        reference_exact_dedup(edge_case_texts()),
    )


def test_handles_fingerprint_collisions_and_skew_without_broadcasts(
    spark, without_broadcasts
):
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else f"text {doc_id % 700}"
        for doc_id in range(900)
    }
    assert_same_rows(
        find_exact_duplicates(
            create_documents_df(spark, texts, 5), false_suspect_rate=1
        ),
        reference_exact_dedup(texts),
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    digests_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id % 19900), 256)) AS digest"
    )
    candidate_ids = [
        row.doc_id for row in find_duplicate_candidates(digests_df, 1 / 1024).collect()
    ]
    assert {*range(100), *range(19_900, 20_000)} <= set(candidate_ids) and len(
        set(candidate_ids)
    ) == len(candidate_ids) < 260


def test_empty_table_and_invalid_false_positive_rate(spark):
    assert find_exact_duplicates(create_documents_df(spark, {})).collect() == []
    with pytest.raises(ValueError):
        find_duplicate_candidates(create_documents_df(spark, {}), 0)

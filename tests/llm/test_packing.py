from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import jobs
from cohortlens.llm.packing import first_fit, pack_documents
from tests.llm.support import (
    checksum,
    create_documents_df,
    reference_token_ids,
    edge_case_texts,
    generate_random_text,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, read_raw_rows


@given(st.lists(st.integers(1, 12), max_size=70))
def test_first_fit_matches_linear_scan(sizes):
    remaining_capacity = [12] * len(sizes)
    expected = []
    for size in sizes:
        expected.append(
            next(
                bin_index
                for bin_index, available in enumerate(remaining_capacity)
                if available >= size
            )
        )
        remaining_capacity[expected[-1]] -= size
    assert first_fit(sizes, 12) == expected


@pytest.mark.parametrize("capacity", [100, 2048])
def test_every_token_is_packed_exactly_once(spark, capacity):
    docs_df = create_dirty_documents_df(spark, edge_case_texts())
    chunks_by_doc = defaultdict(dict)
    sequences = pack_documents(
        docs_df, jobs.load_word_tokenizer(), capacity, pad_id=7, group_bytes=50_000
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for chunk in sequence.pieces:
            assert (
                chunk.offset == offset
                and chunk.start not in chunks_by_doc[chunk.doc_id]
            )
            chunks_by_doc[chunk.doc_id][chunk.start] = token_ids[
                offset : offset + chunk.length
            ]
            offset += chunk.length
        assert offset == sequence.n_tokens <= capacity
        assert token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [7] * (capacity - offset)
        )
    reassembled = {
        doc_id: [token for start in sorted(chunks) for token in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert reassembled == reference_token_ids(edge_case_texts())


def test_tie_breaking_is_independent_of_partitioning(spark):
    texts = {doc_id: generate_random_text(doc_id % 4, 10) for doc_id in range(60)}
    packed_dfs = [
        pack_documents(
            create_documents_df(spark, texts, num_partitions),
            jobs.load_word_tokenizer(),
            64,
            group_bytes=2000,
        )
        for num_partitions in (1, 5)
    ]
    assert_same_rows(*packed_dfs)


def test_empty_table(spark):
    assert (
        pack_documents(
            create_documents_df(spark, {}), jobs.load_word_tokenizer()
        ).collect()
        == []
    )


def test_sample_corpus_padding_is_under_one_percent(spark, medium_dir):
    tokens_by_doc = reference_token_ids(
        {doc_id: text for doc_id, text, *_ in read_raw_rows(medium_dir, "documents")}
    )
    sequence_lengths = Counter()
    for chunk in jobs.packed_pieces(spark, medium_dir).collect():
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            checksum(token_ids[chunk.start : chunk.start + chunk.length]),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )

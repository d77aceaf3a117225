import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import bpe, jobs
from cohortlens.llm.rank_queue import RankQueue, merge_pairs
from cohortlens.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    digest,
    create_documents_df,
    edge_case_texts,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, read_raw_rows

EDGE_CASE_CHARS = "ab's t1é!.,中😀 \t\n\r\x0b\x1c\x1f\x85\xa0   ​　«“"


def build_tiktoken_encoding(name):
    ranks = bpe.read_ranks(resolve_vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding(jobs.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_vocabulary_path(jobs.BYTE_RANKS_FILE)


@given(
    st.lists(
        st.tuples(st.integers(0, 300_000) | st.integers(62, 66), st.integers(0, 9))
    )
)
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries) and list(queue.drain()) == []


def test_merge_can_create_lower_rank_pair():
    ranks = {b"a": 0, b"b": 1, b"aba": 2, b"ab": 3}
    assert merge_pairs(b"abab", ranks, RankQueue(3)) == [2, 1]


@settings(max_examples=400)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=4))
def test_token_ids_match_tiktoken(library, ranks_path, texts):
    codec = bpe.load_codec(ranks_path)
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [jobs.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_very_long_pre_tokens(name):
    texts = [
        "".join(random.Random(0).choices("etaoinshré", k=60_000)),
        "a" * 30_001,
        " " * 5000,
        "=" * 9999,
    ]
    token_ids = bpe.load_codec(resolve_vocabulary_path(name)).encode(pa.array(texts))
    assert token_ids.to_pylist() == build_tiktoken_encoding(name).encode_ordinary_batch(
        texts
    )


def test_round_trips_all_rows_including_null_and_duplicate_ids(
    spark, library, ranks_path
):
    docs_df = create_dirty_documents_df(spark, edge_case_texts())
    rows = [(row.doc_id, row.text or "") for row in docs_df.collect()]
    encoded_df = bpe.encode_texts(docs_df, ranks_path)
    assert_same_rows(
        encoded_df, [(doc_id, library.encode_ordinary(text)) for doc_id, text in rows]
    )
    assert_same_rows(
        bpe.decode_ids(encoded_df, ranks_path),
        [(doc_id, text.encode()) for doc_id, text in rows],
    )
    assert bpe.round_trip(create_documents_df(spark, {}), ranks_path).collect() == []


def test_decode_treats_null_list_as_empty_and_rejects_invalid_ids(ranks_path):
    codec = bpe.load_codec(ranks_path)
    assert codec.decode(pa.array([None, [0]], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"!",
    ]
    for invalid_ids in ([None], [-1], [10**6]):
        with pytest.raises((ValueError, IndexError)):
            codec.decode(pa.array([invalid_ids], pa.list_(pa.int32())))


def test_sample_corpus_digests_match_tiktoken(spark, small_dir, library):
    encoded = [
        (doc_id, text, library.encode_ordinary(text))
        for doc_id, text, *_ in read_raw_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(jobs.byte_pair_digests(spark, small_dir), expected)

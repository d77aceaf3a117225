import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import arrays, compression, substring_dedup
from cohortlens.llm.substring_dedup import remove_repeats, find_repeated_spans
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    reference_substring_dedup,
    edge_case_texts,
    generate_random_text,
    create_dirty_documents_df,
    words_of,
)
from tests.support import assert_same_rows


def assert_matches_reference(cleaned_rows, texts, window_size):
    actual = [
        (row.doc_id, words_of(row.text), row.n_words, row.n_removed)
        for row in cleaned_rows
    ]
    word_counts = {doc_id: len(words_of(text)) for doc_id, text in texts.items()}
    assert_same_rows(
        actual,
        [
            (
                doc_id,
                retained_words,
                word_counts[doc_id],
                word_counts[doc_id] - len(retained_words),
            )
            for doc_id, retained_words in reference_substring_dedup(
                texts, window_size
            ).items()
        ],
    )


def test_handles_edge_case_texts_and_dirty_rows(spark):
    texts = edge_case_texts()
    cleaned_rows = remove_repeats(create_dirty_documents_df(spark, texts)).collect()
    assert_matches_reference(cleaned_rows, texts, 20)
    assert all(
        row.text == texts[row.doc_id] for row in cleaned_rows if not row.n_removed
    )
    assert all(
        row.fields[name] == "extra"
        for row in cleaned_rows
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_matches_windows_on_original_text_and_preserves_remaining_whitespace(spark):
    docs_df = create_documents_df(
        spark,
        {
            1: "a b c",
            2: "x\n\na\tb c  d\ne ",
            3: "b c d y",
            4: "q q q q q",
            5: "z a b c\n",
        },
    )
    assert_same_rows(
        find_repeated_spans(docs_df, 3), [(2, 1, 4), (3, 0, 3), (4, 1, 5), (5, 1, 4)]
    )
    cleaned_df = remove_repeats(docs_df, 3).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [(1, "a b c"), (2, "x\n\nd\ne "), (3, "y"), (4, "q "), (5, "z ")]
    )


def test_handles_skew_from_frequent_passage_without_broadcasts(
    spark, without_broadcasts
):
    passage = generate_random_text(0, 40)
    texts = {
        doc_id: f"{generate_random_text(doc_id, 25)} {passage if doc_id % 3 == 0 else ''} {generate_random_text(-doc_id, 25, 4000)}"
        for doc_id in range(1, 900)
    }
    docs_df = create_documents_df(spark, texts, 6)
    assert len(substring_dedup._plan_routes(docs_df, 20).heavy_slots)
    assert_matches_reference(remove_repeats(docs_df).collect(), texts, 20)


@given(
    st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=6),
    st.integers(1, 6),
    st.booleans(),
)
def test_chunked_bucket_processing_is_exact_despite_hash_collisions(
    texts, window_size, force_collisions
):
    routing_plan, removed_positions = (
        substring_dedup._RoutingPlan(window_size, 4, np.array([1]), 2),
        set(),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(substring_dedup, "BUCKET_BYTES", 8)
        if force_collisions:
            patch.setattr(arrays, "mix", lambda values: values % 3)
        batches = [
            pa.record_batch({"doc_id": [doc_id], "text": [text]})
            for doc_id, text in enumerate(texts)
        ][::-1]
        column_names = ["bucket", "size", "places", "words", "repeats"]
        shuffle_batches = [
            pa.record_batch(list(map(list, columns)), column_names)
            for batch in batches
            for columns in substring_dedup._partition_super_kmers(routing_plan, [batch])
        ]
        for bucket in range(routing_plan.buckets):
            bucket_batches = [
                shuffle_batch.filter(
                    pa.array(shuffle_batch["bucket"].to_numpy() == bucket)
                )
                for shuffle_batch in shuffle_batches
            ]
            for spans in substring_dedup._find_bucket_repeats(
                window_size, bucket_batches
            ):
                removed_positions |= {
                    (doc_id, position)
                    for doc_id, start, end in zip(*spans)
                    for position in range(start, end)
                }
    retained_words = {
        doc_id: [
            word
            for position, word in enumerate(words_of(text))
            if (doc_id, position) not in removed_positions
        ]
        for doc_id, text in enumerate(texts)
    }
    assert retained_words == reference_substring_dedup(
        dict(enumerate(texts)), window_size
    )


@pytest.mark.parametrize(
    "sample", ["", "la " * 20_000, "x" * 50_000, generate_random_text(0, 9000)], ids=len
)
def test_compression_round_trips_with_any_dictionary(sample):
    dictionary = compression.train_dictionary_from_sample(sample.encode())
    compress = compression.make_compressor(dictionary)
    decompress = compression.make_decompressor(dictionary)
    for payload in (
        b"",
        b"a",
        bytes(range(256)),
        sample.encode(),
        generate_random_text(1, 30).encode(),
    ):
        assert decompress(compress(payload)) == payload


@pytest.mark.parametrize("sample", ["", generate_random_text(0, 9000)], ids=len)
def test_compression_round_trips_payloads_spanning_multiple_blocks_and_windows(sample):
    dictionary = compression.train_dictionary_from_sample(sample.encode())
    compress = compression.make_compressor(dictionary)
    decompress = compression.make_decompressor(dictionary)
    for period in (1000, 1 << 17, 1 << 19, 1 << 20):
        payload = (np.random.default_rng(period).bytes(period) + sample.encode()) * 4
        assert decompress(compress(payload)) == payload


def test_dictionary_compresses_single_string_payloads_nearly_as_well_as_large_ones():
    dictionary = compression.train_dictionary_from_sample(
        generate_random_text(-1, 30_000, 500).encode()
    )
    batch = pa.record_batch(
        {
            "doc_id": range(50),
            "text": [generate_random_text(seed, 200, 500) for seed in range(2, 52)],
        }
    )

    def count_shuffle_bytes(num_buckets: int, dictionary: bytes) -> int:
        routing_plan = substring_dedup._RoutingPlan(
            20, 1, np.zeros(0, np.int64), num_buckets, dictionary
        )
        return sum(
            len(payload)
            for columns in substring_dedup._partition_super_kmers(routing_plan, [batch])
            for payload in columns[3]
        )

    assert count_shuffle_bytes(10**8, dictionary) < min(
        1.5 * count_shuffle_bytes(8, dictionary), 0.7 * count_shuffle_bytes(10**8, b"")
    )


def test_empty_table_and_texts_shorter_than_window(spark):
    assert remove_repeats(create_documents_df(spark, {})).collect() == []
    assert_matches_reference(
        remove_repeats(create_documents_df(spark, {1: None, 2: "a"})).collect(),
        {1: None, 2: "a"},
        20,
    )

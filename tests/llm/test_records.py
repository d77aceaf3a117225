from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cohortlens.llm import jobs, records, tasks, tokenizing
from cohortlens.llm.tokenizing import DocumentTokenizer, resolve_vocabulary_path
from tests.llm.support import (
    as_bytes,
    checksum,
    create_documents_df,
    reference_token_ids,
    edge_case_texts,
    generate_random_text,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, read_raw_rows, settings


@pytest.fixture(scope="module")
def word_library():
    return tokenizers.Tokenizer.from_file(jobs.load_word_tokenizer().path)


def expected_records(tokens_by_doc, transform=as_bytes):
    doc_ids = sorted(tokens_by_doc)
    offsets = accumulate((len(tokens_by_doc[doc_id]) for doc_id in doc_ids), initial=0)
    return [
        (doc_id, offset, len(tokens_by_doc[doc_id]), transform(tokens_by_doc[doc_id]))
        for doc_id, offset in zip(doc_ids, offsets)
    ]


def test_per_word_encoding_matches_full_text_encoding_even_when_cache_is_full(
    monkeypatch,
):
    texts = edge_case_texts()
    expected = [token for ids in reference_token_ids(texts).values() for token in ids]
    for cache_bytes in (tokenizing.CACHE_BYTES, tokenizing.CACHE_BYTES, 0):
        monkeypatch.setattr(tokenizing, "CACHE_BYTES", cache_bytes)
        assert (
            jobs.load_word_tokenizer().encode(pa.array(texts.values()))[0].tolist()
            == expected
        )


@given(st.lists(st.text("aJ's1é\u030c\u0338Σ.,!<~ \n\xa0", max_size=30), max_size=4))
def test_per_word_encoding_handles_combining_marks_accents_and_delimiters(
    word_library, texts
):
    expected = [
        token
        for text in texts
        for token in (*word_library.encode(text, add_special_tokens=False).ids, 1)
    ]
    assert (
        jobs.load_word_tokenizer().encode(pa.array(texts, pa.string()))[0].tolist()
        == expected
    )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        DocumentTokenizer(
            resolve_vocabulary_path("byte_bpe_50k.json"), 1, by_word=True
        ).encode(pa.array(["a b"]))


@given(st.binary(max_size=40), st.data())
def test_decode_frame_detects_corruption_and_truncation(payload, data):
    record = records.encode_frame(payload)
    assert records.decode_frame(record) == payload
    position = data.draw(st.integers(0, len(record) - 1))
    for corrupted in (
        record[:position],
        record[:position] + bytes([record[position] ^ 0x10]) + record[position + 1 :],
    ):
        with pytest.raises(records.CorruptRecord):
            records.decode_frame(corrupted)


def test_edge_case_texts_round_trip_with_sequential_and_shuffled_reads(spark, tmp_path):
    records_dir = str(tmp_path / "token records")
    expected = expected_records(reference_token_ids(edge_case_texts()))
    records.write_records(
        create_dirty_documents_df(spark, edge_case_texts()),
        jobs.load_word_tokenizer(),
        records_dir,
    )
    # Simulate an orphaned partial file left by a task whose executor was lost.
    Path(records_dir, "data", "abandoned.records").write_bytes(b"half a rec")
    assert_same_rows(records.read_records(spark, records_dir), expected)

    shuffled_rows, same_seed_rows, other_seed_rows = (
        records.read_shuffled(spark, records_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert_same_rows(shuffled_rows, expected)
    assert shuffled_rows == same_seed_rows != other_seed_rows
    with pytest.raises(FileExistsError):
        records.write_records(
            create_documents_df(spark, {}), jobs.load_word_tokenizer(), records_dir
        )


def test_writer_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    texts = {
        doc_id: f"text {doc_id}" + " " * (tasks.SLICE_BYTES // 2) for doc_id in range(6)
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        manifest_df = records.write_records(
            create_documents_df(spark, texts),
            jobs.load_word_tokenizer(),
            str(tmp_path),
            file_bytes=1,
        )
    assert manifest_df.count() == 3
    assert_same_rows(
        records.read_records(spark, str(tmp_path)),
        expected_records(reference_token_ids(texts)),
    )


def test_round_trips_32_bit_token_ids_with_full_text_tokenizer(spark, tmp_path):
    texts = {1: generate_random_text(1, 50), 2: None}
    tokenizer = DocumentTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"), 70_000)
    assert (
        tokenizer.id_type().itemsize,
        replace(tokenizer, end_id=1).id_type().itemsize,
    ) == (4, 2)
    records.write_records(create_documents_df(spark, texts), tokenizer, str(tmp_path))
    expected = {
        doc_id: [*ids[:-1], 70_000]
        for doc_id, ids in reference_token_ids(texts, tokenizer.path).items()
    }
    assert_same_rows(
        records.read_records(spark, str(tmp_path)), expected_records(expected)
    )


def test_read_fails_on_truncated_file(spark, tmp_path):
    records.write_records(
        create_documents_df(spark, {1: generate_random_text(1, 50)}),
        jobs.load_word_tokenizer(),
        str(tmp_path),
    )
    (data_file,) = tmp_path.glob("data/*.records")
    data_file.write_bytes(data_file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_records(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert (
        records.write_records(
            create_documents_df(spark, {}), jobs.load_word_tokenizer(), str(tmp_path)
        ).collect()
        == []
    )
    assert records.read_records(spark, str(tmp_path)).collect() == []


def test_sample_corpus_checksums_match_reference(spark, small_dir):
    tokens_by_doc = reference_token_ids(
        {doc_id: text for doc_id, text, *_ in read_raw_rows(small_dir, "documents")}
    )
    assert_same_rows(
        jobs.token_records(spark, small_dir), expected_records(tokens_by_doc, checksum)
    )

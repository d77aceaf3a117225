import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import arrays, tasks
from cohortlens.llm.corpus import join_to_documents, deduplicate_by_key
from cohortlens.llm.words import split_words
from tests.llm.support import create_documents_df, words_of
from tests.support import assert_same_rows, get_physical_plan, table

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\t\n\x00\xa0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert (
        words.strings().to_pylist()
        == words.single_spaced().strings().to_pylist()
        == expected
    )
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(TEXTS_STRATEGY)
def test_single_spaced_collapses_whitespace_between_words(texts):
    words = split_words(pa.array(texts, pa.string())).single_spaced()
    for text, first_word, word_count in zip(texts, words.firsts, words.counts):
        if word_count:
            joined = words.data[
                words.starts[first_word] : words.ends[first_word + word_count - 1]
            ]
            assert joined.tobytes().decode() == " ".join(words_of(text))


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert (
        arrays.sliding_reduce(np.array(values), window_size, np.minimum).tolist()
        == expected
    )


def test_rebatch_splits_by_text_size_and_preserves_rows():
    texts = ["x" * (tasks.SLICE_BYTES // 3), None] * 9
    batches = list(tasks.rebatch_by_text_size([pa.record_batch({"text": texts})]))
    assert (
        len(batches) == 3
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", None),
        (1, None, "z"),
        (2, None, None),
        (None, "c", "y"),
        (3, "d", "p"),
        (3, "d", "q"),
    ]
    deduplicated_df = deduplicate_by_key(
        table(spark, "doc_id bigint, text string, row string", rows)
    )
    assert_same_rows(deduplicated_df, [(1, "b", None), (2, None, None), (3, "d", "q")])


def test_non_broadcast_join_does_not_shuffle_bucketed_documents(
    spark, without_broadcasts, tmp_path
):
    writer = create_documents_df(
        spark, {doc_id: "text" for doc_id in range(50)}
    ).write.bucketBy(8, "doc_id")
    writer.saveAsTable("bucketed_documents", path=str(tmp_path / "documents"))
    joined_df = join_to_documents(
        spark.table("bucketed_documents"), spark.range(9).toDF("doc_id"), "left_semi"
    )
    assert (
        get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1
        and joined_df.count() == 9
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_join_matches_plain_join(spark, without_broadcasts, how):
    docs_df = spark.range(9000).selectExpr(
        "int(id) AS doc_id", "id AS block", "string(id) AS bits"
    )
    right_df = spark.range(-50, 9000, 3).selectExpr("id AS doc_id", "-id AS finding")
    assert_same_rows(
        join_to_documents(docs_df, right_df, how), docs_df.join(right_df, "doc_id", how)
    )

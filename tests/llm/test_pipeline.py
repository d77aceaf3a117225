"""End-to-end tests for the corpus pipeline. All texts and the toxic term are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm.corpus import materialize
from tests.llm.support import (
    as_bytes,
    create_documents_df,
    apply_random_edits,
    reference_token_ids,
    generate_random_text,
    create_dirty_documents_df,
)
from tests.support import table

STORY = generate_random_text(1, 300)
PASSAGE = generate_random_text(2, 55)
TEXTS = {
    1: STORY,
    2: STORY.replace(" ", "\n"),
    3: apply_random_edits(STORY, 0, 2),
    4: f"{generate_random_text(3, 200)}\n\n{PASSAGE}",
    5: f"{PASSAGE} {generate_random_text(4, 200)}",
    6: PASSAGE,
    7: None,
    8: "",
    9: f"zorg {generate_random_text(5, 100)}",
    10: generate_random_text(5, 100),
    11: generate_random_text(6, 5000),
    **{
        doc_id: generate_random_text(doc_id, 40) + " zorg" * (doc_id % 2)
        for doc_id in range(100, 140)
    },
}


def write_data_dir(data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(docs_df.sparkSession, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    docs_df = create_dirty_documents_df(spark, TEXTS).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    data_dir = write_data_dir(
        tmp_path, docs_df, [(doc_id, doc_id % 2) for doc_id in range(100, 140)]
    )
    input_dtypes = docs_df.dtypes
    remaining_texts = dict(TEXTS)
    for (stage_name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{9, *range(101, 140, 2)}, {2, 8}, {3}, {6}]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), stage_name)
        remaining_texts = {
            doc_id: text
            for doc_id, text in remaining_texts.items()
            if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == input_dtypes and sorted(
            row.doc_id for row in docs_df.collect()
        ) == sorted(remaining_texts)

    remaining_texts[5] = generate_random_text(4, 200)
    expected = {
        doc_id: (text, text and len(text), "extra")
        for doc_id, text in remaining_texts.items()
    }
    assert {
        row.doc_id: (row.text, row.n_chars, row["a.b"]) for row in docs_df.collect()
    } == expected
    packed_bytes = dict.fromkeys(remaining_texts, b"")
    for chunk in (
        corpus_pipeline.pack(spark, docs_df, data_dir).orderBy("start").collect()
    ):
        packed_bytes[chunk.doc_id] += chunk.ids
    assert packed_bytes == {
        doc_id: as_bytes(ids)
        for doc_id, ids in reference_token_ids(remaining_texts).items()
    }


@pytest.mark.parametrize(
    ("texts", "pieces"), [({}, []), ({1: None, 2: None}, [(1, 1)])]
)
def test_full_pipeline_handles_empty_table_and_null_texts(
    spark, tmp_path, texts, pieces
):
    result_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, create_documents_df(spark, texts), [])
    )
    assert [(chunk.doc_id, chunk.length) for chunk in result_df.collect()] == pieces

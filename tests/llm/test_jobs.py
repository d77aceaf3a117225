import pytest
from pyspark import SparkContext

from cohortlens.llm import jobs
from tests.llm.support import create_documents_df, generate_random_text
from tests.support import assert_same_rows, get_physical_plan, settings


@pytest.mark.parametrize(("files", "is_dealt_out"), [(1, True), (8, False)])
def test_repartitions_before_tokenizing_only_when_input_parallelism_is_low(
    spark, monkeypatch, tmp_path, files, is_dealt_out
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    texts = {doc_id: generate_random_text(doc_id, 10) for doc_id in range(80)}
    create_documents_df(spark, texts, files).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        docs_df = jobs.read_for_tokenizing(spark, str(tmp_path))
    assert ("Exchange" in get_physical_plan(docs_df)) == is_dealt_out
    assert_same_rows(docs_df, texts.items())

"""Build training sequences from raw documents: toxicity filtering, exact, near and substring deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)`` and considers only the documents passed to it. All stages but
the last preserve the input columns, whatever their names, including null values. Rows with a null
doc_id are dropped, and the rest are deduplicated by doc_id (``corpus.deduplicate_by_key``). Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import identifier
from cohortlens.llm import jobs, packing, toxicity
from cohortlens.llm.corpus import join_to_documents, deduplicate_by_key, materialize
from cohortlens.llm.exact_dedup import find_exact_duplicates
from cohortlens.llm.near_dedup import find_near_duplicates
from cohortlens.llm.substring_dedup import remove_repeats
from cohortlens.session import checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labels in ``sf_dir``."""
    unique_docs = deduplicate_by_key(docs)
    model = toxicity.fit_severity(
        unique_docs, jobs.read_grades(spark, sf_dir), unique_ids=True
    )
    return _drop_rejected_docs(unique_docs, toxicity.score_severity(unique_docs, model))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the first document of each group. Null and empty texts are treated as equal."""
    unique_docs = deduplicate_by_key(docs)
    return _drop_rejected_docs(
        unique_docs, find_exact_duplicates(unique_docs, unique_ids=True)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, similarity threshold 0.8), keeping the first document of each cluster."""
    unique_docs = deduplicate_by_key(docs)
    return _drop_rejected_docs(
        unique_docs, find_near_duplicates(unique_docs, unique_ids=True)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word passages and update n_chars. Drop documents whose words are all removed."""
    cleaned_docs = remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    columns = {name: F.col("fields")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return cleaned_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens. Return each document chunk's token ids and position."""
    chunks_df = packing.explode_pieces(
        packing.pack_documents(docs, jobs.load_word_tokenizer())
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _drop_rejected_docs(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    rejected_ids_df = checkpoint(flags_df.filter("NOT kept").select("doc_id"))
    return join_to_documents(docs, rejected_ids_df, "left_anti").select(
        *map(identifier, docs.columns)
    )

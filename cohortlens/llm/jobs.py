"""Jobs that apply the operators to the tables in a data directory, replacing large outputs with digests.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, chat, packing, pivot_search, records, toxicity
from cohortlens.llm.corpus import collapse_whitespace, new_scratch_path
from cohortlens.llm.exact_dedup import find_exact_duplicates
from cohortlens.llm.line_dedup import drop_common_lines
from cohortlens.llm.near_dedup import find_near_duplicates
from cohortlens.llm.sketches import SimilarityConfig
from cohortlens.llm.substring_dedup import remove_repeats
from cohortlens.llm.tokenizing import DocumentTokenizer, resolve_vocabulary_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_for_tokenizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if there are so few non-empty partitions that most cores would be idle.

    A Parquet row group is read by a single task, and tokenising a text costs far more than shuffling it.
    """
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    num_nonempty_partitions = docs.select(F.spark_partition_id()).distinct().count()
    return (
        docs
        if 2 * num_nonempty_partitions >= num_cores
        else docs.repartition(num_cores, "doc_id")
    )


def read_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels as doc_id and grade."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").cast("int").alias("grade")
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> DocumentTokenizer:
    """Load the tokenizer used for training sequences."""
    return DocumentTokenizer(
        resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_ID,
        by_word=True,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group and the document to keep from it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and return digests of the token ids and decoded bytes."""
    round_tripped = bpe.round_trip(
        read_for_tokenizing(spark, data_dir),
        resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir),
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    records_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to record files, then read them back and return each document's offset and checksum."""
    output_dir = records_dir or new_scratch_path(spark, "token-records")
    records.write_records(
        read_table(spark, data_dir, "documents"),
        load_word_tokenizer(tokenizer_dir),
        output_dir,
    )
    return records.read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product of every embedding whose id is a multiple of 100."""
    vectors = pivot_search.quantise(read_table(spark, data_dir, "embeddings"))
    return pivot_search.top_k(
        pivot_search.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's expected severity and toxicity label with a model trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_severity(
        docs, toxicity.fit_severity(docs, read_grades(spark, data_dir))
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example for every assistant turn, with all earlier turns as context."""
    return chat.build_prefix_examples(read_table(spark, data_dir, "conversations"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as examples, parse them back, and return digests of the turns and the trained text."""
    turns = F.when(F.col("is_whole"), chat.parse_turns(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    examples = chat.build_prefix_examples(
        conversations, keep_unanswered=True
    ).withColumn("turns", turns)
    replies = F.sort_array(
        F.collect_list(
            F.struct("n_turns", chat.extract_trained_text().alias("trained"))
        )
    )
    parsed_conversations = examples.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(replies["trained"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return parsed_conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word window, and hash the remaining text."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.trim(collapse_whitespace(F.coalesce("text", F.lit("")))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's boilerplate lines and hash the remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position and checksum of every piece."""
    sequences = packing.pack_documents(
        read_for_tokenizing(spark, data_dir), load_word_tokenizer(tokenizer_dir)
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

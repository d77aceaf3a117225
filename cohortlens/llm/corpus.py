"""Shared helpers for document tables, such as deduplicating by key and joining results back to documents."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import (
    can_broadcast,
    sort_merge_join,
    lookup_join,
    split_by_bitmap,
)
from cohortlens.operators.reshape import union_all
from cohortlens.session import checkpoint, get_shared_folder
from cohortlens.sources.warehouse import write_table

# Matches every run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, for operators whose results reference rows by that key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_col``
    is kept. In the common case of no duplicate keys, only the key column is read here.
    """
    rows = df.filter(F.col(key).isNotNull())
    duplicate_keys = (
        rows.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = checkpoint(duplicate_keys)
    keyed_rows = rows.select(key, F.struct("*").alias("row"))
    max_row = F.max_by(
        "row", F.struct(F.col("row")[order_col], F.to_json("row"))
    ).alias("row")
    deduplicated = (
        lookup_join(keyed_rows, duplicate_keys, [key], "left_semi")
        .groupBy(key)
        .agg(max_row)
    )
    return (
        lookup_join(keyed_rows, duplicate_keys, [key], "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def select_texts(docs: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Select doc_id and text, apply ``deduplicate_by_key``, and replace null text with an empty string.

    With ``unique_ids`` the caller guarantees that doc_id is unique and non-null, which avoids shuffling all ids.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (texts if unique_ids else deduplicate_by_key(texts)).fillna("", ["text"])


def join_to_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialised ``results``, with at most a few rows per doc_id, to the documents.

    The texts are not shuffled if the results are small enough to broadcast, or if the documents
    table is bucketed by doc_id. Otherwise a bounded-size bitmap filter selects the documents
    that may have a match, and only those are shuffled.
    """
    if can_broadcast(results):
        return docs.join(F.broadcast(results), "doc_id", how)
    candidates, unmatched = split_by_bitmap(docs, results, "doc_id")
    joined = sort_merge_join(candidates, results, ["doc_id"], how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a materialised table by key hash. A table within the limit is returned in full."""
    hash_bucket = F.pmod(F.xxhash64(key), max(df.count(), 1))
    return df.filter(hash_bucket < max_rows).orderBy(hash_bucket, key).limit(max_rows)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the cluster's shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet, so it is computed once and later steps read only what they need."""
    return write_table(df, new_scratch_path(df.sparkSession, name))

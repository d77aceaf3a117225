"""Remove boilerplate: drop long lines shared by many documents from all but one of those documents.

A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. Keys are compared by
128-bit hash, and the hashes are added to ``SortedRuns`` in batches of documents. The texts are read
twice, once to hash lines and once to remove them, so only hashes and line numbers are shuffled.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import run_offsets
from cohortlens.llm.corpus import (
    join_to_documents,
    new_scratch_path,
    materialize,
    select_texts,
)
from cohortlens.llm.sorted_runs import KEY_COLUMNS, SortedRuns
from cohortlens.llm.tasks import Columns, map_texts, task_count
from cohortlens.operators.joins import lookup_join
from cohortlens.session import checkpoint


def drop_common_lines(
    docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Return doc_id, the cleaned text, n_lines (before cleaning) and n_dropped for each document.

    If a key has at least ``least_chars`` code points and occurs in at least ``least_docs`` documents,
    its lines are removed from all but the one with the largest doc_id. Documents are added to the
    runs in ``batches`` by descending id; the batch count does not affect the result.

    Lines are split on line feeds, and a null or empty text is one empty line. Texts and lines are
    never truncated, and a line repeated within a document counts once. Null and duplicate ids are
    handled by ``corpus.deduplicate_by_key``, other columns are ignored, and empty input returns no rows.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    spark = docs.sparkSession
    texts = select_texts(docs)
    line_hashes = _hash_lines(texts, least_chars)
    runs = SortedRuns(spark, new_scratch_path(spark, "line-runs"), task_count(spark))
    for batch_number, (first_id, last_id) in enumerate(
        _compute_id_ranges(texts, batches)
    ):
        runs.add(
            batch_number, line_hashes.filter(F.col("doc_id").between(first_id, last_id))
        )
    return _remove_lines(texts, line_hashes, runs.common(line_hashes, least_docs))


def drop_seen_lines(
    docs: DataFrame,
    runs: SortedRuns,
    batch_number: int,
    least_chars: int = 40,
    least_docs: int = 5,
) -> DataFrame:
    """Add ``docs`` to the runs as ``batch_number`` and deduplicate their lines against all batches so far.

    This is the incremental version of ``drop_common_lines``. A key is retained in the batch where
    it first appeared, and earlier batches are not reprocessed.
    """
    texts = select_texts(docs)
    line_hashes = _hash_lines(texts, least_chars)
    runs.add(batch_number, line_hashes)
    return _remove_lines(texts, line_hashes, runs.common(line_hashes, least_docs))


def _compute_id_ranges(texts: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    """Return up to ``num_ranges`` inclusive id ranges with similar document counts, in descending order."""
    quantiles = [i / num_ranges for i in range(num_ranges)]
    min_id, max_id, bounds = texts.select(
        F.min("doc_id"), F.max("doc_id"), F.percentile_approx("doc_id", quantiles)
    ).first()
    if min_id is None:
        return []
    starts = sorted(
        {min_id, *(bound for bound in bounds if min_id < bound <= max_id), max_id + 1}
    )
    return [(start, next_start - 1) for start, next_start in pairwise(starts)][::-1]


def _hash_lines(texts: DataFrame, least_chars: int) -> DataFrame:
    """Materialize one row per document and key of at least ``least_chars``, with its hash and line numbers."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        long_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= least_chars)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(long_indices).cast(pa.large_binary()).to_numpy(False),
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        rows = pc.list_parent_indices(lines).to_numpy()[long_indices]
        order = np.lexsort((low, high, rows))
        offsets = run_offsets(rows[order], high[order], low[order])
        line_numbers = pa.LargeListArray.from_arrays(
            offsets, (long_indices - lines.offsets.to_numpy()[rows])[order]
        )
        first_indices = order[offsets[:-1]]
        return (
            batch["doc_id"].take(rows[first_indices]),
            high[first_indices],
            low[first_indices],
            line_numbers,
        )

    return materialize(
        map_texts(
            texts, hash_batch, "doc_id long, high long, low long, numbers array<int>"
        ),
        "line-hashes",
    )


def _remove_lines(
    texts: DataFrame, line_hashes: DataFrame, common_keys: DataFrame
) -> DataFrame:
    duplicates = lookup_join(line_hashes, common_keys, KEY_COLUMNS, "inner").filter(
        "doc_id != keeper"
    )
    dropped_lines = duplicates.groupBy("doc_id").agg(
        F.flatten(F.collect_list("numbers")).alias("dropped")
    )
    joined = join_to_documents(texts, checkpoint(dropped_lines), "left").withColumn(
        "lines", F.split("text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return joined.select(
        "doc_id",
        F.coalesce(cleaned_text, "text").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )

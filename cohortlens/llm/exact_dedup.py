"""Exact text deduplication using an exchange of Golomb-coded fingerprints.

1. Each partition sorts short fingerprints of its documents and sends each range owner one
   compressed message with the fingerprints in that range, at two or three bytes per document.
2. The owner replies to each message with a bitmap of the fingerprints it received more than once.
3. The flagged documents are duplicate candidates. Only their texts are grouped and compared byte for byte.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems" (2013).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import golomb
from cohortlens.llm.arrays import sizes_to_offsets, run_offsets
from cohortlens.llm.corpus import (
    join_to_documents,
    collapse_whitespace,
    materialize,
    select_texts,
)
from cohortlens.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    chunk_by_size,
    task_count,
)
from cohortlens.operators.joins import lookup_join
from cohortlens.session import checkpoint

DOCUMENTS_PER_SENDER = 1 << 20
FINGERPRINTS_PER_OWNER = 1 << 21


def find_exact_duplicates(
    docs: DataFrame, false_suspect_rate: float = 1 / 1024, unique_ids: bool = False
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every document.

    Texts are compared and hashed after collapsing each run of ASCII whitespace to a single space.
    The smallest doc_id in each group is kept. ``false_suspect_rate`` is the false positive rate: the
    fraction of unique texts that are compared unnecessarily. It never affects the result.

    Null texts are treated as empty, so they are duplicates of each other. Texts are never truncated.
    Null and duplicate ids are handled by ``corpus.select_texts``, other columns are ignored, and
    empty input produces empty output.
    """
    texts = select_texts(docs, unique_ids)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        texts.withColumn("text", collapse_whitespace("text")).select("doc_id", digest),
        "digests",
    )
    candidates = join_to_documents(
        texts,
        checkpoint(find_duplicate_candidates(digests, false_suspect_rate)),
        "left_semi",
    )
    # Map-side partial aggregation shuffles each text once per task, however many duplicates it has.
    groups = candidates.groupBy(collapse_whitespace("text").alias("text")).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = checkpoint(
        groups.filter("group_size > 1").select(digest, "keep_id", "group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(digests, duplicate_groups, ["digest"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_duplicate_candidates(
    digests: DataFrame, false_suspect_rate: float
) -> DataFrame:
    """Return the doc_id of every row whose digest may be a duplicate. ``digests`` should be materialised."""
    if not 0 < false_suspect_rate <= 1:
        raise ValueError("The rate of false suspects must be above 0 and at most 1.")
    num_docs = max(digests.count(), 1)
    num_owners = max(
        task_count(digests.sparkSession), math.ceil(num_docs / FINGERPRINTS_PER_OWNER)
    )
    span = math.ceil(num_docs / false_suspect_rate / num_owners)
    fingerprints = digests.select(
        "doc_id",
        F.pmod(F.xxhash64("digest"), F.lit(span * num_owners)).alias("fingerprint"),
    )

    # Bitmaps refer to positions within a message, so checkpoint the messages to avoid recomputing them.
    messages = checkpoint(
        map_partitions(
            fingerprints,
            partial(_send_fingerprints, span),
            "message long, owner long, code binary, roster binary",
        )
    )
    replies = map_groups(
        messages.drop("roster"),
        "owner",
        _build_duplicate_bitmaps,
        "message long, count int, bitmap binary",
    )
    messages_with_replies = lookup_join(
        messages.select("message", "roster"), checkpoint(replies), ["message"], "inner"
    )
    return map_partitions(messages_with_replies, _decode_candidate_ids, "doc_id long")


def _send_fingerprints(span: int, batches: Batches) -> Iterator[Columns]:
    """Yield one message per owner, keyed by its first doc_id, with a doc_id list (``roster``) that the sender retains.

    Two occurrences of a fingerprint are enough to detect a duplicate. The rest are not sent, and their ids are listed last.
    """
    for chunk in chunk_by_size(batches, len, DOCUMENTS_PER_SENDER):
        sorted_table = pa.Table.from_batches(chunk).sort_by("fingerprint")
        ids, fingerprints = (column.to_numpy() for column in sorted_table.columns)
        is_sent = np.ones(len(ids), bool)
        is_sent[2:] = fingerprints[2:] != fingerprints[:-2]
        owners, values = np.divmod(fingerprints, span)
        offsets = run_offsets(owners)
        owner_slices = [slice(*bounds) for bounds in pairwise(offsets)]
        payloads = [golomb.encode(values[part][is_sent[part]]) for part in owner_slices]
        id_lists = [
            ids[part][np.argsort(~is_sent[part], kind="stable")].tobytes()
            for part in owner_slices
        ]
        yield ids[offsets[:-1]], owners[offsets[:-1]], payloads, id_lists


def _build_duplicate_bitmaps(batches: Batches) -> Iterator[Columns]:
    """Yield a duplicate bitmap for each of an owner's messages, skipping those with no duplicate fingerprints."""
    messages = pa.Table.from_batches(batches)
    fingerprints = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, frequencies = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    message_sizes = np.array([len(values) for values in fingerprints])
    bitmaps = np.split(frequencies[inverse] > 1, sizes_to_offsets(message_sizes)[1:-1])
    reply_indices = np.flatnonzero([bitmap.any() for bitmap in bitmaps])
    yield messages["message"].to_numpy()[reply_indices], message_sizes[reply_indices], [
        np.packbits(bitmaps[i]).tobytes() for i in reply_indices
    ]


def _decode_candidate_ids(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        candidate_ids = [np.zeros(0, np.int64)]
        for reply in batch.to_pylist():
            sent_ids, unsent_ids = np.split(
                np.frombuffer(reply["roster"], np.int64), [reply["count"]]
            )
            bitmap = np.unpackbits(
                np.frombuffer(reply["bitmap"], np.uint8), count=len(sent_ids)
            )
            candidate_ids += [sent_ids[bitmap == 1], unsent_ids]
        yield (np.concatenate(candidate_ids),)

"""Remove passages that occur earlier in the corpus by partitioning word windows as super-k-mers.

A window's minimiser is the smallest hash of its short word n-grams. Identical windows share a
minimiser, as do about ten consecutive windows. Consecutive windows are shuffled to the minimiser's
bucket as one string (a super-k-mer), which moves about 3x the text instead of 20x for individual
windows. Each bucket sorts its windows and compares their bytes, so hash collisions never cause a removal.

Three measures limit skew from common passages. Each task sends only its earliest copy of a string.
Windows whose minimiser is measured to be heavy are partitioned by their own hashes instead. Buckets
are read in chunks, and only strings that contain a first occurrence are retained between chunks.

As the bucket count grows, each task has fewer strings per bucket, possibly just one. Strings are
therefore compressed with a shared dictionary, which works nearly as well for one string as for many.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import arrays, compression
from cohortlens.llm.arrays import (
    key_change_mask,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from cohortlens.llm.corpus import join_to_documents, deduplicate_by_key, select_texts
from cohortlens.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    chunk_by_size,
    split_batch,
    task_count,
    rebatch_by_text_size,
)
from cohortlens.llm.words import Words, split_words
from cohortlens.session import checkpoint

MINIMISER_WORDS = 3
BUCKET_BYTES = 4 << 20
SEND_BUFFER_BYTES = 16 << 20
# Only the heaviest minimiser slots are sent to tasks. Any beyond this limit just slow down their buckets.
MAX_HEAVY_SLOTS = 1 << 20

_DOCUMENTS_PER_SLOT = 64
_MIN_SLOTS = 4096
_HEAVY_SLOT_FACTOR = 4
_WINDOWS_PER_STRING = 1024
# A span of consecutive words in a document.
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("words", "<i4")])
_MESSAGE_SCHEMA = "bucket long, size long, places binary, words binary, repeats binary"


def remove_repeats(docs_df: DataFrame, width: int = 20) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` and return doc_id, text, n_words, n_removed and fields.

    Each removed word's trailing whitespace is also removed; all other text is unchanged. ``fields``
    is a struct of the input columns other than text, so their names cannot collide with the output columns.

    Null texts stay null and, like empty texts, have no words. Long texts are never truncated.
    ``corpus.deduplicate_by_key`` handles missing and duplicate ids. Empty input produces no rows.
    """
    deduped_df = deduplicate_by_key(docs_df).select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("fields")
    )
    boundaries = F.sort_array(F.flatten(F.collect_list(F.array("start", "end")))).alias(
        "edges"
    )
    boundaries_df = checkpoint(
        find_repeated_spans(deduped_df, width, unique_ids=True)
        .groupBy("doc_id")
        .agg(boundaries)
    )
    schema = deduped_df.selectExpr(
        "doc_id", "text", "0L AS n_words", "0L AS n_removed", "fields"
    ).schema
    return map_texts(
        join_to_documents(deduped_df, boundaries_df, "left"), _remove_spans, schema
    )


def find_repeated_spans(
    docs_df: DataFrame, width: int = 20, unique_ids: bool = False
) -> DataFrame:
    """Return doc_id, start and end (0-based, end exclusive) of the maximal word spans that repeat earlier text.

    Words are split on ASCII whitespace. A word repeats earlier text if it lies in a window of
    ``width`` words that also occurs in a smaller doc_id or starts earlier in the same document.
    Documents are read with ``corpus.select_texts``.
    """
    if width < 1:
        raise ValueError("A window must have at least one word.")
    texts_df = select_texts(docs_df, unique_ids)
    routes = _plan_routes(texts_df, width)
    messages_df = map_partitions(
        texts_df, partial(_partition_super_kmers, routes), _MESSAGE_SCHEMA
    )
    find_repeats = partial(_find_bucket_repeats, width, dictionary=routes.dictionary)
    spans_df = map_groups(
        messages_df, "bucket", find_repeats, "doc_id long, start int, end int"
    )

    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    span_groups = flagged_df.withColumn(
        "stretch", F.count_if("opens").over(doc_window)
    ).groupBy("doc_id", "stretch")
    return span_groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("stretch")


@dataclass(frozen=True)
class _RoutingPlan:
    """Partitioning and compression settings for shuffling windows.

    Data volume is measured per slot, which is the minimiser modulo ``slots``. ``heavy_slots`` is sorted ascending.
    """

    width: int
    slots: int
    heavy_slots: np.ndarray
    buckets: int
    dictionary: bytes = b""


class _SuperKmers(NamedTuple):
    """Super-k-mers with their partition keys, document spans and byte ranges in ``data``."""

    keys: np.ndarray
    places: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _plan_routes(texts_df: DataFrame, width: int) -> _RoutingPlan:
    """Measure the bytes per minimiser slot across all documents to choose a bucket count and detect heavy slots."""
    num_docs = texts_df.count()
    base_plan = _RoutingPlan(
        width,
        max(_MIN_SLOTS, num_docs // _DOCUMENTS_PER_SLOT),
        np.zeros(0, np.int64),
        1,
    )

    def compute_slot_sizes(batch: pa.RecordBatch) -> Columns:
        super_kmers = _extract_super_kmers(base_plan, batch)
        slots, slot_indices = np.unique(
            super_kmers.keys % base_plan.slots, return_inverse=True
        )
        return slots, np.bincount(
            slot_indices, super_kmers.ends - super_kmers.starts
        ).astype(np.int64)

    slot_sizes_df = (
        map_texts(texts_df, compute_slot_sizes, "slot long, size long")
        .groupBy("slot")
        .agg(F.sum("size").alias("size"))
    )
    slot_sizes_df = checkpoint(slot_sizes_df)
    total_bytes = slot_sizes_df.select(F.sum("size")).first()[0] or 0
    num_buckets = max(
        4 * task_count(texts_df.sparkSession), math.ceil(total_bytes / BUCKET_BYTES)
    )
    heavy_slots_df = slot_sizes_df.filter(
        F.col("size")
        > max(
            _HEAVY_SLOT_FACTOR * total_bytes / base_plan.slots,
            total_bytes / num_buckets / 2,
        )
    )
    heavy_slots = (
        heavy_slots_df.orderBy(F.desc("size"), "slot")
        .limit(MAX_HEAVY_SLOTS)
        .toArrow()["slot"]
        .to_numpy()
    )
    return _RoutingPlan(
        width,
        base_plan.slots,
        np.sort(heavy_slots),
        num_buckets,
        compression.fit_dictionary(texts_df, num_docs),
    )


def _extract_super_kmers(routes: _RoutingPlan, batch: pa.RecordBatch) -> _SuperKmers:
    words = split_words(batch["text"]).single_spaced()
    hashes = words.hashes()
    window_counts = np.maximum(words.counts - routes.width + 1, 0)
    window_starts = concat_ranges(words.firsts[:-1], window_counts)
    rows = np.repeat(np.arange(len(batch)), window_counts)

    ngram_size = min(MINIMISER_WORDS, routes.width)
    keys = arrays.sliding_reduce(
        arrays.sliding_reduce(hashes, ngram_size, arrays.hash_pairs),
        routes.width - ngram_size + 1,
        np.minimum,
    )[window_starts]
    is_heavy = _is_heavy(routes, keys)
    if is_heavy.any():
        keys[is_heavy] = arrays.sliding_reduce(hashes, routes.width, arrays.hash_pairs)[
            window_starts[is_heavy]
        ]

    positions = window_starts - words.firsts[rows]
    offsets = run_offsets(keys, rows, positions // _WINDOWS_PER_STRING)
    run_starts = offsets[:-1]
    word_counts = np.diff(offsets) + routes.width - 1
    places = _make_spans(
        batch["doc_id"].to_numpy()[rows[run_starts]], positions[run_starts], word_counts
    )
    first_words = window_starts[run_starts]
    return _SuperKmers(
        keys[run_starts],
        places,
        words.data,
        words.starts[first_words],
        words.ends[first_words + word_counts - 1],
    )


def _is_heavy(routes: _RoutingPlan, minimisers: np.ndarray) -> np.ndarray:
    offsets = run_offsets(minimisers)
    slots = (minimisers[offsets[:-1]] % routes.slots).astype(np.int64)
    left, right = (
        np.searchsorted(routes.heavy_slots, slots, side) for side in ("left", "right")
    )
    return np.repeat(right > left, np.diff(offsets))


def _make_spans(
    doc_ids: np.ndarray, starts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(doc_ids), _SPAN_DTYPE)
    spans["doc_id"], spans["start"], spans["words"] = doc_ids, starts, word_counts
    return spans


def _merge_spans(places: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. The input must be in text order."""
    starts = places["start"]
    ends = places["start"] + places["words"]
    offsets = run_offsets(places["doc_id"], np.cumsum(starts > np.roll(ends, 1)))
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    return _make_spans(
        places["doc_id"][first_indices],
        starts[first_indices],
        ends[last_indices] - starts[first_indices],
    )


def _is_repeat(
    strings: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that are byte-for-byte duplicates of one earlier in the corpus."""
    string_ids = arrays.factorize(strings)
    order = np.lexsort((starts, doc_ids, string_ids))
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = ~key_change_mask(string_ids[order])
    return is_repeat


def _partition_super_kmers(routes: _RoutingPlan, batches: Batches) -> Iterator[Columns]:
    """Yield per-bucket messages containing compressed strings and the spans already known to be repeats."""

    def extract_columns(batch: pa.RecordBatch) -> tuple:
        super_kmers = _extract_super_kmers(routes, batch)
        return (
            super_kmers.keys,
            super_kmers.places,
            arrays.extract_spans(
                super_kmers.data, super_kmers.starts, super_kmers.ends
            ),
        )

    compress = compression.make_compressor(routes.dictionary)
    extracted = (
        columns
        for columns in map(extract_columns, rebatch_by_text_size(batches))
        if len(columns[0])
    )
    for send_buffer in chunk_by_size(
        extracted, lambda columns: columns[2].nbytes, SEND_BUFFER_BYTES
    ):
        yield _flush_send_buffer(send_buffer, routes.buckets, compress)


def _flush_send_buffer(
    send_buffer: list[tuple], num_buckets: int, compress: Callable[[bytes], bytes]
) -> Columns:
    """Drain the buffered keys, spans and strings into one message per destination bucket."""
    keys, places, strings = zip(*send_buffer)
    keys, places, strings = (
        np.concatenate(keys),
        np.concatenate(places),
        pa.concat_arrays(strings),
    )
    send_buffer.clear()
    is_repeat = _is_repeat(strings, places["doc_id"], places["start"])
    repeats = _merge_spans(places[is_repeat])
    unique_indices = np.flatnonzero(~is_repeat)
    target_buckets = (
        arrays.mix(np.append(keys[unique_indices], repeats["doc_id"].astype(np.uint64)))
        % num_buckets
    )
    buckets, message_indices = np.unique(target_buckets, return_inverse=True)
    (string_order, string_offsets), (repeat_order, repeat_offsets) = (
        (
            np.argsort(indices, kind="stable"),
            sizes_to_offsets(np.bincount(indices, minlength=len(buckets))),
        )
        for indices in np.split(message_indices, [len(unique_indices)])
    )
    places, strings = places[unique_indices[string_order]], strings.take(
        unique_indices[string_order]
    )
    strings = pc.binary_join(
        pa.LargeListArray.from_arrays(string_offsets, strings),
        pa.scalar(b" ", strings.type),
    )
    sizes = (
        pc.binary_length(strings).to_numpy()
        + np.diff(string_offsets + repeat_offsets) * _SPAN_DTYPE.itemsize
    )
    compressed_words = [compress(text.as_py()) for text in strings]
    serialised_repeats = arrays.to_binary_array(repeats[repeat_order], repeat_offsets)
    return (
        buckets.astype(np.int64),
        sizes,
        arrays.to_binary_array(places, string_offsets),
        compressed_words,
        serialised_repeats,
    )


def _find_bucket_repeats(
    width: int, batches: Batches, dictionary: bytes = b""
) -> Iterator[Columns]:
    decompress = compression.make_decompressor(dictionary)
    slices = (
        part
        for batch in batches
        for part in split_batch(batch, batch["size"].to_numpy(), BUCKET_BYTES // 4)
    )
    retained_places = np.zeros(0, _SPAN_DTYPE)
    retained_words = b""
    for chunk in chunk_by_size(
        slices, lambda part: part["size"].to_numpy().sum(), 2 * BUCKET_BYTES
    ):
        messages = pa.concat_batches(chunk)
        new_places, known_repeats = (
            arrays.to_byte_buffer(messages[name])[0].view(_SPAN_DTYPE)
            for name in ("places", "repeats")
        )
        places = np.append(retained_places, new_places)
        text = b" ".join(
            [
                retained_words,
                *map(decompress, messages["words"].to_numpy(zero_copy_only=False)),
            ]
        )
        words = split_words(pa.array([text], pa.large_binary()))._replace(
            firsts=sizes_to_offsets(places["words"])
        )
        new_repeats, is_fully_repeated = _find_repeated_windows(words, places, width)
        spans = np.append(new_repeats, known_repeats)
        yield spans["doc_id"], spans["start"], spans["start"] + spans["words"]

        sizes = np.diff(np.append(words.starts, len(text))[words.firsts])
        retained_places = places[~is_fully_repeated]
        retained_words = words.data[len(text) - sizes.sum() :][
            np.repeat(~is_fully_repeated, sizes)
        ].tobytes()


def _find_repeated_windows(
    words: Words, places: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans covered by repeated windows and a mask of the strings whose windows are all repeats."""
    window_counts = words.counts - width + 1
    window_starts = concat_ranges(words.firsts[:-1], window_counts)
    string_indices = np.repeat(np.arange(len(places)), window_counts)
    hashes = arrays.sliding_reduce(words.hashes(), width, arrays.hash_pairs)[
        window_starts
    ]
    order = np.argsort(hashes)
    hash_counts = np.diff(run_offsets(hashes[order]))
    candidates = np.sort(order[np.repeat(hash_counts > 1, hash_counts)])

    window_starts = window_starts[candidates]
    string_indices = string_indices[candidates]
    doc_ids = places["doc_id"][string_indices]
    starts = (
        places["start"][string_indices] + window_starts - words.firsts[string_indices]
    )
    strings = arrays.extract_spans(
        words.data, words.starts[window_starts], words.ends[window_starts + width - 1]
    )
    repeats = np.flatnonzero(_is_repeat(strings, doc_ids, starts))

    offsets = run_offsets(
        string_indices[repeats], window_starts[repeats] - np.arange(len(repeats))
    )
    run_starts = repeats[offsets[:-1]]
    spans = _make_spans(
        doc_ids[run_starts], starts[run_starts], np.diff(offsets) + width - 1
    )
    return (
        spans,
        np.bincount(string_indices[repeats], minlength=len(places)) == window_counts,
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Remove the word spans in ``edges``, which holds alternating start and exclusive end positions."""
    words = split_words(batch["text"])
    data, offsets = arrays.to_byte_buffer(batch["text"])
    word_spans = batch["edges"].flatten().to_numpy().reshape(-1, 2)
    rows = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["edges"]).fill_null(0).to_numpy() // 2,
    )
    byte_spans = np.minimum(
        np.append(words.starts, len(data))[words.firsts[rows, None] + word_spans],
        offsets[rows + 1, None],
    )

    segment_lengths = np.diff(byte_spans.ravel(), prepend=0, append=len(data))
    retained_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_bytes, removed_words = (
        np.bincount(rows, np.diff(spans).ravel(), len(batch)).astype(np.int64)
        for spans in (byte_spans, word_spans)
    )
    texts = arrays.to_binary_array(
        retained_data, offsets - sizes_to_offsets(removed_bytes)
    ).view(pa.large_string())
    return (
        batch["doc_id"],
        pc.if_else(batch["text"].is_valid(), texts, None),
        words.counts,
        removed_words,
        batch["fields"],
    )

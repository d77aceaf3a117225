"""Pack tokenised documents into training sequences using first-fit decreasing.

A document is split only if it is longer than a sequence, into full sequences plus one remainder. The
pieces are hash-partitioned into groups with a bounded token count, and each group is packed
independently, longest piece first. A tournament tree finds the first sequence with enough free space.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from cohortlens.llm.corpus import select_texts
from cohortlens.llm.tasks import SLICE_BYTES, Batches, Columns, map_groups, map_texts
from cohortlens.llm.tokenizing import DocumentTokenizer

GROUP_BYTES = 8 << 20

_PIECE_OVERHEAD_BYTES = 32
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 2048,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: sequence_id, n_tokens (excluding padding), ids and pieces.

    ``ids`` holds little-endian unsigned 32-bit integers, padded to ``capacity`` unless n_tokens is a
    power of two. Each piece has doc_id, start (within its document), length, doc_tokens and offset
    (within the sequence). Each group covers about ``group_bytes`` of text. The result is deterministic
    for the given documents and parameters; ties in length are broken by the smaller doc_id.

    A null or empty text is encoded as just the end token, and a very long text is spread over many
    groups. Null and duplicate ids are handled by ``corpus.deduplicate_by_key``, other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = select_texts(docs)
    total_bytes = (
        texts.select(
            F.sum(F.octet_length("text").cast("long") + _PIECE_OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )
    id_type = tokenizer.id_type()
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = map_texts(
        texts, partial(_tokenize_and_split, tokenizer, id_type, capacity), schema
    )
    group = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start"),
        F.lit(math.ceil(total_bytes / group_bytes)),
    )
    return map_groups(
        pieces.withColumn("group", group),
        "group",
        partial(_pack_group, id_type, capacity, pad_id),
        _SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece: sequence_id, the piece's fields and its token ids."""
    pieces_with_ids = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "ids", F.substring("ids", 4 * piece["offset"] + 1, 4 * piece["length"])
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces_with_ids))


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each size, in order, to the first bin with enough free space and return the bin indices.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree.
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins.append(node - num_leaves)
        free_space[node] -= size
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _tokenize_and_split(
    tokenizer: DocumentTokenizer,
    id_type: np.dtype,
    capacity: int,
    batch: pa.RecordBatch,
) -> Columns:
    ids, offsets = tokenizer.encode(batch["text"])
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    doc_tokens = np.repeat(token_counts, piece_counts)
    lengths = np.minimum(doc_tokens - starts, capacity)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), piece_counts)
    return (
        doc_ids,
        starts,
        lengths,
        doc_tokens,
        to_binary_array(ids.astype(id_type), sizes_to_offsets(lengths)),
    )


def _pack_group(
    id_type: np.dtype, capacity: int, pad_id: int, batches: Batches
) -> Iterator[Columns]:
    longest_first = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    pieces = pa.concat_batches(list(batches)).sort_by(longest_first)
    bins = np.array(first_fit(pieces["length"].to_pylist(), capacity))
    order = np.argsort(bins, kind="stable")
    for start, end in pairwise(run_offsets(bins[order] * capacity * 4 // SLICE_BYTES)):
        indices = order[start:end]
        yield _assemble_sequences(
            pieces.take(indices), bins[indices], id_type, capacity, pad_id
        )


def _assemble_sequences(
    pieces: pa.RecordBatch,
    bins: np.ndarray,
    id_type: np.dtype,
    capacity: int,
    pad_id: int,
) -> Columns:
    """Build padded sequences from ``pieces``, which must be sorted by bin."""
    bin_offsets = run_offsets(bins)
    token_offsets = sizes_to_offsets(pieces["length"].to_numpy())
    n_tokens = np.diff(token_offsets[bin_offsets])
    padded_offsets = sizes_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    ids = np.full(padded_offsets[-1], pad_id, "<u4")
    ids[concat_ranges(padded_offsets[:-1], n_tokens)] = to_byte_buffer(pieces["ids"])[
        0
    ].view(id_type)
    piece_offsets = token_offsets[:-1] - np.repeat(
        token_offsets[bin_offsets[:-1]], np.diff(bin_offsets)
    )
    structs = (
        pieces.append_column("offset", pa.array(piece_offsets))
        .select(_PIECE_FIELDS)
        .to_struct_array()
    )
    sequence_ids = (pieces["group"][0].as_py() << 32) + bins[bin_offsets[:-1]]
    return (
        sequence_ids,
        n_tokens,
        to_binary_array(ids, padded_offsets),
        pa.ListArray.from_arrays(bin_offsets.astype(np.int32), structs),
    )

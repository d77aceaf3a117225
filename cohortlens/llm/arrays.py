"""Vectorised NumPy and Arrow helpers for processing batches of texts within a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any key differs from its previous value."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    return np.append(np.flatnonzero(key_change_mask(*keys)), len(keys[0]))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[key_change_mask(sorted_values)]


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values. ``combine`` merges two subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over ``values``, split at ``offsets`` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte spans into a binary array. Spans may overlap and need not be sorted."""
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.large_binary(),
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of hashes into a single order-sensitive hash."""
    return mix(left * _GOLDEN_RATIO_64 + right)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans may be any length."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = hash_pairs(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_block_counts = (lengths[long_spans] - 1) // 8
        block_indices = concat_ranges(
            np.ones_like(tail_block_counts), tail_block_counts
        )
        block_starts = (
            np.repeat(starts[long_spans], tail_block_counts) + 8 * block_indices
        )
        blocks = (
            uint64_view[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(ends[long_spans], tail_block_counts) - block_starts, 8
                )
            ]
        )
        tail_hashes = np.add.reduceat(
            hash_pairs(block_indices.astype(np.uint64), blocks),
            sizes_to_offsets(tail_block_counts)[:-1],
        )
        hashes[long_spans] = hash_pairs(hashes[long_spans], tail_hashes)
    return hashes

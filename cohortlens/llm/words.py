"""Split batches of texts into words, represented as offsets into a shared byte buffer."""

from collections.abc import Callable
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    hash_spans,
    sizes_to_offsets,
)

SPACE = 0x20


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Word spans. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``firsts[t]:firsts[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def digests(self) -> list[bytes | None]:
        """Return the SHA-256 of each text's whitespace-separated words joined by one space, or None if it has none."""
        data, starts, ends, word_offsets = self.single_spaced()
        return [
            (
                sha256(data[starts[first] : ends[stop - 1]]).digest()
                if stop > first
                else None
            )
            for first, stop in pairwise(word_offsets.tolist())
        ]

    def single_spaced(self) -> "Words":
        """Return the same whitespace-separated words, with each run of whitespace collapsed to one space."""
        is_whitespace = is_blank(self.data)
        keep_mask = ~is_whitespace
        keep_mask[1:] |= ~is_whitespace[:-1]
        lengths = self.ends - self.starts
        has_trailing_space = np.append(self.starts, len(self.data))[1:] > self.ends
        starts = sizes_to_offsets(lengths + has_trailing_space)[:-1]
        data = self.data[keep_mask]
        data[(starts + lengths)[has_trailing_space]] = SPACE
        return Words(data, starts, starts + lengths, self.firsts)


def split_words(
    texts: pa.Array, is_separator: Callable = is_blank, breaks: Callable | None = None
) -> Words:
    """Split each text into maximal runs of non-separator bytes. Null texts have no words.

    Both callbacks receive the whole byte buffer. ``breaks`` returns positions at which to force a word boundary.
    """
    data, offsets = to_byte_buffer(texts)
    in_word = ~is_separator(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    if breaks:
        continues_word[breaks(data)] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )

"""Bottom-k sketches of shingle sets and near-duplicate clustering within a tile of bounded size."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from cohortlens.llm.arrays import (
    key_change_mask,
    factorize,
    hash_pairs,
    sizes_to_offsets,
    concat_ranges,
    sliding_reduce,
    sorted_unique,
)
from cohortlens.llm.words import Words, split_words

_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and sketching.

    A document is represented by its set of ``shingle_words``-word shingles, with ASCII letters
    lowercased; a shorter document forms a single shingle. Two documents match if their Jaccard
    similarity is at least ``threshold``. The sketches miss a matching pair with a probability
    below ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles and sketches must not be empty, and the threshold must lie in (0, 1]."
            )
        if not self.least_agreement:
            raise ValueError(
                "The sketches are too small to keep misses that rare at this threshold."
            )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of shared hashes required among the ``sketch_size`` smallest of a pair's union.

        Hashes are sampled without replacement, so the binomial tail is a conservative bound.
        """
        n, p = self.sketch_size, self._fraction
        pmf = (
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits) for hits in range(n)
        )
        return sum(tail <= self.miss_chance for tail in accumulate(pmf))

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_size * self._fraction.denominator
            >= union_size * self._fraction.numerator
        )

    def is_plausible(
        self, num_shared: np.ndarray, num_sampled: np.ndarray
    ) -> np.ndarray:
        """Check whether a pair shares enough of the sampled hashes to remain a candidate."""
        return num_shared * self.sketch_size >= num_sampled * self.least_agreement


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts into words and lowercase ASCII letters."""
    words = split_words(texts)
    is_upper = (words.data >= ord("A")) & (words.data <= ord("Z"))
    return words._replace(data=words.data + is_upper * np.uint8(ord("a") - ord("A")))


def hash_shingles(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order. The first k form its sketch."""
    hashes, offsets = _shingles(words.hashes(), words.firsts, width, hash_pairs)
    return [
        sorted_unique(hashes[start:end].view(np.int64))
        for start, end in pairwise(offsets)
    ]


def _shingles(
    values: np.ndarray, text_offsets: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word values into shingle values and return them with per-text offsets. Short texts are zero-padded."""
    word_counts = np.diff(text_offsets)
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded = np.insert(
        values, np.repeat(text_offsets[1:], padded_counts - word_counts), 0
    )
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    return sliding_reduce(padded, width, combine)[
        concat_ranges(sizes_to_offsets(padded_counts)[:-1], shingle_counts)
    ], sizes_to_offsets(shingle_counts)


class _SketchIndex:
    """The sketches of a tile, with an inverted index from sketch hash to documents."""

    def __init__(self, words: Words, similarity: SimilarityConfig):
        sketches = [
            hashes[: similarity.sketch_size]
            for hashes in hash_shingles(words, similarity.shingle_words)
        ]
        self.sizes = np.array([len(sketch) for sketch in sketches])
        values = np.concatenate(sketches)
        self._table = np.full((len(sketches), similarity.sketch_size), _MISSING_HASH)
        self._table[np.arange(similarity.sketch_size) < self.sizes[:, None]] = values
        self._offsets = sizes_to_offsets(self.sizes)
        self._lists = factorize(values)
        self._members = np.repeat(np.arange(len(sketches)), self.sizes)[
            np.argsort(self._lists)
        ]
        self._lengths = np.bincount(self._lists)
        self._starts = sizes_to_offsets(self._lengths)

    def overlaps(self, doc: int) -> np.ndarray:
        """Count the sketch hashes that each document shares with ``doc``."""
        posting_list_ids = self._lists[self._offsets[doc] : self._offsets[doc + 1]]
        return np.bincount(
            self._members[
                concat_ranges(
                    self._starts[posting_list_ids], self._lengths[posting_list_ids]
                )
            ],
            minlength=len(self.sizes),
        )

    def estimate(
        self, doc: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared and total hash counts in the union sketch of ``doc`` and each candidate."""
        candidate_sketches = self._table[candidates]
        merged = np.sort(
            np.hstack(
                [
                    candidate_sketches,
                    np.broadcast_to(self._table[doc], candidate_sketches.shape),
                ]
            )
        )
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        is_sampled = (
            np.cumsum(~is_duplicate, axis=1) <= candidate_sketches.shape[1]
        ) & (merged != _MISSING_HASH)
        return (is_sampled & is_duplicate).sum(axis=1), (
            is_sampled & ~is_duplicate
        ).sum(axis=1)


class _ExactShingleSets:
    """The exact shingle sets of a tile, with shingle ids derived from word bytes rather than hashes."""

    def __init__(self, words: Words, width: int):
        word_ids = factorize(words.strings()) + 1
        shingles, offsets = _shingles(
            word_ids,
            words.firsts,
            width,
            lambda left, right: factorize(left << 32 | right),
        )
        docs = np.repeat(np.arange(len(words.counts)), np.diff(offsets))
        docs, self._shingles = np.divmod(sorted_unique(docs << 32 | shingles), 1 << 32)
        doc_frequencies = np.bincount(self._shingles)
        self.sizes = np.bincount(docs, minlength=len(words.counts))
        # The number of a document's shingles found in any other document: an upper bound on intersection size.
        self.shareable = np.bincount(
            docs[doc_frequencies[self._shingles] > 1], minlength=len(words.counts)
        )
        self._offsets = sizes_to_offsets(self.sizes)
        self._marks = np.zeros(len(doc_frequencies), bool)

    def intersections(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that each candidate shares with ``doc``."""
        doc_shingles = self._shingles[self._offsets[doc] : self._offsets[doc + 1]]
        self._marks[doc_shingles] = True
        is_shared = self._marks[
            self._shingles[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._marks[doc_shingles] = False
        return np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def link_tile(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cluster rows of ``text`` and ``label``, yielding each changed label with its component's minimum label.

    Documents with the same label are already connected and are not compared. A cluster of n near
    duplicates therefore takes about n comparisons and produces fewer than n rows.
    """
    tile = pa.concat_batches(list(batches))
    input_labels = tile["label"].to_numpy()
    words = split_lowercase_words(tile["text"])
    sketches = _SketchIndex(words, similarity)
    shingle_sets = _ExactShingleSets(words, similarity.shingle_words)
    labels = input_labels.copy()
    eligible_docs = np.flatnonzero(
        similarity.is_reached(shingle_sets.shareable, shingle_sets.sizes)
    )
    # Start with the documents that have the fewest unique shingles, since they connect the most others.
    eligible_docs = eligible_docs[
        np.argsort(
            (shingle_sets.sizes - shingle_sets.shareable)[eligible_docs], kind="stable"
        )
    ]
    for next_index, doc in enumerate(eligible_docs, 1):
        candidates = eligible_docs[next_index:]
        max_shared = np.minimum(
            shingle_sets.shareable[candidates], shingle_sets.shareable[doc]
        )
        can_match = similarity.is_reached(
            max_shared,
            shingle_sets.sizes[candidates] + shingle_sets.sizes[doc] - max_shared,
        )
        candidates = candidates[can_match & (labels[candidates] != labels[doc])]
        if len(candidates):
            candidates = candidates[
                similarity.is_plausible(
                    sketches.overlaps(doc)[candidates], sketches.sizes[doc]
                )
            ]
        if len(candidates):
            candidates = candidates[
                similarity.is_plausible(*sketches.estimate(doc, candidates))
            ]
        if len(candidates):
            num_shared = shingle_sets.intersections(doc, candidates)
            matches = candidates[
                similarity.is_reached(
                    num_shared,
                    shingle_sets.sizes[candidates]
                    + shingle_sets.sizes[doc]
                    - num_shared,
                )
            ]
            labels_to_merge = labels[np.append(matches, doc)]
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    order = np.argsort(input_labels)
    relabelled = order[
        key_change_mask(input_labels[order]) & (labels != input_labels)[order]
    ]
    yield input_labels[relabelled], labels[relabelled]

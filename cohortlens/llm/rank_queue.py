"""Byte-pair merging driven by a priority queue over merge ranks.

The queue has one bucket per rank, holding positions in a linked list of the current tokens. A
three-level bitmap tracks the non-empty buckets, so finding the lowest rank takes three find-first-set
operations. Pairs invalidated by a merge are deleted lazily: they stay in the queue and are skipped
when popped. The running time is therefore roughly linear in the length of a pre-token, whereas
rescanning for the best pair after each merge would be quadratic.
"""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush


class RankQueue:
    """A priority queue of positions, ordered by lowest rank and then by leftmost position."""

    __slots__ = ("_buckets", "_leaves", "_branches", "_root")

    def __init__(self, max_rank: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((max_rank >> 6) + 1)
        self._branches = [0] * ((max_rank >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        """Add an entry."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            self._leaves[rank >> 6] |= 1 << (rank & 63)
            self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self._root |= 1 << (rank >> 12)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield (rank, position) until the queue is empty, including entries pushed during iteration."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = leaf_bits = leaf_bits & (leaf_bits - 1)
                if not leaf_bits:
                    branches[branch] = branch_bits = branch_bits & (branch_bits - 1)
                    if not branch_bits:
                        self._root = root & (root - 1)
            yield rank, position


def merge_pairs(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode one pre-token as token ids. ``queue`` must be empty, and is empty again on return."""
    get_rank = ranks.get
    push = queue.push
    size = len(piece)
    if (token_id := get_rank(piece)) is not None:
        return [token_id]
    # Tokens are indexed by their first byte's position. ``pair_ranks`` holds the rank of merging each with the next.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size - 1))
    pair_ranks = [get_rank(piece[pos : pos + 2]) for pos in range(size - 1)] + [None]
    for pos, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, pos)

    for rank, pos in queue.drain():
        if pair_ranks[pos] != rank:
            continue
        right = next_pos[pos]
        next_pos[pos] = end = next_pos[right]
        pair_ranks[pos] = pair_ranks[right] = None
        if end < size:
            prev_pos[end] = pos
            pair_ranks[pos] = right_rank = get_rank(piece[pos : next_pos[end]])
            if right_rank is not None:
                push(right_rank, pos)
        if pos:
            left = prev_pos[pos]
            pair_ranks[left] = left_rank = get_rank(piece[left:end])
            if left_rank is not None:
                push(left_rank, left)

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids

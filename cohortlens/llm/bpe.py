"""Byte-level BPE encoding and decoding from a ranks file, producing the same token ids as tiktoken.

The file has one line per token: its base64-encoded bytes and its rank, which is also its id. It must
be readable by every executor. There is no shuffle and rows are processed independently: null and
duplicate ids pass through, other columns are ignored, and empty input produces empty output.
"""

from base64 import b64decode
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cohortlens.llm.arrays import to_binary_array, to_byte_buffer, sizes_to_offsets
from cohortlens.llm.rank_queue import RankQueue, merge_pairs
from cohortlens.llm.tasks import Columns, get_worker_cached, map_partitions, map_texts
from cohortlens.llm.tokenizing import ID_LIST_TYPE, ChunkEncoder, sentence_marks
from cohortlens.llm.words import SPACE, is_blank

# The public GPT-2 pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return doc_id and the token ``ids`` of each text, without truncation. Null or empty text has no tokens.

    Special tokens are not recognised: their literal strings are encoded as ordinary text.
    """

    def encode(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], load_codec(ranks_path).encode(batch["text"])

    return map_texts(
        docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return doc_id and the ``decoded`` bytes of ``ids``. A null list is treated as empty; an unknown id raises."""

    def decode(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], load_codec(ranks_path).decode(batch["ids"])

    schema = "doc_id long, decoded binary"
    return map_partitions(
        encoded.select("doc_id", "ids"), lambda batches: map(decode, batches), schema
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in a single pass, returning the columns of both ``encode_texts`` and ``decode_ids``."""

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        codec = load_codec(ranks_path)
        ids = codec.encode(batch["text"])
        return batch["doc_id"], ids, codec.decode(ids)

    return map_texts(
        docs.select("doc_id", "text"),
        encode_and_decode,
        "doc_id long, ids array<int>, decoded binary",
    )


class Codec:
    """Converts between batches of texts and lists of token ids."""

    def __init__(self, ranks_path: str):
        self._ranks = read_ranks(ranks_path)
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._encode_chunks = ChunkEncoder(self._encode_strings)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffer(texts)
        # The last whitespace byte before a word always starts a pre-token, so it is a safe split point. Don't
        # split if the next byte could start non-ASCII whitespace (UTF-8 lead byte C2, or E1 to E3).
        is_whitespace = is_blank(data)
        maybe_whitespace = (
            is_whitespace | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_whitespace[:-1] & ~maybe_whitespace[1:]
        # Only a space merges with the next word, and sentence punctuation never merges with the preceding letter.
        is_boundary[1:] |= is_boundary[:-1] & (data != SPACE)
        is_boundary[sentence_marks(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._encode_chunks(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("An id is null or stands for no token.")
        data, offsets = to_byte_buffer(tokens)
        return to_binary_array(
            data,
            offsets[
                sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )

    def _encode_strings(self, strings: Sequence[str]) -> pa.ListArray:
        ranks = self._ranks
        split = self._split
        queue = RankQueue(len(self._tokens))
        ids = [
            [
                rank
                for piece in split(text)
                for rank in merge_pairs(piece.encode(), ranks, queue)
            ]
            for text in strings
        ]
        return pa.array(ids, ID_LIST_TYPE)


def load_codec(ranks_path: str) -> Codec:
    """Return the codec for a ranks file, cached on the worker across tasks."""
    return get_worker_cached(Codec, ranks_path)


def read_ranks(ranks_path: str) -> dict[bytes, int]:
    """Read a ranks file into a token-to-rank mapping."""
    fields = Path(ranks_path).read_bytes().split()
    return dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))

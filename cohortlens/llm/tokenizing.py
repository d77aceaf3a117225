"""Batch tokenization with a word-level cache to avoid re-encoding frequent words."""

import os
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from cohortlens.llm.arrays import to_binary_array, to_byte_buffer, hash_spans
from cohortlens.llm.tasks import get_worker_cached
from cohortlens.llm.words import split_words

ID_LIST_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 96 << 20
SENTENCE_PUNCTUATION = ".,;:!?"

_IS_PUNCTUATION = np.isin(np.arange(256), list(SENTENCE_PUNCTUATION.encode()))
_CACHE_SLOTS = 1 << 23
_STRINGS_PER_CALL = 1024
_WORD_DELIMITER = "~"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _AppendOnlyByteStore:
    """Append-only store of byte strings, addressed by index. Index 0 holds the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return len(self._data) + 8 * len(self._offsets)

    def extend(self, strings: pa.Array) -> None:
        """Append strings, assigning them consecutive indices."""
        data, offsets = to_byte_buffer(strings)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()

    def take(self, numbers: np.ndarray) -> pa.Array:
        """Return copies of the strings at the given indices."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            numbers
        )


class ChunkEncoder:
    """Caching encoder for texts that are pre-split into chunks which tokenize independently.

    Encoded chunks are cached, and the cache is cleared once it exceeds ``CACHE_BYTES``. Entries are
    looked up by hash and then verified byte for byte, so the ids always match those from ``encode``.
    """

    def __init__(self, encode: Callable[[Sequence[str]], pa.ListArray]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._entry_at, self._chunks, self._ids = (
            np.zeros(_CACHE_SLOTS, np.int32),
            _AppendOnlyByteStore(),
            _AppendOnlyByteStore(),
        )

    def __call__(self, chunks: pa.Array, firsts: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text ``t`` consists of ``chunks[firsts[t]:firsts[t + 1]]``."""
        dict_encoded = chunks.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        ids, offsets = to_byte_buffer(
            self._ids.take(entries).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            (offsets[firsts] // 4).astype(np.int32), ids.view(np.int32)
        )

    def _entries(self, unique_chunks: pa.Array) -> np.ndarray:
        if self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        data, offsets = to_byte_buffer(unique_chunks)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % _CACHE_SLOTS
        entries = self._entry_at[slots]
        cache_misses = np.flatnonzero(
            pc.not_equal(self._chunks.take(entries), unique_chunks)
        )
        for start in range(0, len(cache_misses), _STRINGS_PER_CALL):
            batch_indices = cache_misses[start : start + _STRINGS_PER_CALL]
            new_chunks = unique_chunks.take(batch_indices)
            ids = self._encode(decoded(new_chunks))
            entries[batch_indices] = len(self._chunks) + np.arange(len(batch_indices))
            self._ids.extend(
                to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
            )
            self._chunks.extend(new_chunks)
        self._entry_at[slots] = entries
        return entries


def sentence_marks(data: np.ndarray) -> np.ndarray:
    """Return the positions of ``SENTENCE_PUNCTUATION`` characters that directly follow an ASCII letter."""
    prev_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    prev_lowercase = data[prev_positions] | 0x20
    return (
        prev_positions[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))] + 1
    )


def decoded(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes the replacement character."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_numpy(False)
    ]


@dataclass(frozen=True)
class DocumentTokenizer:
    """A ``tokenizers`` file, which must be readable from every executor, and the end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and never merges across whitespace or between a letter
    and sentence punctuation. This produces the same ids, but encodes each distinct word only once.
    """

    path: str
    end_id: int
    by_word: bool = False

    def id_type(self) -> np.dtype:
        """Return uint16 if every token id fits in it, otherwise uint32."""
        max_id = max(
            self.end_id, *tokenizers.Tokenizer.from_file(self.path).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and their offsets. Nulls are treated as empty."""
        ids = get_worker_cached(_load_text_encoder, self.path, self.by_word)(texts)
        offsets = ids.offsets.to_numpy()
        return np.insert(
            ids.values.to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def _load_text_encoder(path: str, by_word: bool) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: Sequence[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(list(strings), add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    if not by_word:
        return lambda texts: encode(decoded(texts))

    probe_parts = [part for punct in SENTENCE_PUNCTUATION for part in ("word", punct)]
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    joined_ids = encode([" \n ".join(f"word{punct}" for punct in SENTENCE_PUNCTUATION)])
    if joined_ids.values != encode(probe_parts).values or set(added_token_chars) & set(
        SENTENCE_PUNCTUATION + " \n"
    ):
        raise ValueError(
            f"{path} merges across blanks or sentence marks, so it cannot encode word by word."
        )
    encode_chunks = ChunkEncoder(
        partial(
            _encode_joined_words, encode, encode([_WORD_DELIMITER]).values.to_numpy()
        )
    )

    def encode_words(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts, breaks=sentence_marks)
        return encode_chunks(words.strings(), words.firsts)

    return encode_words


def _encode_joined_words(
    encode: Callable, divider: np.ndarray, words: Sequence[str]
) -> pa.ListArray:
    """Encode words as one delimited string, since the tokenizer's per-text overhead exceeds its per-word cost."""
    ids = encode(
        ["".join(f"{word} {_WORD_DELIMITER} " for word in words)]
    ).values.to_numpy()
    ends = np.flatnonzero(np.isin(ids, divider))
    if len(ends) != len(words):
        return encode(words)
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))).astype(np.int32), np.delete(ids, ends)
    )

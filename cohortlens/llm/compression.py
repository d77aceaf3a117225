"""Dictionary compression for strings too short to compress on their own. All tasks share one dictionary."""

from collections.abc import Callable

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 128 << 10
SAMPLE_DOCUMENTS = 1024
SAMPLE_DOCUMENT_BYTES = 8 << 10

_COMPRESSION_LEVEL = 1
_EXAMPLE_BYTES = 256
_SAMPLE_TO_DICTIONARY_RATIO = 8
_MIN_SAMPLE_BYTES = 16 << 10
_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS
_WINDOW_LOG = 19
# Frame header (RFC 8878) with no flags set, followed by the window size. Valid for every frame produced here.
_FRAME_HEADER = bytes([0, (_WINDOW_LOG - 10) << 3])


def fit_dictionary(texts: DataFrame, row_count: int) -> bytes:
    """Train a Zstandard dictionary for a table of ``row_count`` texts. Return empty bytes if there is too little data.

    Training uses at most ``SAMPLE_DOCUMENTS`` texts no longer than ``SAMPLE_DOCUMENT_BYTES``, sampled by
    a hash of their ids. Compression is lossless with any dictionary; its quality only affects the ratio.
    """
    is_sampled = F.pmod(F.xxhash64("doc_id"), max(row_count, 1)) < SAMPLE_DOCUMENTS
    candidates = texts.filter(
        is_sampled & (F.octet_length("text") <= SAMPLE_DOCUMENT_BYTES)
    )
    sample = (
        candidates.orderBy("doc_id")
        .limit(SAMPLE_DOCUMENTS)
        .select(F.col("text").cast("binary"))
        .collect()
    )
    return train_dictionary_from_sample(b" ".join(row.text for row in sample))


def train_dictionary_from_sample(sample: bytes) -> bytes:
    """Train a dictionary for short strings like the sample. Return empty bytes if it is too small or training fails."""
    if len(sample) < _MIN_SAMPLE_BYTES:
        return b""
    examples = [
        sample[offset : offset + _EXAMPLE_BYTES]
        for offset in range(0, len(sample), _EXAMPLE_BYTES)
    ]
    size = min(DICTIONARY_BYTES, len(sample) // _SAMPLE_TO_DICTIONARY_RATIO)
    try:
        return zstandard.train_dictionary(
            size, examples, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Return a function that compresses one string and strips the constant frame header, which the reader restores."""
    parameters = zstandard.ZstdCompressionParameters(
        compression_level=_COMPRESSION_LEVEL,
        window_log=_WINDOW_LOG,
        format=_FORMAT,
        write_content_size=False,
        write_dict_id=False,
    )
    codec = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        compression_params=parameters,
    )
    return lambda data: codec.compress(data)[len(_FRAME_HEADER) :]


def make_decompressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Return a function that decompresses strings compressed with ``make_compressor``."""
    codec = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary), format=_FORMAT
    )
    return lambda blocks: codec.decompressobj().decompress(_FRAME_HEADER + blocks)

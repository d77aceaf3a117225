"""Store token ids in files of length-delimited, checksummed records, with an index for random access.

All numbers are little-endian. A ``.records`` file is a series of frames, one per document::

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload
    payload: int64 doc_id | token ids, two or four bytes each

Each checksum is a CRC-32, masked with a rotation and a constant so that data containing embedded
CRCs is still protected. The companion ``.index`` file has one ``INDEX_ENTRY`` per frame.

Each task attempt writes uniquely named files. The ``manifest`` Parquet table lists only the files from
attempts that Spark accepted, and readers rely solely on it, so a lost executor cannot cause missing
or duplicate documents.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrays import sizes_to_offsets
from cohortlens.llm.corpus import select_texts
from cohortlens.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    chunk_by_size,
    task_count,
    rebatch_by_text_size,
)
from cohortlens.llm.tokenizing import DocumentTokenizer
from cohortlens.session import checkpoint
from cohortlens.sources import storage
from cohortlens.sources.warehouse import write_table

FILE_BYTES = 256 << 20
# A frame's byte offset and size within its file, and the number of tokens before it in that file.
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<i8"), ("start", "<i8")]
)

_RECORD_HEADER = struct.Struct("<QI")
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOC_ID = struct.Struct("<q")
_MASK_OFFSET = 0xA282EAD8
_SEQUENCE_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class CorruptRecord(ValueError):
    """Raised when a frame is truncated, fails a checksum or does not match its index entry."""


def write_records(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenise the documents, write them to a new ``folder`` in ascending doc_id order and return the manifest.

    The manifest has one row per file: file, first_doc_id, n_records, n_tokens, id_bytes and start
    (the token count of all earlier files). The folder must be on a filesystem that PyArrow can write to.

    A null or empty text becomes a record with just the end token, and a text is never split across
    records. Null and duplicate ids are handled by ``corpus.deduplicate_by_key``, other columns are
    ignored, and empty input produces an empty manifest.
    """
    folder = storage.qualify_path(docs.sparkSession, folder)
    if storage.exists(docs.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds records.")
    id_type = tokenizer.id_type()
    sorted_texts = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    write = partial(_write_files, tokenizer, id_type, folder, file_bytes)
    files = checkpoint(
        map_partitions(
            sorted_texts,
            write,
            "file string, first_doc_id long, n_records long, n_tokens long",
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col("n_tokens")
    return write_table(
        files.withColumns({"id_bytes": F.lit(id_type.itemsize), "start": start}),
        f"{folder}/manifest",
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as doc_id, start (the token count of all earlier documents), n_tokens and ids.

    ``ids`` holds unsigned 32-bit integers regardless of their stored width. Corrupt data raises ``CorruptRecord``.
    """
    return map_partitions(
        _files(spark, folder),
        partial(_read_files, storage.qualify_path(spark, folder)),
        _SEQUENCE_SCHEMA,
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the rows of ``read_records`` in a random order determined by ``seed``.

    Only index entries are shuffled. Each record is then fetched by its offset.
    """
    root = storage.qualify_path(spark, folder)
    schema = (
        "file string, id_bytes int, doc_id long, offset long, size long, start long"
    )
    entries = map_partitions(
        _files(spark, folder), partial(_list_entries, root), schema
    )
    return map_partitions(
        entries.orderBy(F.xxhash64(F.lit(seed), "doc_id")),
        partial(_fetch_records, root),
        _SEQUENCE_SCHEMA,
    )


def masked_checksum(data: bytes) -> int:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF


def encode_frame(payload: bytes) -> bytes:
    """Wrap the payload in a frame with its length and checksums."""
    header = _RECORD_HEADER.pack(
        len(payload), masked_checksum(_LENGTH.pack(len(payload)))
    )
    return header + payload + _CHECKSUM.pack(masked_checksum(payload))


def decode_frame(frame: bytes) -> bytes:
    """Validate a complete frame's length and checksums and return its payload."""
    if len(frame) < _RECORD_HEADER.size + _CHECKSUM.size:
        raise CorruptRecord("A record is cut short.")
    payload = frame[_RECORD_HEADER.size : -_CHECKSUM.size]
    if _RECORD_HEADER.unpack_from(frame) != (
        len(payload),
        masked_checksum(frame[: _LENGTH.size]),
    ):
        raise CorruptRecord(
            "The length of a record is damaged, or the record is cut short."
        )
    if frame[-_CHECKSUM.size :] != _CHECKSUM.pack(masked_checksum(payload)):
        raise CorruptRecord("The content of a record is damaged.")
    return payload


def _write_files(
    tokenizer: DocumentTokenizer,
    id_type: np.dtype,
    folder: str,
    file_bytes: int,
    batches: Batches,
) -> Iterator[Columns]:
    filesystem = storage.open_executor_filesystem(folder)
    filesystem.create_dir("data")
    slices = rebatch_by_text_size(batches)
    for file_number, first_batch in enumerate(slices):
        name = f"data/{TaskContext.get().partitionId():06d}-{file_number:04d}-{uuid4().hex}"
        n_records = n_tokens = 0
        with filesystem.open_output_stream(
            f"{name}.records"
        ) as data, filesystem.open_output_stream(f"{name}.index") as index:
            for batch in chain([first_batch], slices):
                doc_ids = batch["doc_id"].to_numpy()
                ids, offsets = tokenizer.encode(batch["text"])
                frames = [
                    encode_frame(
                        _DOC_ID.pack(doc_id) + ids[start:end].astype(id_type).tobytes()
                    )
                    for doc_id, (start, end) in zip(doc_ids, pairwise(offsets))
                ]
                sizes = np.array([len(frame) for frame in frames])
                entries = [
                    doc_ids,
                    data.tell() + sizes_to_offsets(sizes)[:-1],
                    sizes,
                    n_tokens + offsets[:-1],
                ]
                index.write(np.rec.fromarrays(entries, INDEX_ENTRY).tobytes())
                data.write(b"".join(frames))
                n_records, n_tokens = n_records + len(batch), n_tokens + len(ids)
                if data.tell() >= file_bytes:
                    break
        yield [name], first_batch["doc_id"][:1], [n_records], [n_tokens]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest").repartitionByRange(
        task_count(spark), "first_doc_id"
    )


def _read_indexes(
    filesystem: fs.FileSystem, manifest: Batches
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each manifest row with its index entries, converting ``start`` to a global token offset."""
    for file_info in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with filesystem.open_input_file(f"{file_info['file']}.index") as index:
            index_bytes = bytearray(index.read())
        if len(index_bytes) != file_info["n_records"] * INDEX_ENTRY.itemsize:
            raise CorruptRecord(f"The index of {file_info['file']} has the wrong size.")
        entries = np.frombuffer(index_bytes, INDEX_ENTRY)
        entries["start"] += file_info["start"]
        yield file_info, entries


def _read_files(folder: str, manifest: Batches) -> Iterator[Columns]:
    filesystem = storage.open_executor_filesystem(folder)
    for file_info, entries in _read_indexes(filesystem, manifest):
        with filesystem.open_input_stream(
            f"{file_info['file']}.records", buffer_size=SLICE_BYTES
        ) as data:
            yield from _to_column_batches(
                _decode_sequence(data.read(size), file_info["id_bytes"], doc_id, start)
                for doc_id, _, size, start in map(np.void.item, entries)
            )


def _list_entries(folder: str, manifest: Batches) -> Iterator[Columns]:
    for file_info, entries in _read_indexes(
        storage.open_executor_filesystem(folder), manifest
    ):
        constant_columns = (
            pa.repeat(file_info[name], len(entries)) for name in ("file", "id_bytes")
        )
        yield *constant_columns, *(entries[name] for name in INDEX_ENTRY.names)


def _fetch_records(folder: str, entries: Batches) -> Iterator[Columns]:
    filesystem = storage.open_executor_filesystem(folder)

    def fetch_record(entry: dict) -> tuple:
        with filesystem.open_input_file(f"{entry['file']}.records") as data:
            frame = data.read_at(entry["size"], entry["offset"])
        return _decode_sequence(
            frame, entry["id_bytes"], entry["doc_id"], entry["start"]
        )

    return _to_column_batches(
        fetch_record(entry) for batch in entries for entry in batch.to_pylist()
    )


def _decode_sequence(frame: bytes, id_bytes: int, doc_id: int, start: int) -> tuple:
    payload = decode_frame(frame)
    if _DOC_ID.unpack_from(payload) != (doc_id,):
        raise CorruptRecord(
            f"The index entry of document {doc_id} points at another record."
        )
    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=_DOC_ID.size)
    return doc_id, start, len(ids), ids.astype("<u4").tobytes()


def _to_column_batches(sequences: Iterable[tuple]) -> Iterator[Columns]:
    for rows in chunk_by_size(
        sequences, lambda row: INDEX_ENTRY.itemsize + len(row[-1]), SLICE_BYTES
    ):
        yield tuple(zip(*rows))

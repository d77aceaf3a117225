"""Read folders as DataFrames: lines for the loaders, and whole files or file splits for the workspace jobs.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and build the file
listing on the driver. Here tasks do the listing and reading, which includes every file and scales with file count.
"""

import io
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import union_all
from cohortlens.session import checkpoint, make_importable
from cohortlens.sources import storage

BLOCK_BYTES = 64 << 20
SPLIT_BYTES = 1 << 20
SPLIT_START = "piece_start"

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10
_ROWS_PER_BATCH = 10_000
_SPLITS_PER_TASK = 16
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)\z"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative path and size of every file under ``folder``, traversing it breadth-first.

    Hadoop checksum files (``.<name>.crc``) are excluded when the file they belong to is present.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    levels = []
    pending_folders = spark.sql("SELECT '' AS path")
    while not pending_folders.isEmpty():
        levels.append(
            checkpoint(
                _flat_map_files(
                    pending_folders, folder, _entries, "path string, size long"
                )
            )
        )
        pending_folders = (
            levels[-1]
            .where("size IS NULL")
            .repartition(spark.sparkContext.defaultParallelism, "path")
        )
    return union_all(levels).where("size IS NOT NULL")


def read_lines(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read all files under a folder as lines: file_name (the relative path), line_no (1-based) and line_text.

    Large uncompressed files are split into blocks and read in parallel. Lines are numbered within each
    block, and only the per-block line counts are aggregated to compute each block's line offset.
    """
    block_size = F.when(
        F.col("path").rlike(_COMPRESSED_FILE_PATTERN), F.col("size")
    ).otherwise(block_bytes)
    block_starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, block_size)).alias(
        "block"
    )
    blocks = (
        list_files(spark, folder)
        .where("size > 0")
        .select("path", F.col("size").alias("whole"), block_starts)
    )
    blocks = blocks.withColumn("size", F.col("whole") - F.col("block")).withColumn(
        "size", F.least("size", block_size)
    )
    schema = "file_name string, block long, place long, line_text binary"
    lines = checkpoint(
        _flat_map_files(
            _repartition_by_size(blocks, block_bytes), folder, _read_block_lines, schema
        )
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    line_counts = lines.groupBy("file_name", "block").count()
    line_offsets = line_counts.select(
        "file_name",
        "block",
        (F.sum("count").over(file_window) - F.col("count")).alias("shift"),
    )
    lines_with_offsets = lookup_join(
        lines, checkpoint(line_offsets), ["file_name", "block"]
    )
    return lines_with_offsets.selectExpr(
        "file_name", "place + shift AS line_no", "string(line_text) AS line_text"
    )


def read_lines_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, for a folder with one subfolder per ``delivery``."""
    return _split_first_folder(read_lines(spark, folder), "file_name", "delivery")


def read_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``<folder>/<workspace>/`` as workspace, file_path (relative to it) and file_bytes.

    Contents are read lazily: a file is opened only if a job uses its file_bytes.
    """
    root = storage.qualify_path(spark, folder)

    @F.arrow_udf("binary")
    def read_file_bytes(paths: pa.Array) -> pa.Array:
        store = storage.open_executor_filesystem(root)
        contents = []
        for path in paths.to_pylist():
            with store.open_input_file(path) as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    listing = _repartition_by_size(list_files(spark, folder), BLOCK_BYTES)
    files = listing.select(
        F.col("path").alias("file_path"), read_file_bytes("path").alias("file_bytes")
    )
    return _split_first_folder(files, "file_path", "workspace")


def read_workspace_splits(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like ``read_workspaces``, but with one row per file split so that large files are read in parallel.

    A split's file_bytes holds the complete lines that start within ``split_bytes`` of its ``SPLIT_START`` offset.
    An empty file has one split.
    """
    make_importable(spark)
    root = storage.qualify_path(spark, folder)

    @F.arrow_udf("binary")
    def read_split_bytes(paths: pa.Array, starts: pa.Array) -> pa.Array:
        store = storage.open_executor_filesystem(root)
        locations = zip(paths.to_pylist(), starts.to_pylist())
        return pa.array(
            [_read_split(store, path, start, split_bytes) for path, start in locations],
            pa.binary(),
        )

    split_starts = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
        )
    )
    byte_ranges = list_files(spark, folder).withColumn(SPLIT_START, split_starts)
    byte_ranges = byte_ranges.withColumn(
        "size", F.least(F.col("size") - F.col(SPLIT_START), F.lit(split_bytes))
    )
    splits = _repartition_by_size(byte_ranges, _SPLITS_PER_TASK * split_bytes).select(
        F.col("path").alias("file_path"),
        SPLIT_START,
        read_split_bytes("path", SPLIT_START).alias("file_bytes"),
    )
    return _split_first_folder(splits, "file_path", "workspace")


def _split_first_folder(df: DataFrame, path_col: str, folder_col: str) -> DataFrame:
    """Move the first folder of ``path_col`` into ``folder_col``, which is an empty string for top-level files."""
    first_folder = F.regexp_extract(path_col, r"\A([^/]*)/", 1).alias(folder_col)
    return df.select(first_folder, "*").withColumn(
        path_col, F.regexp_replace(path_col, r"\A[^/]*/", "")
    )


def _repartition_by_size(df: DataFrame, bytes_per_task: int) -> DataFrame:
    total_bytes = df.select(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 1
    return df.repartition(
        math.ceil(total_bytes / max(bytes_per_task, _OPEN_COST_BYTES)), *df.columns
    )


def _flat_map_files(
    df: DataFrame,
    folder: str,
    read: Callable[[fs.FileSystem, dict], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``read`` with the folder's filesystem and each row of ``df``, and return all the rows it yields."""
    make_importable(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        partial(
            _flat_map_batches,
            storage.qualify_path(df.sparkSession, folder),
            read,
            arrow_schema,
        ),
        schema,
    )


def _flat_map_batches(
    folder: str, read: Callable, schema: pa.Schema, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    store = storage.open_executor_filesystem(folder)
    for batch in batches:
        for row in batch.to_pylist():
            for output_rows in batched(read(store, row), _ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*output_rows)), schema=schema)


def _entries(store: fs.FileSystem, folder: dict) -> Iterator[tuple]:
    entries = store.get_file_info(fs.FileSelector(folder["path"]))
    checksum_names = {f".{entry.base_name}.crc" for entry in entries}
    return (
        (entry.path, entry.size)
        for entry in entries
        if entry.base_name not in checksum_names
    )


def _read_block_lines(store: fs.FileSystem, part: dict) -> Iterator[tuple]:
    """Yield the lines that start in a block. Single-block files are read as a stream, which handles decompression."""
    path = part["path"]
    start = part["block"]
    is_whole_file = part["size"] == part["whole"]
    with io.BufferedReader(
        store.open_input_stream(path) if is_whole_file else store.open_input_file(path)
    ) as reader:
        position, block_line_no = start, 0
        if start:
            reader.seek(start - 1)
            position += len(reader.readline()) - 1
        while (is_whole_file or position < start + part["size"]) and (
            data := reader.readline()
        ):
            position += len(data)
            for line in data.splitlines():
                block_line_no += 1
                yield path, start, block_line_no, line


def _read_split(store: fs.FileSystem, path: str, start: int, size: int) -> bytes:
    """Return the raw bytes of the lines that start in a byte range. Only a line feed terminates a line."""
    with io.BufferedReader(store.open_input_file(path)) as reader:
        if start:
            reader.seek(start - 1)
            size -= len(reader.readline(size + 1)) - 1
        data = reader.read(size)
        return data + reader.readline() if data and not data.endswith(b"\n") else data

"""Run Python functions on Arrow batches of bounded size inside Spark tasks."""

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.arrays import sizes_to_offsets, run_offsets
from cohortlens.session import make_importable

# Keep slices small: the arrays derived from a text use tens of times its size in memory.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
# The columns of an output batch in schema order, as lists, NumPy arrays or Arrow arrays.
Columns = tuple

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_worker_cache: dict = {}


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition."""
    return df.mapInArrow(_make_task_function(df.sparkSession, func, schema), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to batches with about ``SLICE_BYTES`` of data in the ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, rebatch_by_text_size(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group, streaming its batches one at a time."""
    return df.groupBy(key).applyInArrow(
        _make_task_function(df.sparkSession, func, schema), schema
    )


def get_worker_cached[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached across tasks until the Python worker runs a different step."""
    if (factory, args) not in _worker_cache:
        _worker_cache[factory, args] = factory(*args)
    return _worker_cache[factory, args]


def rebatch_by_text_size(batches: Batches) -> Batches:
    """Split batches into slices with about ``SLICE_BYTES`` of text. Individual texts are never split."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), SLICE_BYTES
        )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Batches:
    """Yield slices of consecutive rows whose ``row_sizes`` sum to about ``target_size``."""
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(row_sizes)[:-1] // target_size)
    ):
        yield batch.slice(start, end - start)


def chunk_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each as soon as it reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_of(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def task_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _make_task_function(
    spark: SparkSession,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> Callable:
    """Wrap ``func`` for use with ``mapInArrow`` or ``applyInArrow``.

    Sets the Arrow batch size to ``SLICE_BYTES`` unless the session already configures it, because
    executors hold several copies of each batch in off-heap memory that Spark does not track.
    """
    make_importable(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)
    step_id = uuid4()

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_stale_memory(step_id)
        for columns in func(batches):
            arrays = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return run_task


def _release_stale_memory(step_id: Hashable) -> None:
    """Clear the worker cache and release unused memory when the worker switches to a different step."""
    if step_id not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[step_id] = None
        gc.collect()
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            malloc_trim(0)

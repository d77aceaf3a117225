"""Streaming table sinks with exactly-once semantics across restarts.

Micro-batch n publishes version n + 1 of its table. Spark replays the last batch after a restart,
so the write is skipped if that version already exists. Each batch looks up the versions it needs
by number, so its cost does not grow with the number of previous batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.reshape import create_empty_df
from cohortlens.session import default_settings, make_importable
from cohortlens.sources.warehouse import Warehouse, read_parquet_folders

# RocksDB keeps unbounded state on executor disks rather than on the heap, and changelog
# checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Number of appended parts compacted into one. The layout of existing tables depends on this value.
COMPACTION_FAN_IN = 16
# Bytes that a Python worker deduplicates at a time. Grouping needs several times this much memory.
CHUNK_BYTES = 2 * 1024 * 1024


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to the same task, so a map-side
    deduplication runs first to reduce skew.
    """
    make_importable(stream.sparkSession)
    keys_df = stream.select(*keys)
    return keys_df.mapInArrow(combine_copies, keys_df.schema).dropDuplicates()


def combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate Arrow batches in chunks of ``CHUNK_BYTES``. Duplicates across chunks are left to the state store."""
    for chunk in _chunk_batches(batches):
        yield from chunk.group_by(chunk.column_names, use_threads=False).aggregate(
            []
        ).cast(chunk.schema).to_batches()


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def get_live_versions(version: int) -> list[int]:
    """Return the version numbers that make up an append table as of ``version``, newest first.

    Compaction is tiered: a version whose number is a multiple of ``COMPACTION_FAN_IN ** k`` contains
    the rows of that many batches, for the largest such k.
    """
    live_versions, span = [], 1
    while version:
        while version % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        live_versions.append(version)
        version -= span
    return live_versions


class StreamingAppendTable:
    """An append-only table fed by a stream. Offsets and state are checkpointed in ``<name>_progress``."""

    def __init__(self, stream: DataFrame, warehouse: Warehouse, name: str):
        self.stream = stream
        self.warehouse = warehouse
        self.name = name

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "5 minutes"). If omitted, process only existing files."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
            .trigger(**trigger)
        )
        with default_settings(self.warehouse.spark, STATE_STORE_SETTINGS):
            return writer.start(
                checkpointLocation=f"{self.warehouse.root}/{self.name}_progress"
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, and return the stored table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._read_version(self.warehouse.version_number(self.name))

    def _read_version(self, version: int) -> DataFrame:
        return self._read_parts(get_live_versions(version), self.stream)

    def _read_parts(self, versions: Iterable[int], schema_df: DataFrame) -> DataFrame:
        folders = [self.warehouse.version(self.name, version) for version in versions]
        if None in folders:
            raise LookupError(f"A version that {self.name} still needs is gone.")
        return read_parquet_folders(
            self.warehouse.spark, folders, dict(schema_df.dtypes)
        )

    def _next_version(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        versions_to_compact = set(get_live_versions(batch_id)) - set(
            get_live_versions(batch_id + 1)
        )
        return batch_df.unionByName(self._read_parts(versions_to_compact, self.stream))

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_folder, batch_folder, next_folder = (
            self.warehouse.version(self.name, batch_id + offset) for offset in range(3)
        )
        if next_folder or not (batch_folder or previous_folder or batch_id == 0):
            latest_version = self.warehouse.version_number(self.name)
            raise RuntimeError(
                f"{self.name} has {latest_version} versions, which does not fit batch {batch_id}."
            )
        if batch_folder:
            # A replayed batch must still be executed, or its state updates would not be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with self.warehouse.draft(self.name, batch_id + 1) as folder:
                self._next_version(batch_df, batch_id).write.parquet(folder)


class StreamingSummaryTable(StreamingAppendTable):
    """A table that each batch replaces with ``update(batch_df, previous_df)``. ``previous_df`` is initially None."""

    def __init__(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        name: str,
        update: Callable[[DataFrame, DataFrame | None], DataFrame],
    ):
        super().__init__(stream, warehouse, name)
        self.update = update

    def _read_version(self, version: int) -> DataFrame:
        initial_df = self.update(
            create_empty_df(self.warehouse.spark, dict(self.stream.dtypes)), None
        )
        return self._read_parts([version], initial_df) if version else initial_df

    def _next_version(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.update(batch_df, self._read_version(batch_id) if batch_id else None)

"""An LSM-style store of line hashes. Each run is a Parquet table bucketed and sorted by hash.

All runs use the same bucketing, so a batch is merge-joined with them without shuffling or sorting
them. Each batch adds one run at level 0. When a level has ``fan_in`` runs, they are compacted into
one run at the next level, so both the run count and the write amplification grow logarithmically
with the number of batches.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal
from cohortlens.operators.joins import sort_merge_join
from cohortlens.schemas import to_ddl
from cohortlens.session import checkpoint, default_settings
from cohortlens.sources import storage

KEY_COLUMNS = ("high", "low")
# A 128-bit hash, its document count, and the doc_id that keeps the line (set only by the first batch with the hash).
COLUMNS = {"high": "bigint", "low": "bigint", "n_docs": "bigint", "keeper": "bigint"}

_FINISHED_MARKER = "_FINISHED"
_SORTED_SCAN_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Run(NamedTuple):
    """Metadata for a run covering batches ``first`` to ``last``. Its directory name encodes these fields."""

    first: int
    last: int
    level: int
    buckets: int
    attempt: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return "-".join(["run", *map(str, self)])


class SortedRuns:
    """The runs stored under ``path``, which a later session can resume. Supports one writer at a time.

    A run is active from the time its commit marker exists until a compacted run supersedes it, so
    a job can be interrupted at any point. ``buckets`` only applies to a new store.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("A compaction must merge at least two runs.")
        self.spark = spark
        self.folder = storage.qualify_path(spark, path)
        self.fan_in = fan_in
        run_names = (
            marker.split("/")[-2]
            for marker in storage.glob(spark, f"{self.folder}/run-*/{_FINISHED_MARKER}")
        )
        committed_runs = (Run(*map(int, name.split("-")[1:])) for name in run_names)
        self.runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if run.first == self.batches:
                self.runs.append(run)
        self.buckets = self.runs[0].buckets if self.runs else buckets

    @property
    def batches(self) -> int:
        """The number of batches added so far."""
        return self.runs[-1].last + 1 if self.runs else 0

    def add(self, batch_id: int, doc_hashes_df: DataFrame) -> None:
        """Add batch ``batch_id`` (0-based), given one (high, low, doc_id) row per hash and document.

        A new hash gets its largest doc_id as keeper; for existing hashes, only the document count
        is recorded. Adding the same batch again is idempotent.
        """
        if batch_id > self.batches:
            raise ValueError(
                f"Batch {batch_id} cannot be added before batch {self.batches}."
            )
        if batch_id == self.batches:
            counts_df = doc_hashes_df.groupBy(*KEY_COLUMNS).agg(
                F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
            )
            batch_df = new_hashes_df = checkpoint(counts_df).repartition(
                self.buckets, *KEY_COLUMNS
            )
            with self._opened(self.runs) as run_dfs:
                for run_df in run_dfs:
                    new_hashes_df = sort_merge_join(
                        new_hashes_df, run_df, KEY_COLUMNS, "left_anti"
                    )
                new_run_df = sort_merge_join(
                    batch_df.drop("keeper"),
                    new_hashes_df.drop("n_docs"),
                    KEY_COLUMNS,
                    "left",
                )
                self.runs.append(self._write(new_run_df, batch_id, batch_id, 0))
        self._compact()

    def common(self, hashes_df: DataFrame, min_docs: int) -> DataFrame:
        """Return checkpointed (high, low, keeper) rows for the given hashes found in at least ``min_docs`` documents."""
        lookup_df = (
            hashes_df.select(*KEY_COLUMNS)
            .distinct()
            .selectExpr(*KEY_COLUMNS, "0L AS n_docs", "bigint(NULL) AS keeper")
        )
        with self._opened(self.runs) as run_dfs:
            counts_df = _merge_runs(
                [lookup_df.repartition(self.buckets, *KEY_COLUMNS), *run_dfs], "left"
            )
            return checkpoint(
                counts_df.filter(F.col("n_docs") >= min_docs).drop("n_docs")
            )

    def _compact(self) -> None:
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self.fan_in
        ):
            with self._opened(level_runs) as run_dfs:
                merged_run = self._write(
                    _merge_runs(run_dfs, "full"),
                    level_runs[0].first,
                    level_runs[-1].last,
                    level_runs[0].level + 1,
                )
            self.runs[-len(level_runs) :] = [merged_run]

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        run = Run(first_batch, last_batch, level, self.buckets, uuid4().int % 10**9)
        # Use one task per bucket: Spark only relies on the sort order if each bucket is a single file.
        writer = (
            df.repartition(self.buckets, *KEY_COLUMNS)
            .write.bucketBy(self.buckets, *KEY_COLUMNS)
            .sortBy(*KEY_COLUMNS)
        )
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=f"{self.folder}/{run.name}")
        storage.create_marker(
            self.spark, f"{self.folder}/{run.name}/{_FINISHED_MARKER}"
        )
        return run

    @contextmanager
    def _opened(self, runs: Sequence[Run]) -> Iterator[list[DataFrame]]:
        """Temporarily register the runs as tables so that Spark knows their bucketing and sort order."""
        key = ", ".join(KEY_COLUMNS)
        with default_settings(self.spark, _SORTED_SCAN_SETTINGS), ExitStack() as stack:
            tables = [stack.enter_context(self._table_name()) for _ in runs]
            for table, run in zip(tables, runs):
                self.spark.sql(
                    f"CREATE TABLE {table} ({to_ddl(COLUMNS)}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
                    f" INTO {run.buckets} BUCKETS LOCATION {literal(f'{self.folder}/{run.name}')}"
                )
            yield [self.spark.table(table) for table in tables]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. The table is external, so its files remain."""
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_runs(run_dfs: Sequence[DataFrame], how: str) -> DataFrame:
    """Merge-join runs and sum their document counts. Only the first batch with a hash sets its keeper."""
    merged_df, *other_dfs = run_dfs
    for run_df in other_dfs:
        merged_df = sort_merge_join(
            merged_df, run_df.toDF(*KEY_COLUMNS, "more", "named"), KEY_COLUMNS, how
        ).selectExpr(
            *KEY_COLUMNS,
            "zeroifnull(n_docs) + zeroifnull(more) AS n_docs",
            "coalesce(keeper, named) AS keeper",
        )
    return merged_df

"""Incrementally update the staged enrolments and the cohort mart, one batch at a time.

Applying a batch publishes one version of ``cohort_batches``, containing the updated cohort mart and
the batch log. Log entries point to the folders of each batch's new staged rows, which together form
the staging table. Rows, mart and log are therefore committed atomically: an interrupted run leaves
a batch either fully applied or not applied at all.
"""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import sort_merge_join
from cohortlens.operators.reshape import create_empty_df, create_literal_df
from cohortlens.operators.shares import sum_by
from cohortlens.plans import increments
from cohortlens.schemas import COHORT_PROFILE, STAGED_ENROLMENTS
from cohortlens.session import checkpoint
from cohortlens.sources import storage
from cohortlens.sources.tables import (
    FILE_METADATA_COLUMNS,
    read_for_grouping,
    read_table,
    list_table_files,
)
from cohortlens.sources.warehouse import Warehouse, read_parquet_folders, write_table

BATCHES = "cohort_batches"
PROCESSED_FILES = "enrolment_files"

_BATCH_REPORT_COLUMNS = {
    "batch_year": "int",
    **dict.fromkeys(
        ("rows_read", "rows_rejected", "rows_inserted", "cells_changed", "rows_stored"),
        "bigint",
    ),
}


class _Batch(NamedTuple):
    batch_year: int
    rows_read: int
    rows_rejected: int
    fingerprint: int


class _BatchLogEntry(NamedTuple):
    """A committed batch. Folder paths are relative to the warehouse root."""

    batch: _Batch
    rows_inserted: int
    cells_changed: int
    rows_stored: int
    rows_folder: str
    profile_folder: str


def incremental_cohort_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge enrolments into the staging table and cohort mart, batched by year recorded, and log each batch.

    Only new or modified input files are read to detect which batches differ from the log. The result
    matches a full refresh whether batches were replayed, appended to, corrected or deleted.
    """
    warehouse = Warehouse(spark, output_dir)
    tombstones = {
        entry.batch.batch_year: _Batch(entry.batch.batch_year, 0, 0, 0)
        for entry in _read_batch_log(warehouse)
    }
    source_batches = sum_by(
        _compute_file_stats(warehouse, data_dir),
        ["batch_year"],
        *increments.BATCH_MEASURES,
    ).collect()
    batches = tombstones | {batch.batch_year: batch for batch in source_batches}
    apply_batches(
        warehouse,
        read_for_grouping(spark, data_dir, "enrolments"),
        list(batches.values()),
    )
    report_rows = (
        (*entry.batch[:3], entry.rows_inserted, entry.cells_changed, entry.rows_stored)
        for entry in _read_batch_log(warehouse)
    )
    return create_literal_df(spark, _BATCH_REPORT_COLUMNS, report_rows)


def apply_batches(
    warehouse: Warehouse, enrolments: DataFrame, batches: Sequence[Row]
) -> None:
    """Apply batches (rows of ``increments.batch_sizes``) in order. Replaying an unchanged batch is a no-op.

    A changed batch can affect which rows are new in later batches, so the log is rolled back to
    just before it and all batches from that point on are reapplied.
    """
    log = _read_batch_log(warehouse)
    committed_batches = {entry.batch.batch_year: entry.batch for entry in log}
    target_batches = committed_batches | {
        batch.batch_year: _Batch(*map(int, batch)) for batch in batches
    }
    changed_years = [
        year
        for year in target_batches
        if target_batches[year] != committed_batches.get(year)
    ]
    if not changed_years:
        return
    log = [entry for entry in log if entry.batch.batch_year < min(changed_years)]
    pending_batches = sorted(
        batch
        for year, batch in target_batches.items()
        if year >= min(changed_years) and batch.rows_read
    )
    if not pending_batches:
        with warehouse.draft(BATCHES) as folder:
            storage.write_json(warehouse.spark, f"{folder}/log.json", log)
        return

    new_rows = increments.get_first_seen_rows(
        enrolments, [batch.batch_year for batch in pending_batches]
    )
    if log:
        new_rows = increments.filter_new_rows(
            checkpoint(new_rows), _read_staged_rows(warehouse, log)
        )
    run_folder = f"{BATCHES}/rows-{uuid4().hex}"
    new_rows.write.partitionBy("batch_year").parquet(f"{warehouse.root}/{run_folder}")
    for batch in pending_batches:
        log = _commit_batch(
            warehouse, log, batch, f"{run_folder}/batch_year={batch.batch_year}"
        )


def read_stored_enrolments(warehouse: Warehouse) -> DataFrame:
    """Read the staged enrolments of all committed batches."""
    return _read_staged_rows(warehouse, _read_batch_log(warehouse))


def read_stored_profile(warehouse: Warehouse) -> DataFrame:
    """Read the cohort mart as of the last committed batch."""
    return _read_latest_profile(warehouse, _read_batch_log(warehouse))


def _compute_file_stats(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Compute ``increments.batch_sizes`` per input file, reusing stored stats to avoid rereading unchanged files."""
    spark = warehouse.spark
    metadata_cols = list(FILE_METADATA_COLUMNS)
    enrolments = read_table(spark, data_dir, "enrolments").withColumns(
        {name: F.col(f"_metadata.{name}") for name in metadata_cols}
    )
    if not warehouse.has(PROCESSED_FILES):
        return warehouse.publish(
            PROCESSED_FILES, increments.batch_sizes(enrolments, metadata_cols)
        )

    processed_files = warehouse.read(PROCESSED_FILES)
    current_files = list_table_files(spark, data_dir, "enrolments")
    unchanged_stats = sort_merge_join(
        processed_files, current_files, metadata_cols, "left_semi"
    )
    # Safe to collect: these are only paths, and Spark's reader already holds the full file listing.
    new_paths = [
        file.file_path
        for file in sort_merge_join(
            current_files, processed_files, metadata_cols, "left_anti"
        ).collect()
    ]
    new_stats = increments.batch_sizes(
        enrolments.filter(F.col("file_path").isin(new_paths)), metadata_cols
    )
    return (
        warehouse.publish(PROCESSED_FILES, unchanged_stats.unionByName(new_stats))
        if new_paths
        else unchanged_stats
    )


def _commit_batch(
    warehouse: Warehouse, log: list[_BatchLogEntry], batch: _Batch, rows_folder: str
) -> list[_BatchLogEntry]:
    spark, root = warehouse.spark, warehouse.root
    has_rows = storage.exists(spark, f"{root}/{rows_folder}")
    new_rows = read_parquet_folders(
        spark, [f"{root}/{rows_folder}"] if has_rows else [], STAGED_ENROLMENTS
    )
    with warehouse.draft(BATCHES) as folder:
        profile = write_table(
            increments.upsert_cohort_profile(
                _read_latest_profile(warehouse, log), new_rows
            ),
            f"{folder}/cohort_profile",
        )
        counts = profile.selectExpr(
            "zeroifnull(sum(nb_added))",
            "count(nb_added)",
            "zeroifnull(sum(nb_etudiants))",
        )
        log = [
            *log,
            _BatchLogEntry(
                batch,
                *counts.first(),
                rows_folder,
                f"{folder.removeprefix(f'{root}/')}/cohort_profile",
            ),
        ]
        storage.write_json(spark, f"{folder}/log.json", log)
    return log


def _read_staged_rows(warehouse: Warehouse, log: Sequence[_BatchLogEntry]) -> DataFrame:
    folders = [
        f"{warehouse.root}/{entry.rows_folder}" for entry in log if entry.rows_inserted
    ]
    return read_parquet_folders(warehouse.spark, folders, STAGED_ENROLMENTS)


def _read_latest_profile(
    warehouse: Warehouse, log: Sequence[_BatchLogEntry]
) -> DataFrame:
    if not log:
        return create_empty_df(warehouse.spark, COHORT_PROFILE)
    return read_parquet_folders(
        warehouse.spark, [f"{warehouse.root}/{log[-1].profile_folder}"], COHORT_PROFILE
    )


def _read_batch_log(warehouse: Warehouse) -> list[_BatchLogEntry]:
    """Return the committed batches in order, one entry per year."""
    if not warehouse.has(BATCHES):
        return []
    entries = storage.read_json(
        warehouse.spark, f"{warehouse.location(BATCHES)}/log.json"
    )
    return [_BatchLogEntry(_Batch(*batch), *rest) for batch, *rest in entries]

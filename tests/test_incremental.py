"""Test that incremental refreshes match the full build when batches are interrupted, replayed or extended."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from cohortlens.jobs import incremental
from cohortlens.plans import increments
from cohortlens.plans.increments import batch_sizes
from cohortlens.schemas import ENROLMENTS
from cohortlens.session import checkpoint
from cohortlens.sources import storage
from cohortlens.sources.tables import read_table
from cohortlens.sources.warehouse import Warehouse
from tests.samples import enrolment_row
from tests.support import (
    arrow_table,
    assert_matches_sql,
    get_physical_plan,
    read_raw_rows,
    write_tables,
)


def assert_equals_full_build(warehouse: Warehouse, data_dir: str) -> None:
    assert_matches_sql(
        incremental.read_stored_enrolments(warehouse), data_dir, "stage_enrolments"
    )
    assert_matches_sql(
        incremental.read_stored_profile(warehouse), data_dir, "cohort_profile"
    )


def test_refresh_resumes_after_mid_batch_failure(
    spark, monkeypatch, odd_dir, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    original_create_marker = storage.create_marker

    def fail_before_third_batch_commit(session, path):
        if len(warehouse.versions(incremental.BATCHES)) == 2:
            raise InterruptedError
        original_create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "create_marker", fail_before_third_batch_commit)
        incremental.incremental_cohort_refresh(spark, odd_dir, output_dir)
    committed_versions = warehouse.versions(incremental.BATCHES)

    log_df = incremental.incremental_cohort_refresh(spark, odd_dir, output_dir)

    assert_matches_sql(log_df, odd_dir, "incremental_cohort_refresh")
    assert_equals_full_build(warehouse, odd_dir)
    assert (
        len(committed_versions) == 2
        and warehouse.versions(incremental.BATCHES)[:2] == committed_versions
    )
    assert len(warehouse.versions(incremental.BATCHES)) == log_df.count()


def test_batch_replay_is_idempotent(spark, worked_dir, output_dir):
    warehouse = Warehouse(spark, output_dir)
    enrolments_df = read_table(spark, worked_dir, "enrolments")
    incremental.incremental_cohort_refresh(spark, worked_dir, output_dir)
    incremental.apply_batches(
        warehouse, enrolments_df, batch_sizes(enrolments_df).collect()
    )
    log_df = incremental.incremental_cohort_refresh(spark, worked_dir, output_dir)
    assert_matches_sql(log_df, worked_dir, "incremental_cohort_refresh")
    assert_equals_full_build(warehouse, worked_dir)
    assert (
        warehouse.version_number(incremental.BATCHES)
        == warehouse.version_number(incremental.PROCESSED_FILES)
        == 1
    )


def test_batch_with_new_rows_is_reprocessed(spark, odd_dir, tmp_path, output_dir):
    initial_rows = [
        row
        for row in read_raw_rows(odd_dir, "enrolments")
        if row[-1] < datetime(2023, 3, 1, tzinfo=UTC)
    ]
    for data_dir in (write_tables(tmp_path / "data", enrolments=initial_rows), odd_dir):
        log_df = incremental.incremental_cohort_refresh(spark, data_dir, output_dir)
    assert_matches_sql(log_df, odd_dir, "incremental_cohort_refresh")
    assert_equals_full_build(Warehouse(spark, output_dir), odd_dir)


def test_refresh_matches_full_build_after_row_updates_and_row_or_batch_deletes(
    spark, tmp_path, output_dir
):
    snapshots = [
        {2022: "AB", 2023: "BC", 2024: "D"},
        {2022: "AB", 2023: "BC", 2024: "E"},
        {2022: "AC", 2023: "BC", 2024: "E"},
        {2022: "AC", 2023: "B"},
        {2022: "AC"},
    ]
    for users_by_year in snapshots:
        rows = [
            enrolment_row(user, at=datetime(year, 5, 1, tzinfo=UTC))
            for year in users_by_year
            for user in users_by_year[year]
        ]
        data_dir = write_tables(tmp_path / "data", enrolments=rows)
        log_df = incremental.incremental_cohort_refresh(spark, data_dir, output_dir)
        assert_matches_sql(log_df, data_dir, "incremental_cohort_refresh")
        assert_equals_full_build(Warehouse(spark, output_dir), data_dir)


def test_batch_sizing_scans_only_new_files_and_stored_rows_are_not_shuffled(
    spark, monkeypatch, tmp_path, output_dir
):
    table_dir = tmp_path / "my data" / "enrolments.parquet"
    scanned_row_counts = []
    table_dir.mkdir(parents=True)
    monkeypatch.setattr(
        increments,
        "batch_sizes",
        lambda df, by: scanned_row_counts.append(df.count()) or batch_sizes(df, by),
    )
    for year, row_count in ((2023, 5), (2024, 2)):
        rows = [
            enrolment_row(f"U{i}", at=datetime(year, 5, 1, tzinfo=UTC))
            for i in range(row_count)
        ]
        pq.write_table(arrow_table(ENROLMENTS, rows), table_dir / f"{year}.parquet")
        incremental.incremental_cohort_refresh(spark, str(table_dir.parent), output_dir)
    assert scanned_row_counts == [5, 2]

    stored_df = incremental.read_stored_enrolments(Warehouse(spark, output_dir))
    plan = get_physical_plan(
        increments.filter_new_rows(checkpoint(stored_df.limit(1)), stored_df)
    )
    assert (
        "Exchange" not in plan[plan.index("BroadcastHashJoin") : plan.index("FileScan")]
    )

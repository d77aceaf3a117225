"""Test that a larger enrolments table increases task count rather than task size, without changing results."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortlens.jobs import builds, inputs
from cohortlens.jobs.catalog import JOBS
from cohortlens.schemas import ENROLMENTS
from cohortlens.sources import sizing
from cohortlens.sources.tables import table_path
from cohortlens.sources.warehouse import Warehouse
from tests.samples import enrolment_row
from tests.support import (
    arrow_table,
    assert_matches_sql,
    get_physical_plan,
    read_raw_rows,
    settings,
    write_tables,
)

TASKS = 24


@pytest.fixture
def large_dir(spark, monkeypatch, tmp_path, odd_dir) -> Iterator[str]:
    """Yield a data directory whose enrolments table is sized to fill ``TASKS`` tasks."""
    rows = [enrolment_row(f"S{i}") for i in range(12_000)] + read_raw_rows(
        odd_dir, "enrolments"
    )
    data_dir = write_tables(
        tmp_path / "large", population_wide=read_raw_rows(odd_dir, "population_wide")
    )
    path = Path(table_path(data_dir, "enrolments"))
    pq.write_table(arrow_table(ENROLMENTS, rows), path, row_group_size=200)
    monkeypatch.setattr(sizing, "TASK_BYTES", path.stat().st_size // TASKS)
    # Each task reads only a few KB, so scale down Spark's 1 MB minimum partition size to match.
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "256"}
    ):
        yield data_dir


def count_tasks_by_stage(spark, job_group: str, action) -> list[int]:
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = sorted(
        {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    )
    return [
        stage.numTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]


def test_cube_scan_and_aggregation_use_small_tasks(spark, large_dir):
    name = "distinct_students_cube"
    original_conf = spark.conf.getAll
    task_counts = count_tasks_by_stage(
        spark,
        name,
        lambda: assert_matches_sql(JOBS[name](spark, large_dir), large_dir, name),
    )
    assert min(task_counts[:2]) >= TASKS
    assert spark.conf.getAll == original_conf


def test_warehouse_build_and_validation_use_small_tasks(spark, large_dir, output_dir):
    original_conf = spark.conf.getAll
    warehouse = Warehouse(spark, output_dir)
    build_task_counts = count_tasks_by_stage(
        spark, "building", lambda: builds.build_warehouse(spark, large_dir, output_dir)
    )
    export_task_counts = count_tasks_by_stage(
        spark, "exporting", lambda: builds.export_from_warehouse(spark, output_dir)
    )
    # Both jobs scan the enrolments in one stage and deduplicate them in another.
    assert (
        min(build_task_counts[:2]) >= TASKS and sorted(export_task_counts)[-2] >= TASKS
    )
    assert spark.conf.getAll == original_conf
    assert_matches_sql(spark.table("stage_enrolments"), large_dir, "stage_enrolments")
    assert_matches_sql(warehouse.read("unified_mart"), large_dir, "unified_mart")
    assert_matches_sql(
        warehouse.read(builds.CHECK_RESULTS), large_dir, "run_declared_checks"
    )


@pytest.mark.parametrize(
    "name", ["cohort_profile", "stage_enrolments", "count_duplicates", "staging_funnel"]
)
def test_small_tasks_do_not_change_results(spark, large_dir, name):
    assert_matches_sql(JOBS[name](spark, large_dir), large_dir, name)


def test_large_scan_preserves_caller_session_and_filter_pushdown(spark, large_dir):
    accepted_df = inputs.read_accepted(spark, large_dir).select("user_id")
    assert accepted_df.sparkSession is spark
    assert (
        accepted_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_000
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(accepted_df)
    assert (
        "StringContains(path_category_name,Data)" in plan
        and "recorded_at" not in plan
        and "Union" not in plan
    )


def test_preserves_session_config_with_smaller_shuffle_partitions(spark, large_dir):
    user_conf = {
        "spark.sql.shuffle.partitions": "500",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with settings(spark, user_conf):
        with sizing.small_shuffle_tasks(spark, table_path(large_dir, "enrolments")):
            assert list(map(spark.conf.get, user_conf)) == ["500", "1024"]
        assert spark.conf.getAll.items() >= user_conf.items()


def test_read_succeeds_when_cluster_config_is_set_after_session_start(spark, large_dir):
    session = SparkSession.builder.config("spark.task.maxFailures", "4").getOrCreate()
    assert inputs.read_accepted(session, large_dir).count() > 12_000


def test_missing_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        inputs.read_accepted(spark, str(tmp_path))


def test_stored_view_validation_does_not_coalesce_partitions(
    spark, worked_dir, output_dir
):
    builds.build_warehouse(spark, worked_dir, output_dir)
    with settings(spark, {"spark.sql.shuffle.partitions": str(TASKS)}):
        assert TASKS in count_tasks_by_stage(
            spark, "unmerged", lambda: builds.export_from_warehouse(spark, output_dir)
        )

"""Tests that publishing is atomic and is blocked by failed data quality checks."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlens.jobs import audits, builds
from cohortlens.operators.checks import DataQualityError
from cohortlens.plans import marts, staging
from cohortlens.plans.checks import DECLARED_CHECKS, check_models
from cohortlens.sources import sizing, storage
from cohortlens.sources.tables import read_table
from cohortlens.sources.warehouse import Warehouse
from cohortlens.vocabulary import STUDENT_BANDS
from tests.samples import enrolment_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    write_tables,
)

VIEWS = ["stage_enrolments", "stage_population"]
TABLES = [name for name in DECLARED_CHECKS if name not in VIEWS]


def corrupt_output(monkeypatch, module, func_name: str, corrupt_fn) -> None:
    original = getattr(module, func_name)
    monkeypatch.setattr(module, func_name, lambda *args: corrupt_fn(original(*args)))


def test_failed_write_preserves_previous_version(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.publish(
            "numbers", spark.range(100).filter("assert_true(id < 99) IS NULL")
        )
    assert warehouse.read("numbers").count() == 3

    warehouse.publish("numbers", spark.range(5))
    assert [
        spark.read.parquet(version_dir).count()
        for version_dir in warehouse.versions("numbers")
    ] == [3, 5]


def test_reading_unpublished_table_raises(spark, output_dir):
    with pytest.raises(LookupError):
        Warehouse(spark, output_dir).read("numbers")


def test_rebuild_replaces_all_models(spark, worked_dir, odd_dir, output_dir):
    for data_dir in (worked_dir, odd_dir):
        builds.build_warehouse(spark, data_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    for name in DECLARED_CHECKS:
        assert_matches_sql(
            spark.table(name) if name in VIEWS else warehouse.read(name), odd_dir, name
        )
    assert_matches_sql(
        warehouse.read(builds.CHECK_RESULTS), odd_dir, "run_declared_checks"
    )


def test_failed_mart_check_blocks_publishing_all_models(
    spark, monkeypatch, worked_dir, odd_dir, output_dir
):
    builds.build_warehouse(spark, worked_dir, output_dir)
    corrupt_output(
        monkeypatch,
        marts,
        "unified_mart",
        lambda df: df.withColumn("gender", F.lower("gender")),
    )

    with pytest.raises(DataQualityError) as exc_info:
        builds.build_warehouse(spark, odd_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert {check["check_name"] for check in exc_info.value.failed} == {
        "accepted_values",
        "row_contract",
    }
    assert warehouse.read(builds.CHECK_RESULTS).filter("NOT passed").count() == 2
    assert all(len(warehouse.versions(name)) == 1 for name in TABLES)
    for view in (
        spark.table("stage_enrolments"),
        builds.open_models(warehouse)["stage_enrolments"],
    ):
        assert_matches_sql(view, worked_dir, "stage_enrolments")


def test_build_publishes_all_models_atomically(
    spark, monkeypatch, worked_dir, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    create_marker = storage.create_marker
    observed_versions = []
    builds.build_warehouse(spark, worked_dir, output_dir)

    def create_marker_spy(session, path):
        create_marker(session, path)
        observed_versions.append(
            {warehouse.version_number(name) for name in (*TABLES, builds.STAGING_VIEWS)}
        )

    monkeypatch.setattr(storage, "create_marker", create_marker_spy)
    builds.build_warehouse(spark, worked_dir, output_dir)
    assert observed_versions == [{1}] * 7 + [{2}]


def test_reconcile_cohort_scans_enrolments_once(spark, small_dir):
    enrolments_df, population_wide_df = (
        read_table(spark, small_dir, name) for name in ("enrolments", "population_wide")
    )
    reconciled_df = builds._build_tables(
        staging.stage_enrolments(enrolments_df), population_wide_df
    )["reconcile_cohort"]
    assert get_physical_plan(reconciled_df).count("FileScan parquet [user_id") == 1


@pytest.mark.parametrize("task_bytes", [sizing.TASK_BYTES, 1024])
def test_build_aggregates_students_once(
    spark, monkeypatch, worked_dir, output_dir, task_bytes
):
    checkpoint_all, plans = builds.checkpoint_all, []

    def checkpoint_all_spy(headcounts_df, population_df):
        plans.append(get_physical_plan(headcounts_df))
        return checkpoint_all(headcounts_df, population_df)

    def check_models_spy(models):
        if "stage_enrolments" in models:
            plans.append(
                get_physical_plan(
                    check_models({"stage_enrolments": models["stage_enrolments"]})
                )
            )
        return check_models(models)

    monkeypatch.setattr(sizing, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(builds, "checkpoint_all", checkpoint_all_spy)
    monkeypatch.setattr(builds, "check_models", check_models_spy)
    builds.build_warehouse(spark, worked_dir, output_dir)

    checks_plan, headcounts_plan = (
        plan[: plan.index("InMemoryTableScan")] for plan in plans
    )
    assert "hashpartitioning" not in checks_plan and "user_id" not in headcounts_plan


def test_build_keeps_distinct_rows_per_student_and_drops_invalid_rows(
    spark, tmp_path, output_dir
):
    # Synthetic rows: each student in every age band and gender, then a null and an unknown label in each column.
    valid_row = enrolment_row()
    rows = [
        (user_id, valid_row[1], band, gender, *valid_row[4:])
        for user_id in ("S1", " S1 ", "")
        for band in STUDENT_BANDS
        for gender in ("F", "homme", None, "?")
    ]
    rows += [
        (*valid_row[:i], bad_value, *valid_row[i + 1 :])
        for i in range(6)
        for bad_value in (None, "?")
    ]
    data_dir = write_tables(tmp_path / "data", enrolments=rows * 3)

    builds.build_warehouse(spark, data_dir, output_dir)

    models = builds.open_models(Warehouse(spark, output_dir))
    assert models["stage_enrolments"].filter("user_id = ''").count() == 3 * len(
        STUDENT_BANDS
    )
    for name, model_df in models.items():
        assert_matches_sql(model_df, data_dir, name)


def test_patch_replaces_rows_by_key_without_rewriting_other_rows(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish("numbers", spark.range(4).withColumn("age", F.lit("old")))
    warehouse.patch(
        "numbers", spark.range(3), spark.range(2).withColumn("age", F.lit("new"))
    )
    warehouse.patch(
        "numbers", spark.range(1), spark.range(1).withColumn("age", F.lit("newest"))
    )
    assert_same_rows(warehouse.read("numbers"), [(0, "newest"), (1, "new"), (3, "old")])
    assert spark.read.parquet(warehouse.location("numbers")).count() == 2


def test_failed_staging_check_skips_downstream_models(
    spark, monkeypatch, worked_dir, output_dir
):
    corrupt_output(monkeypatch, staging, "stage_enrolments", lambda df: df.union(df))
    monkeypatch.setattr(marts, "cohort_profile", pytest.fail)

    with pytest.raises(DataQualityError):
        builds.build_warehouse(spark, worked_dir, output_dir)

    failed_checks_df = (
        Warehouse(spark, output_dir).read(builds.CHECK_RESULTS).filter("NOT passed")
    )
    assert_same_rows(
        failed_checks_df, [("stage_enrolments", "unique_grain", "*", 12, 6, False)]
    )


@pytest.mark.parametrize(
    "job",
    [builds.run_declared_checks, builds.export_unified_csv, builds.refresh_from_csv],
)
def test_failed_check_raises_and_skips_export(
    spark, monkeypatch, small_dir, output_dir, job
):
    corrupt_output(
        monkeypatch,
        marts,
        "gender_summary",
        lambda df: df.withColumn("join_scope", F.lit("unknown")),
    )
    with pytest.raises(DataQualityError):
        job(spark, small_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.has(builds.CHECK_RESULTS) and not warehouse.has(
        builds.UNIFIED_EXPORT
    )


def test_every_declared_check_fails_on_invalid_data(spark, worked_dir, output_dir):
    builds.build_warehouse(spark, worked_dir, output_dir)
    invalid_models = {}
    for name in DECLARED_CHECKS:
        model_df = (
            spark.table(name)
            if name in VIEWS
            else Warehouse(spark, output_dir).read(name)
        )
        # Synthetic bad data: one all-null row and two identical rows of invalid values.
        column_exprs = (
            f"CAST(IF(id = 0, NULL, 7) AS {dtype}) AS {column}"
            for column, dtype in model_df.dtypes
        )
        invalid_models[name] = spark.range(3).selectExpr(*column_exprs)

    results = check_models(invalid_models).collect()

    expected_failures = {
        "not_null": 1,
        "accepted_values": 2,
        "unique_grain": 1,
        "row_contract": 3,
    }
    assert len(results) == 46
    assert all(
        row[-3:] == (3, expected_failures[row.check_name], False) for row in results
    )


def test_quarantine_contains_raw_rows_with_rejection_reason(spark, odd_dir, output_dir):
    funnel_df = audits.staging_funnel(spark, odd_dir, output_dir)
    quarantine_df = Warehouse(spark, output_dir).read("quarantined_enrolments")
    assert (
        quarantine_df.drop("outcome")
        .exceptAll(read_table(spark, odd_dir, "enrolments"))
        .isEmpty()
    )
    assert_same_rows(
        quarantine_df.groupBy("outcome").count(),
        funnel_df.filter("outcome NOT IN ('kept', 'duplicate')"),
    )

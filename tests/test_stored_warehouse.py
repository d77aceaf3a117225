"""Tests for reports, checks and exports that read models published by a previous run."""

import inspect

import pytest
from pyspark.sql import functions as F

from cohortlens.jobs import builds, bundle
from cohortlens.jobs.catalog import JOBS
from cohortlens.operators.checks import DataQualityError
from cohortlens.operators.ranking import sort_by
from cohortlens.plans import feeds, reports
from cohortlens.plans.checks import DECLARED_CHECKS
from cohortlens.sources import exports
from cohortlens.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    track_table_reads,
    with_read_counter,
)

MARTS = ("cohort_profile", "population_by_region_age", "gender_summary", "unified_mart")
JOBS_WITH_SOURCE_PARAM = [
    name for name, job in JOBS.items() if "source" in inspect.signature(job).parameters
]
JOBS_REQUIRING_VIEWS = ("run_declared_checks", "export_unified_csv")


@pytest.fixture(scope="module")
def built(spark, odd_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    builds.build_warehouse(spark, odd_dir, warehouse.root)
    return warehouse


@pytest.fixture
def marts_only(spark, built) -> Warehouse:
    """Return a warehouse containing only the marts, with no reference to the raw tables."""
    warehouse = Warehouse(spark)
    for name in MARTS:
        warehouse.publish(name, built.read(name))
    return warehouse


def test_new_session_opens_all_published_models(spark, odd_dir, built):
    models = builds.open_models(Warehouse(spark.newSession(), built.root))
    for name in DECLARED_CHECKS:
        assert_matches_sql(models[name], odd_dir, name)


def test_reports_are_built_from_stored_marts(spark, odd_dir, marts_only):
    assert_matches_sql(
        bundle.report_from_warehouse(spark, marts_only.root), odd_dir, "dashboard_feed"
    )
    manifest = spark.read.parquet(f"{marts_only.location(bundle.BUNDLE)}/manifest")
    assert_matches_sql(manifest, odd_dir, "export_report_bundle")
    assert all(marts_only.version_number(name) == 1 for name in MARTS)

    for name in MARTS:
        marts_only.publish(name, marts_only.read(name).limit(0))
    assert bundle.report_from_warehouse(spark, marts_only.root).collect() == []


@pytest.mark.parametrize(
    "job", [bundle.report_from_warehouse, builds.export_from_warehouse]
)
def test_missing_model_raises_lookup_error(spark, output_dir, job):
    with pytest.raises(LookupError):
        job(spark, output_dir)


def test_invalid_stored_mart_blocks_export(spark, worked_dir, output_dir):
    builds.build_warehouse(spark, worked_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(
        builds.export_from_warehouse(spark, output_dir),
        [
            ("stage_enrolments", 6, 0, None, None),
            ("stage_population", 60, 0, None, None),
            ("reconcile_cohort", 39, 0, None, None),
            ("cohort_profile", 6, 0, 6, None),
            ("population_by_region_age", 36, 0, None, None),
            ("gender_summary", 7, 0, 5, None),
            ("unified_mart", 5, 0, 5, 5),
        ],
    )
    mart_df = warehouse.read("unified_mart")
    export_path = warehouse.location(builds.UNIFIED_EXPORT)
    assert_same_rows(exports.read_csv(spark, export_path, mart_df.schema), mart_df)

    # Inject synthetic invalid values into the published mart.
    warehouse.publish("unified_mart", mart_df.withColumn("gender", F.lit("x")))
    with pytest.raises(DataQualityError):
        builds.run_declared_checks(spark, warehouse, output_dir)
    with pytest.raises(DataQualityError):
        builds.export_from_warehouse(spark, output_dir)
    assert warehouse.location(builds.UNIFIED_EXPORT) == export_path
    assert_same_rows(
        warehouse.read(builds.EXPORT_SUMMARY).filter("checks_failed > 0"),
        [("unified_mart", 5, 2, 5, None)],
    )


def test_export_validates_and_aggregates_mart_in_single_scan(
    spark, monkeypatch, odd_dir, built
):
    row_counts = {
        name: built.read(name).count() for name in ("cohort_profile", "gender_summary")
    }
    read_counters = track_table_reads(monkeypatch, built, row_counts)
    expected_dtypes = built.read(builds.CHECK_RESULTS).dtypes

    builds.export_from_warehouse(spark, built.root)

    assert {
        name: counter.value for name, counter in read_counters.items()
    } == row_counts
    assert built.read(builds.CHECK_RESULTS).dtypes == expected_dtypes
    assert_matches_sql(built.read(builds.CHECK_RESULTS), odd_dir, "run_declared_checks")


def test_export_summary_handles_empty_marts_nulls_and_duplicates(
    spark, worked_dir, output_dir
):
    builds.build_warehouse(spark, worked_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    profile_df, summary_df, mart_df = map(
        warehouse.read, ("cohort_profile", "gender_summary", "unified_mart")
    )
    # Inject synthetic data quality issues into the published marts.
    warehouse.publish(
        "cohort_profile",
        profile_df.withColumn("nb_etudiants", F.lit(None).cast("bigint")),
    )
    warehouse.publish("gender_summary", summary_df.limit(0))
    warehouse.publish("unified_mart", mart_df.union(mart_df))

    with pytest.raises(DataQualityError) as exc_info:
        builds.export_from_warehouse(spark, output_dir)

    failed_checks = [check.values() for check in exc_info.value.failed]
    assert_same_rows(
        failed_checks, [("cohort_profile", "not_null", "nb_etudiants", 6, 6, False)]
    )
    assert_same_rows(
        warehouse.read(builds.EXPORT_SUMMARY).filter("summed_students IS NOT NULL"),
        [
            ("cohort_profile", 6, 1, 0, None),
            ("gender_summary", 0, 0, 0, None),
            ("unified_mart", 10, 0, 10, None),
        ],
    )


def test_bundle_reads_each_mart_once_and_computes_each_report_once(
    spark, monkeypatch, built
):
    row_counts = {name: built.read(name).count() for name in MARTS[:3]}
    read_counters = track_table_reads(monkeypatch, built, row_counts)
    age_row_counter = spark.sparkContext.accumulator(0)
    sum_by = reports.sum_by

    def sum_by_spy(df, keys, *measures):
        return sum_by(
            with_read_counter(df, age_row_counter) if keys == ["age_group"] else df,
            keys,
            *measures,
        )

    monkeypatch.setattr(reports, "sum_by", sum_by_spy)
    bundle.report_from_warehouse(spark, built.root)

    assert {
        name: counter.value for name, counter in read_counters.items()
    } == row_counts
    # The students-by-age aggregate is a standalone output and is also reused by both feeds.
    assert age_row_counter.value == row_counts["cohort_profile"]


def test_bundle_feeds_match_standalone_feeds_with_nulls_and_duplicates(
    spark, marts_only
):
    for name in MARTS[:2]:
        mart_df = corrupted_df = marts_only.read(name)
        # Synthetic corruption: append a copy of the mart with about a third of each column set to null.
        for column in mart_df.columns:
            corrupted_df = corrupted_df.withColumn(
                column,
                F.when(F.hash(F.lit(column), *mart_df.columns) % 3 != 0, F.col(column)),
            )
        marts_only.publish(name, mart_df.union(corrupted_df))

    bundle.report_from_warehouse(spark, marts_only.root)

    for name, build_feed, sort_keys in (
        ("pbi_dashboard_unifie", feeds.dashboard_feed, feeds.DASHBOARD_ORDER),
        (
            "indicateurs_reproductibles_final",
            feeds.indicator_feed,
            feeds.INDICATOR_ORDER,
        ),
    ):
        standalone_df = sort_by(
            build_feed(*map(marts_only.read, MARTS[:2])), *sort_keys
        )
        path = f"{marts_only.location(bundle.BUNDLE)}/{name}.csv"
        actual, expected = (
            exports.read_csv(spark, path, standalone_df.schema).collect(),
            standalone_df.collect(),
        )
        assert_same_rows(actual, expected)
        assert [row[:-1] for row in actual] == [row[:-1] for row in expected]

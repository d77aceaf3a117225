"""Test physical plan properties that only matter at scale, and the sort order of job results."""

import re
from functools import cmp_to_key

import pytest

from cohortlens.jobs import inputs
from cohortlens.jobs.catalog import JOBS
from cohortlens.plans import audits, headcounts, marts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)

BROADCAST_JOIN_JOBS = [
    "reconcile_cohort",
    "enrich_population",
    "merge_population_revisions",
    "load_population_csv",
    "input_manifest",
    "suggest_region_aliases",
    "regional_growth",
    "predict_return",
    "apply_resent_files",
    "release_anonymous_cohort",
    "count_file_students",
]

FILE_JOBS = [
    "clean_report_files",
    "summary_trend_from_files",
    "age_shares_from_export",
    "profile_report_files",
    "check_export_rows",
    "count_file_duplicates",
    "audit_file_headcounts",
    "audit_file_regions",
    "count_file_students",
    "audit_file_join_scope",
]

SORT_KEYS_BY_JOB = {
    "cohort_by_year": "year_path_started",
    "cohort_by_year_gender": "year_path_started gender",
    "cohort_by_year_region": "year_path_started -nb_etudiants",
    "cohort_by_gender": "-nb_etudiants",
    "cohort_by_gender_with_unknown": "gender",
    "cohort_by_age": "-nb_etudiants",
    "cohort_by_region": "-nb_etudiants",
    "gender_share_by_year": "year_path_started gender",
    "age_share_by_year": "year_path_started age_group",
    "population_by_year_gender": "year gender",
    "women_share_vs_population": "year",
    "region_representation": "-ecart_points",
    "summary_by_year": "year",
    "women_gap_by_year": "year",
    "absolute_gap_by_year": "year",
    "indicator_feed": "metric_id year region gender age_group",
    "dashboard_feed": "page visual metric series year region gender age_group",
    "unexpected_labels": "-nb_rows",
    "audit_population_load": "is_drom",
    "audit_overseas_departments": "department_code",
    "profile_raw_tables": "table_name -null_count",
}


def unified_mart(spark, data_dir):
    return marts.unified_mart(
        inputs.read_headcounts(spark, data_dir), inputs.read_population(spark, data_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        unified_mart,
        *map(
            JOBS.get,
            ["summary_by_year", "adult_representation", "distinct_students_cube"],
        ),
    ],
)
def test_enrolments_are_scanned_once_and_shuffled_once(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[user_id", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(.*user_id", plan)) == 1
    assert "recorded_at" not in plan and "Python" not in plan


def test_study_scope_filter_is_pushed_down_to_enrolments_scan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert "StringContains(path_category_name,Data)" in get_physical_plan(
            JOBS["stage_enrolments"](spark, small_dir)
        )


def test_population_unpivot_uses_one_filtered_scan_and_no_shuffle(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(JOBS["stage_population"](spark, small_dir))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "_total" not in plan
    )
    assert "In(year, [2022,2023,2024,2025])" in plan


@pytest.mark.parametrize("name", FILE_JOBS)
def test_file_bytes_are_scanned_once_and_never_shuffled(spark, small_dir, name):
    plan_lines = get_physical_plan(JOBS[name](spark, small_dir)).splitlines()
    (scan_index,) = (
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "file_bytes" in line
    )
    first_reference_index = next(
        i for i, line in enumerate(plan_lines) if "file_bytes" in line
    )
    assert not any(
        "Exchange" in line or "Window" in line
        for line in plan_lines[first_reference_index:scan_index]
    )


def test_region_audit_does_not_shuffle_by_user_id(spark, monkeypatch, small_dir):
    monkeypatch.setattr(audits, "checkpoint_all", lambda *dfs: dfs)
    assert not re.search(
        r"Exchange .*user_id",
        get_physical_plan(JOBS["audit_region_presence"](spark, small_dir)),
    )


def test_headcount_audit_scans_enrolments_once(spark, small_dir):
    counts_df = headcounts.count_students_with_total(
        inputs.read_accepted(spark, small_dir)
    )
    assert get_physical_plan(counts_df).count("FileScan") == 1
    assert "FileScan" not in get_physical_plan(
        JOBS["audit_cohort_headcount"](spark, small_dir)
    )


def test_region_filter_is_applied_before_first_shuffle(spark, small_dir):
    plan_lines = get_physical_plan(
        marts.filter_mart(unified_mart(spark, small_dir), region=["Bretagne", "Corse"])
    ).splitlines()
    filters = [
        plan_lines[i - 1] for i, line in enumerate(plan_lines) if "FileScan" in line
    ]
    assert len(filters) == 2 and all("Bretagne" in line for line in filters)


@pytest.mark.parametrize("name", BROADCAST_JOIN_JOBS)
def test_results_match_with_and_without_broadcast_joins(spark, request, odd_dir, name):
    broadcast_rows = JOBS[name](spark, odd_dir).collect()
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(JOBS[name](spark, odd_dir), broadcast_rows)


@pytest.mark.parametrize(
    "name", ["export_unified_csv", "region_representation", "recruitment_targets"]
)
def test_results_do_not_depend_on_session_settings(spark, odd_dir, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", SORT_KEYS_BY_JOB)
def test_results_are_sorted_by_expected_keys(spark, odd_dir, name):
    def compare_rows(left_row, right_row) -> int:
        for key in SORT_KEYS_BY_JOB[name].split():
            left = left_row[key.lstrip("-")]
            right = right_row[key.lstrip("-")]
            if left != right:
                left_sorts_after = left is None or (
                    right is not None and (left > right) != key.startswith("-")
                )
                return 1 if left_sorts_after else -1
        return 0

    rows = JOBS[name](spark, odd_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=cmp_to_key(compare_rows))


@pytest.mark.parametrize(
    "name",
    [
        "cohort_by_year",
        "age_share_by_year",
        "cohort_by_region",
        "cohort_by_year_region",
    ],
)
def test_only_regional_reports_sort_with_range_partitioning(spark, small_dir, name):
    assert ("rangepartitioning" in get_physical_plan(JOBS[name](spark, small_dir))) == (
        "region" in name
    )

"""Tests against hand-calculated values, including metric definitions that are easy to get wrong."""

import pytest

from cohortlens.jobs import analyses, audits, dashboards, models, reports
from tests.samples import enrolment_row, population_row
from tests.support import assert_same_rows, write_tables

PARIS = "Île-de-France"


def test_staging(spark, worked_dir):
    assert_same_rows(
        models.stage_enrolments(spark, worked_dir).select(
            "user_id", "age_group", "gender", "region"
        ),
        [
            ("U1", "20-24 ans", "F", PARIS),
            ("U2", "30-34 ans", "F", PARIS),
            ("U3", "20-24 ans", "M", PARIS),
            ("U4", "20-24 ans", "Non renseigné", PARIS),
            ("U5", "60 ans ou plus", "M", "DROM"),
            ("U6", "40-44 ans", "F", "Mayotte"),
        ],
    )
    assert models.stage_population(spark, worked_dir).count() == 60


def test_staging_funnel(spark, worked_dir):
    assert dict(audits.staging_funnel(spark, worked_dir).collect()) == {
        "kept": 6,
        "duplicate": 1,
        "missing_user": 1,
        "other_category": 1,
        "bad_age_group": 1,
        "missing_region": 1,
        "bad_year": 2,
    }


def test_reconciliation(spark, worked_dir):
    status_counts_df = (
        models.reconcile_cohort(spark, worked_dir).groupBy("match_status").count()
    )
    assert dict(status_counts_df.collect()) == {
        "matched": 4,
        "etudiants_only": 2,
        "insee_only": 33,
    }


def test_gender_summary(spark, worked_dir):
    assert_same_rows(
        models.gender_summary(spark, worked_dir).drop("year"),
        [
            ("Corse", "F", "insee_only", 0, 50, None, 0.5, None),
            ("Corse", "M", "insee_only", 0, 50, None, 0.5, None),
            ("DROM", "F", "insee_only", 0, 100, 0.0, 0.5, -50.0),
            ("DROM", "M", "matched", 1, 100, 1.0, 0.5, 50.0),
            ("Mayotte", "F", "etudiants_only", 1, 0, 1.0, None, None),
            (PARIS, "F", "matched", 2, 700, 2 / 3, 0.56, 32 / 3),
            (PARIS, "M", "matched", 1, 550, 1 / 3, 0.44, -32 / 3),
        ],
    )


def test_unified_mart(spark, worked_dir):
    assert_same_rows(
        models.unified_mart(spark, worked_dir).drop(
            "year", "age_group_insee", "path_category_name"
        ),
        [
            (
                "DROM",
                "60 ans ou plus",
                "M",
                1,
                1,
                20,
                2,
                1,
                20,
                0.0,
                0.0,
                0.0,
                1.0,
                1.0,
                0.0,
            ),
            (
                "Mayotte",
                "40-44 ans",
                "F",
                1,
                1,
                None,
                None,
                1,
                None,
                100.0,
                None,
                None,
                1.0,
                None,
                None,
            ),
            (
                PARIS,
                "20-24 ans",
                "F",
                1,
                3,
                300,
                1,
                3,
                800,
                66.67,
                75.0,
                -8.33,
                1.0,
                0.375,
                62.5,
            ),
            (
                PARIS,
                "20-24 ans",
                "M",
                1,
                3,
                200,
                1,
                3,
                800,
                66.67,
                75.0,
                -8.33,
                1.0,
                0.25,
                75.0,
            ),
            (
                PARIS,
                "30-34 ans",
                "F",
                1,
                1,
                300,
                1,
                3,
                800,
                66.67,
                75.0,
                -8.33,
                0.333333,
                0.375,
                -4.17,
            ),
        ],
    )


def test_gender_comparison_gap_is_null_when_mart_has_no_female_students(
    spark, worked_dir
):
    comparison_df = (
        reports.gender_comparison(spark, worked_dir)
        .filter("region = 'DROM'")
        .drop("year", "region")
    )
    expected = [
        ("F", None, None, None, 0.5, "right_only", None),
        ("M", 1, 1, 1.0, 0.5, "both", 50.0),
    ]
    assert_same_rows(comparison_df, expected)


def test_region_representation(spark, worked_dir):
    regions_df = reports.region_representation(spark, worked_dir)
    assert regions_df.select(
        "region", "population_insee", "ecart_points", "surrepresentation"
    ).collect() == [
        ("DROM", 400, pytest.approx(3.763441), "Sur-representee"),
        (PARIS, 2500, pytest.approx(-13.978495), "Sous-representee"),
        ("Corse", 200, None, "Neutre"),
        ("Mayotte", None, None, "Neutre"),
    ]


def test_indicator_and_dashboard_feeds_define_yearly_female_gap_differently(
    spark, worked_dir
):
    indicators_df = dashboards.indicator_feed(spark, worked_dir)
    dashboard_df = dashboards.dashboard_feed(spark, worked_dir)
    assert (indicators_df.count(), dashboard_df.count()) == (17, 33)
    assert indicators_df.filter(
        "metric_id = 'gap_women_year_points'"
    ).first().value == pytest.approx(10.666667)
    assert indicators_df.filter(
        "metric_id = 'gap_abs_year_points'"
    ).first().value == pytest.approx(23.777778)
    assert dashboard_df.filter(
        "metric = 'Ecart femmes'"
    ).first().value == pytest.approx(5.161290)


def test_student_in_two_age_groups_counts_once_in_distinct_counts_and_twice_in_sums(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, enrolments=[enrolment_row(), enrolment_row(band="25-29 ans")]
    )
    assert models.gender_summary(spark, data_dir).first().nb_etudiants == 1
    assert analyses.adult_representation(spark, data_dir).first().nb_etudiants == 1
    assert models.unified_mart(spark, data_dir).first().total_etu_region == 2
    assert reports.cohort_by_year(spark, data_dir).first().nb_etudiants == 2


def test_unknown_gender_counts_toward_age_group_share_but_has_no_mart_row(
    spark, tmp_path
):
    unknown_gender_rows = [
        enrolment_row("U2", gender=None),
        enrolment_row("U3", gender="?"),
        enrolment_row("U4", band="60+", gender=""),
    ]
    mart_df = models.unified_mart(
        spark,
        write_tables(tmp_path, enrolments=[enrolment_row(), *unknown_gender_rows]),
    )
    assert_same_rows(
        mart_df.select("age_group", "gender", "part_oc"), [("20-24 ans", "F", 3.0)]
    )


def test_untrimmed_centre_region_matches_in_reports_but_not_in_marts(spark, tmp_path):
    untrimmed_region = " Centre-Val de Loire "
    data_dir = write_tables(
        tmp_path,
        enrolments=[enrolment_row(region=untrimmed_region)],
        population_wide=[population_row(region=untrimmed_region)],
    )
    assert (
        models.gender_summary(spark, data_dir)
        .filter("join_scope = 'matched'")
        .isEmpty()
    )
    assert (
        reports.gender_comparison(spark, data_dir)
        .filter("gender = 'F'")
        .first()["_merge"]
        == "both"
    )


def test_departments_with_identical_counts_are_not_deduplicated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, population_wide=[population_row("2A"), population_row("2B")]
    )
    seniors_df = models.population_by_region_age(spark, data_dir).filter(
        "age_group = '60+ ans' AND gender = 'ALL'"
    )
    assert_same_rows(seniors_df, [(2023, "Corse", "60+ ans", "ALL", "Ensemble", 80, 1)])

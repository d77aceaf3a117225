"""Tests that validate sketches, weights and fitted models against exact counts, dense solvers and held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.jobs import analyses
from cohortlens.operators import logistic
from cohortlens.plans import estimates, representation
from cohortlens.sources.warehouse import Warehouse
from tests.samples import enrolment_row
from tests.support import (
    assert_same_rows,
    read_raw_rows,
    run_reference_sql,
    table,
    write_tables,
)

ADULTS_SCHEMA = "year int, region string, age_group string, gender string, nb_etudiants bigint, population_insee bigint"
PROFILE_SCHEMA = "year_path_started int, region string, age_group string, gender string, nb_etudiants bigint"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sketch_estimates_are_close_to_exact_counts(spark, data_dir, output_dir):
    cube_rows = run_reference_sql(data_dir, "distinct_students_cube")
    exact_counts = {
        (year, region): count
        for year, region, band, gender, count in cube_rows
        if band is None and gender is None
    }

    rows = analyses.approx_distinct_students(spark, data_dir, output_dir).collect()

    assert_same_rows([row[:2] for row in rows], exact_counts)
    for year, region, estimate in rows:
        assert abs(estimate - exact_counts[year, region]) <= max(
            2, 0.05 * exact_counts[year, region]
        )
    sketches_df = Warehouse(spark, output_dir).read("student_sketches")
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())


def assert_raked(rows) -> None:
    """Assert that the weights match every margin and are a product of factors, which makes them the unique solution."""
    for year in {row.year for row in rows}:
        cells = [row for row in rows if row.year == year]
        students, adults, weights = np.array([row[-3:] for row in cells], dtype=float).T
        design = indicators([row[1:4] for row in cells])
        assert (weights * students) @ design == pytest.approx(
            students.sum() * adults @ design / adults.sum(), rel=1e-8
        )
        log_factors = np.linalg.lstsq(design, np.log(weights))[0]
        assert design @ log_factors == pytest.approx(np.log(weights), abs=1e-8)


def indicators(labels: list[tuple]) -> np.ndarray:
    levels = sorted({level for row in labels for level in enumerate(row)})
    return np.array(
        [[row[i] == value for i, value in levels] for row in labels], dtype=float
    )


def test_raking_matches_all_three_margins(spark, data_dir):
    rows = analyses.rake_student_weights(spark, data_dir).collect()
    adult_rows = run_reference_sql(data_dir, "adult_representation")
    assert_same_rows(
        [row[:-1] for row in rows],
        [row[:6] for row in adult_rows if row[4] > 0 and row[5] > 0],
    )
    assert_raked(rows)


@pytest.mark.parametrize("seed", range(3))
def test_raking_converges_on_sparse_and_skewed_cells(spark, seed):
    rng = random.Random(seed)
    cells = [
        (
            year,
            f"region {region}",
            band,
            gender,
            10 ** rng.randrange(7),
            10 ** rng.randrange(7),
        )
        for year, density in {2022: 0.1, 2023: 0.2, 2024: 0.4, 2025: 0.9}.items()
        for region in range(6)
        for band in ("20-39 ans", "40-59 ans", "60+ ans")
        for gender in "FM"
        if rng.random() < density
    ]
    assert_raked(
        representation.rake_student_weights(
            table(spark, ADULTS_SCHEMA, cells)
        ).collect()
    )


def reference_imputation(profile: list[tuple]) -> dict[tuple, float]:
    """Return the expected number of women per year and region, using Newton's method on the full design matrix."""
    design = np.column_stack(
        [np.ones(len(profile)), indicators([row[:3] for row in profile])]
    )
    women, men, unknown = (
        np.array([row[-1] * (row[3] == g) for row in profile])
        for g in ("F", "M", "Non renseigné")
    )
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(80):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (men * probability - women * (1 - probability))
            + penalty @ coefficients
        )
        step = np.linalg.solve(
            design.T * ((women + men) * probability * (1 - probability)) @ design
            + penalty,
            gradient,
        )
        coefficients -= step / max(1, np.abs(step).max())
    expected = defaultdict(float)
    for row, expected_women in zip(profile, women + unknown * probability):
        expected[row[:2]] += expected_women
    return dict(expected)


def test_imputation_matches_dense_reference_fit(spark, data_dir):
    rows = analyses.impute_women_share(spark, data_dir).collect()

    counts = run_reference_sql(data_dir, "gender_nonresponse")
    assert_same_rows(
        [row[:5] for row in rows],
        [(*row[:2], sum(row[2:5]), row[2], row[4]) for row in counts],
    )
    expected = (
        reference_imputation(run_reference_sql(data_dir, "cohort_profile"))
        if counts
        else {}
    )
    assert {row[:2]: row.expected_women for row in rows} == pytest.approx(
        expected, rel=1e-7
    )
    assert all(row.women_share == row.expected_women / row.nb_rows for row in rows)


def test_imputation_converges_under_perfect_separation_by_region(spark):
    profile = [
        (2022, "women only", "20-24 ans", "F", 1_000_000),
        (2023, "men only", "25-29 ans", "M", 3_000_000),
        (2023, "mixed", "25-29 ans", "F", 1),
        (2023, "mixed", "20-24 ans", "M", 2),
        (2022, "men only", "20-24 ans", "Non renseigné", 100),
        (2025, "never declared", "55-59 ans", "Non renseigné", 100),
    ]
    rows = estimates.impute_women_share(table(spark, PROFILE_SCHEMA, profile)).collect()
    assert {row[:2]: row.expected_women for row in rows} == pytest.approx(
        reference_imputation(profile), rel=1e-7
    )


def test_imputation_returns_null_when_only_one_gender_is_observed(spark):
    profile = [
        (2022, "Corse", "20-24 ans", "F", 3),
        (2022, "Corse", "20-24 ans", "Non renseigné", 1),
    ]
    imputed_df = estimates.impute_women_share(table(spark, PROFILE_SCHEMA, profile))
    assert_same_rows(imputed_df, [(2022, "Corse", 4, 3, 1, None, None)])


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_return_model_is_no_worse_than_age_baseline_on_held_out_year(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    staged_rows = run_reference_sql(data_dir, "stage_enrolments")
    active_user_years = {(user_id, year) for user_id, *_, year in staged_rows}
    labelled_rows = [
        (year, user_id, *features, (user_id, year + 1) in active_user_years)
        for user_id, _, *features, year in staged_rows
    ]
    trials_by_age = Counter(row[2] for row in labelled_rows if row[0] < 2024)
    returns_by_age = Counter(
        row[2] for row in labelled_rows if row[0] < 2024 and row[-1]
    )

    rows = analyses.predict_return(spark, data_dir).collect()

    def log_loss(predict_proba) -> float:
        return -sum(
            math.log(predict_proba(row) if row.returned else 1 - predict_proba(row))
            for row in rows
        )

    assert_same_rows(
        [row[:-1] for row in rows], [row[1:] for row in labelled_rows if row[0] == 2024]
    )
    assert all(0 < row.probability < 1 for row in rows)
    assert len({row[1:4] for row in rows}) == len(
        {(*row[1:4], row.probability) for row in rows}
    )
    baseline_loss = log_loss(
        lambda row: (returns_by_age[row.age_group] + 1)
        / (trials_by_age[row.age_group] + 2)
    )
    assert log_loss(lambda row: row.probability) <= baseline_loss * (
        1.01 if len(rows) >= 2000 else 1.05
    )


def test_last_year_does_not_leak_into_return_model(spark, small_dir, tmp_path):
    rows = read_raw_rows(small_dir, "enrolments")
    all_returning_dir = write_tables(
        tmp_path, enrolments=rows + [enrolment_row(row[0], year="2025") for row in rows]
    )
    before_df, after_df = (
        analyses.predict_return(spark, data_dir)
        for data_dir in (small_dir, all_returning_dir)
    )
    assert after_df.filter("NOT returned").isEmpty()
    assert_same_rows(after_df.drop("returned"), before_df.drop("returned"))


def test_return_model_predicts_50_percent_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, enrolments=[enrolment_row(year="2024")])
    assert_same_rows(
        analyses.predict_return(spark, data_dir),
        [("U1", "20-24 ans", "F", "Corse", False, 0.5)],
    )


def test_return_model_handles_empty_input(spark, empty_dir):
    assert analyses.predict_return(spark, empty_dir).isEmpty()


def test_fit_group_effects_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_GROUP_STEPS", 1)
    with pytest.raises(ArithmeticError):
        logistic._fit_group_effects(
            np.zeros(1), np.array([[100.0]]), np.array([[90.0]]), penalty=1.0
        )

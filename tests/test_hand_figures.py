"""Test the analysis and audit jobs on synthetic rows against hand-calculated expected values."""

from datetime import UTC, date, datetime, timedelta

import pytest

from cohortlens.jobs import analyses, audits, reports
from cohortlens.schemas import POPULATION_WIDE
from cohortlens.sources.warehouse import Warehouse
from tests.samples import enrolment_row, population_row
from tests.support import assert_same_rows, write_tables

ZERO_COUNTS = (0,) * 5
# Regions with one student in 2023 and none in any other year.
SINGLE_ENROLMENT_REGIONS = ("Désert", "Moins", "Haute-Corse")
ENROLMENTS = [
    *(
        enrolment_row(user, region="Alpes", year="2022")
        for user in ("U1", "U7", "U8", "U9", "U10", "")
    ),
    *(enrolment_row(user, region="Alpes") for user in ("U1", "U1", "U2")),
    enrolment_row("U1", band="25-29 ans", region="Alpes"),
    enrolment_row("U3", band="30-34 ans", gender="M", region="Alpes"),
    enrolment_row("U4"),
    enrolment_row("U4", band="60 ans ou plus", gender=None, region="Désert"),
    enrolment_row("U5", gender="M", region="Moins"),
    enrolment_row("U6", band="40-44 ans", gender="M", region="Haute-Corse"),
    enrolment_row("U4", year="2025"),
]
POPULATION = [
    population_row(region="Alpes", men=(0, 100, 50, 0, 0), women=(0, 100, 50, 0, 0)),
    population_row(region="Corse", men=ZERO_COUNTS, women=(0, 100, 0, 0, 0)),
    population_row(region="Désert", men=ZERO_COUNTS, women=ZERO_COUNTS),
    population_row(region="Moins", men=(0, -8, 0, 0, 0), women=ZERO_COUNTS),
]
EXPECTED = {
    reports.age_share_matrix: [
        (2022, "count", 6.0, *[None] * 8),
        (2022, "pct", 100.0, *[None] * 8),
        (2023, "count", 4.0, 1.0, 1.0, None, 1.0, *[None] * 4),
        (2023, "pct", 400 / 7, 100 / 7, 100 / 7, None, 100 / 7, *[None] * 4),
        (2025, "count", 1.0, *[None] * 8),
        (2025, "pct", 100.0, *[None] * 8),
    ],
    analyses.age_representation: [
        (
            "20-39 ans",
            13,
            292,
            13 / 15,
            292 / 392,
            100 * (13 / 15 - 292 / 392),
            "Sur-representee",
        ),
        (
            "40-59 ans",
            1,
            100,
            1 / 15,
            100 / 392,
            100 * (1 / 15 - 100 / 392),
            "Sous-representee",
        ),
        ("60+ ans", 1, 0, 1 / 15, 0.0, 100 / 15, "Sur-representee"),
    ],
    analyses.recruitment_targets: [
        (2023, 1, "Alpes", "40-59 ans", "F", 0, 50, 0.5, 0.5),
        (2023, 2, "Alpes", "40-59 ans", "M", 0, 50, 0.5, 0.5),
    ],
    analyses.representativeness_index: [
        (2023, "region", 2, 0.0, 0.0),
        (2023, "age_group", 2, 0.25, 4 / 3),
        (2023, "gender", 2, 0.125, 4 / 15),
    ],
    analyses.regional_growth: [
        ("Alpes", 2022, 6, None, None, 1),
        ("Alpes", 2023, 3, -3, -50.0, 1),
        ("Alpes", 2024, 0, -3, -100.0, 1),
        ("Corse", 2025, 1, 1, None, 1),
        *(
            (region, 2022, 0, None, None, 2)
            for region in ("Corse", *SINGLE_ENROLMENT_REGIONS)
        ),
        *(
            (region, 2023, 1, 1, None, 2)
            for region in ("Corse", *SINGLE_ENROLMENT_REGIONS)
        ),
        *(
            (region, 2024, 0, -1, -100.0, 1)
            for region in ("Corse", *SINGLE_ENROLMENT_REGIONS)
        ),
        *(
            (region, 2025, 0, 0, None, 2)
            for region in ("Alpes", *SINGLE_ENROLMENT_REGIONS)
        ),
    ],
    analyses.forecast_enrolments: [
        ("Alpes", -2.1, 0.0, 0.0),
        ("Corse", 0.2, 1.0, -0.67),
        *((region, -0.1, 0.0, 0.33) for region in SINGLE_ENROLMENT_REGIONS),
    ],
    analyses.returning_students: [
        (2022, 2022, 6, 6, 1.0),
        (2022, 2023, 6, 1, 1 / 6),
        (2022, 2024, 6, 0, 0.0),
        (2022, 2025, 6, 0, 0.0),
        (2023, 2023, 5, 5, 1.0),
        (2023, 2024, 5, 0, 0.0),
        (2023, 2025, 5, 1, 0.2),
    ],
    analyses.penetration_by_region: [
        (2022, "Alpes", 6, None, None),
        (2023, "Alpes", 3, 300, 1.0),
        (2023, "Corse", 1, 100, 1.0),
        (2023, "Désert", 1, 0, None),
        (2023, "Moins", 1, -8, -12.5),
        (2023, "Haute-Corse", 1, None, None),
        (2025, "Corse", 1, None, None),
    ],
    analyses.students_in_several_cells: [
        ("U1", 2023, 2, 1, 2, 1),
        ("U4", 2023, 2, 2, 2, 2),
    ],
    audits.reconciliation_by_region: [
        (2022, "Alpes", 0, 0, 6, 0),
        (2023, "Alpes", 4, 0, 0, 10),
        (2023, "Corse", 1, 0, 0, 11),
        (2023, "Désert", 0, 1, 0, 12),
        (2023, "Moins", 1, 0, 0, 11),
        (2023, "Haute-Corse", 0, 0, 1, 0),
        (2025, "Corse", 0, 0, 1, 0),
    ],
    audits.audit_join_coverage: [
        ("gender_summary", None, "matched", 4),
        ("gender_summary", None, "etudiants_only", 3),
        ("gender_summary", None, "insee_only", 4),
        *(
            ("gender_summary", "Corse", status, 1)
            for status in ("matched", "etudiants_only", "insee_only")
        ),
        ("gender_summary", "Haute-Corse", "etudiants_only", 1),
        ("gender_comparison", None, "both", 4),
        ("gender_comparison", None, "left_only", 3),
        ("gender_comparison", None, "right_only", 4),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_handles_ties_missing_years_and_non_positive_populations(spark, tmp_path, job):
    assert_same_rows(
        job(
            spark,
            write_tables(tmp_path, enrolments=ENROLMENTS, population_wide=POPULATION),
        ),
        EXPECTED[job],
    )


def test_reports_population_subtotal_mismatches(spark, tmp_path):
    def build_row(**overrides):
        return tuple(
            (dict(zip(POPULATION_WIDE, population_row())) | overrides).values()
        )

    rows = [
        build_row(),
        build_row(hommes_20_39=-1),
        build_row(year=None, femmes_0_19=None, femmes_total=7),
    ]
    assert_same_rows(
        audits.check_population_totals(
            spark, write_tables(tmp_path, population_wide=rows)
        ),
        [
            (2023, "2A", "band_sum", "hommes_total", 50, 39),
            (2023, "2A", "gender_sum", "ensemble_20_39", 20, 9),
            (None, "2A", "gender_sum", "ensemble_total", 100, 57),
        ],
    )


def test_population_coverage_audit_reports_each_finding_type(spark, tmp_path):
    population_keys = [
        ("ok", None),
        ("twice", "1"),
        ("twice", "1"),
        ("new", "1"),
        ("both", "1"),
        ("moved", None),
        (None, "1"),
    ]
    geography_keys = [
        ("ok", None),
        ("ok", None),
        ("both", "1"),
        ("both", None),
        ("moved", "2"),
        ("gone", "1"),
    ]
    data_dir = write_tables(
        tmp_path,
        population_wide=[population_row(*codes) for codes in population_keys],
        geography=[
            (code, "Nom", region, "Région", 0, None) for code, region in geography_keys
        ],
    )
    findings_df = audits.audit_population_coverage(spark, data_dir)
    assert findings_df.filter("year != 2023 AND finding = 'missing'").count() == 18
    assert_same_rows(
        findings_df.filter("year = 2023").drop("year"),
        [
            ("twice", "repeated", 2, 200),
            ("new", "unknown", 1, 100),
            ("both", "ambiguous", 1, 100),
            ("moved", "other_region", 1, 100),
            ("gone", "missing", 0, None),
        ],
    )


def test_flags_spike_and_empty_week_as_anomalies(spark, tmp_path):
    sunday_night = datetime(2024, 1, 7, 23, 59, tzinfo=UTC)
    weekly_counts = {
        "Alpes": [25] * 8,
        "Corse": [4, 4, 4, 4, 4, 4, 0, 9, 13],
        "Nord": [1] * 8 + [5],
        "Neuf": [0] * 7 + [1, 90],
    }
    rows = [
        enrolment_row(region=region, at=sunday_night + timedelta(weeks=week))
        for region, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    assert_same_rows(
        audits.flag_intake_anomalies(spark, write_tables(tmp_path, enrolments=rows)),
        [
            ("Alpes", date(2024, 2, 26), 0, 25.0, 0.0, -5.0, "drop"),
            ("Corse", date(2024, 2, 26), 13, 4.0, 0.0, 4.5, "spike"),
        ],
    )


def test_anonymisation_generalises_or_suppresses_rare_profiles(
    spark, tmp_path, output_dir
):
    rows = [enrolment_row(f"A{n}") for n in range(5)] * 2
    rows += [
        enrolment_row(f"B{n % 5}", band=("25-29 ans", "30-34 ans")[n % 2])
        for n in range(6)
    ]
    rows += [enrolment_row(f"C{n}", gender="M", region=f"R{n}") for n in range(5)]
    rows += [enrolment_row("D", band="40-44 ans", region=f"R{n}") for n in range(7)]

    groups_df = analyses.release_anonymous_cohort(
        spark, write_tables(tmp_path / "data", enrolments=rows), output_dir
    )

    profiles = [
        (0, 2023, "Corse", "20-24 ans", "F"),
        (1, 2023, "Corse", "20-39 ans", "F"),
        (2, 2023, None, "20-39 ans", "M"),
    ]
    assert_same_rows(
        groups_df,
        [
            (*profile, record_count, 5)
            for profile, record_count in zip(profiles, (5, 6, 5))
        ],
    )
    warehouse = Warehouse(spark, output_dir)
    export_df = spark.read.csv(
        warehouse.location("anonymous_cohort_csv"), header=True, inferSchema=True
    )
    assert_same_rows(export_df, [*profiles * 5, profiles[1]])
    assert_same_rows(warehouse.read("withheld_records"), [(7,)])

"""Test the jobs that read manually edited workspace files against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict
from contextlib import suppress
from decimal import Decimal

import pytest

from cohortlens.jobs import workspaces
from cohortlens.plans import workspace_audits
from cohortlens.schemas import DEPARTMENT_SHEET
from cohortlens.sources import exports
from cohortlens.sources.files import read_workspace_splits
from cohortlens.sources.tables import read_table
from cohortlens.sources.warehouse import Warehouse
from cohortlens.sources.workspaces import read_with_headers
from tests import brute_force
from tests.samples import (
    COHORT_PATH,
    POPULATION_PATH,
    STUDENTS_PATH,
    SUMMARY_PATH,
    UNIFIED_PATH,
)
from tests.support import assert_same_rows, read_raw_rows, write_tables

COUNT_HEADERS = ["NB_ETUDIANTS", "POPULATION_INSEE"]
GRAINS = {
    COHORT_PATH: ["YEAR_PATH_STARTED", "REGION", "AGE_GROUP", "GENDER"],
    POPULATION_PATH: ["YEAR", "REGION", "AGE_GROUP", "GENDER"],
    SUMMARY_PATH: ["YEAR", "REGION", "GENDER"],
}


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir) -> dict[tuple[str, str], bytes]:
    rows = read_raw_rows(data_dir, "report_files")
    return {
        (workspace, path): content
        for workspace, path, content in rows
        if path.endswith(".csv")
    }


@pytest.fixture
def fuller_files(data_dir) -> dict[tuple[str, str], bytes]:
    rows = read_raw_rows(data_dir, "workspace_files")
    return {
        (workspace, path): content
        for workspace, path, content in rows
        if path.endswith(".csv")
    }


def normalize_region(region: str | None) -> str | None:
    return region and region.strip().replace(
        "Centre-Val de Loire", "Centre-Val-de-Loire"
    )


def normalize_gender(gender: str | None) -> str | None:
    return gender and {"H": "M", "HOMME": "M", "FEMME": "F"}.get(
        gender.strip(), gender.strip()
    )


def find_ready_workspaces(files) -> list[str]:
    return [
        workspace
        for workspace, path in files
        if path == COHORT_PATH and (workspace, POPULATION_PATH) in files
    ]


def expected_cleaned_rows(files) -> list[tuple]:
    sources = {
        "cohort": (COHORT_PATH, "YEAR_PATH_STARTED", "NB_ETUDIANTS"),
        "population": (POPULATION_PATH, "YEAR", "POPULATION_INSEE"),
    }
    rows = []
    for workspace in find_ready_workspaces(files):
        for source, (path, *headers) in sources.items():
            records = brute_force.read_columns(
                files[workspace, path], *headers, "REGION", "AGE_GROUP", "GENDER"
            )
            for row_no, (year, count, region, age_group, gender) in enumerate(
                records, start=1
            ):
                dimensions = (
                    normalize_region(region),
                    age_group and age_group.strip(),
                    normalize_gender(gender),
                )
                rows.append(
                    (
                        workspace,
                        source,
                        row_no,
                        brute_force.year(year),
                        *dimensions,
                        brute_force.number(count),
                    )
                )
    return rows


def compute_expected_gaps(content: bytes) -> list[float | None]:
    records = [
        (
            (brute_force.year(year), normalize_region(region)),
            normalize_gender(gender),
            [brute_force.number(n) or 0.0 for n in counts],
        )
        for year, region, gender, *counts in brute_force.read_columns(
            content, *GRAINS[SUMMARY_PATH], *COUNT_HEADERS
        )
    ]
    totals = brute_force.sum_by_key(
        ((group_key, measure_idx), count)
        for group_key, gender, counts in records
        if gender in ("F", "M")
        for measure_idx, count in enumerate(counts)
    )
    return [
        (
            100 * (counts[0] / totals[group_key, 0] - counts[1] / totals[group_key, 1])
            if gender in ("F", "M")
            and min(totals[group_key, 0], totals[group_key, 1]) > 0
            else None
        )
        for group_key, gender, counts in records
    ]


def test_decode_report_files(spark, data_dir, files):
    expected = []
    for key, content in files.items():
        encoding, text = brute_force.decode(content)
        expected.append((*key, encoding, len(brute_force.read_file(content)[1]), text))
    assert_same_rows(workspaces.decode_report_files(spark, data_dir), expected)


def test_profile_report_files(spark, data_dir, files):
    expected = []
    for key, content in files.items():
        header, records = brute_force.read_file(content)
        for column_idx, name in enumerate(header):
            values = [
                record[column_idx].strip(" ")
                for record in records
                if record[column_idx] is not None
            ]
            numeric_type = (
                "decimal" if any("." in value for value in values) else "integer"
            )
            inferred_type = (
                "empty"
                if not values
                else numeric_type if all(map(brute_force.is_number, values)) else "text"
            )
            expected.append(
                (*key, column_idx + 1, name, inferred_type, len(records) - len(values))
            )
    assert_same_rows(workspaces.profile_report_files(spark, data_dir), expected)


def test_clean_report_files(spark, data_dir, files):
    assert_same_rows(
        workspaces.clean_report_files(spark, data_dir), expected_cleaned_rows(files)
    )


def test_gender_comparison(spark, data_dir, files):
    counts = brute_force.sum_by_key(
        ((source, workspace, year, region, gender), count)
        for workspace, source, _, year, region, _, gender, count in expected_cleaned_rows(
            files
        )
        if gender in ("F", "M") and year is not None
    )
    totals = brute_force.sum_by_key((key[:-1], count) for key, count in counts.items())
    shares = {
        key: count / totals[key[:-1]]
        for key, count in counts.items()
        if totals[key[:-1]] > 0
    }
    expected = []
    for join_key in {key[1:] for key in counts}:
        cohort_key = ("cohort", *join_key)
        population_key = ("population", *join_key)
        status = (
            "right_only"
            if cohort_key not in counts
            else "both" if population_key in counts else "left_only"
        )
        total = totals[cohort_key[:-1]] if cohort_key in counts else None
        gap = (
            100 * (shares[cohort_key] - shares[population_key])
            if {cohort_key, population_key} <= shares.keys()
            else None
        )
        expected.append(
            (
                *join_key,
                counts.get(cohort_key),
                total,
                shares.get(cohort_key),
                shares.get(population_key),
                status,
                gap,
            )
        )
    assert_same_rows(workspaces.report_from_files(spark, data_dir), expected)


def test_age_shares_from_export(spark, data_dir, files):
    export_paths = {}
    for (workspace, path), content in sorted(files.items()):
        is_readable = (
            brute_force.decode(content)[0] == "utf-8"
            and brute_force.read_file(content)[0]
        )
        if is_readable and path in (UNIFIED_PATH, f"notebook/{UNIFIED_PATH}"):
            export_paths.setdefault(workspace, path)
    counts = brute_force.sum_by_key(
        ((*key, brute_force.year(year), age_group), brute_force.number(count))
        for key in export_paths.items()
        for year, age_group, count in brute_force.read_columns(
            files[key], "YEAR", "AGE_GROUP", "NB_ETUDIANTS"
        )
        if brute_force.year(year) is not None and age_group is not None
    )
    totals = brute_force.sum_by_key((key[:-1], count) for key, count in counts.items())
    expected = [
        (*key, n, 100 * n / totals[key[:-1]] if totals[key[:-1]] else None)
        for key, n in counts.items()
    ]
    assert_same_rows(workspaces.age_shares_from_export(spark, data_dir), expected)


def test_check_export_rows(spark, data_dir, files):
    headers = ("YEAR", "REGION", "AGE_GROUP", "GENDER", "NB_ETUDIANTS")
    expected = [
        (workspace, path, row_no, *fields)
        for (workspace, path), content in files.items()
        if path.endswith("/fct_export_unifie.csv")
        for row_no, fields in enumerate(
            brute_force.read_columns(content, *headers), start=1
        )
        if None in fields or fields[3] not in ("F", "M")
    ]
    assert_same_rows(workspaces.check_export_rows(spark, data_dir), expected)


def test_count_file_duplicates(spark, data_dir, files):
    expected = []
    for (workspace, path), content in files.items():
        header, records = brute_force.read_file(content)
        if path in GRAINS and records:
            distinct_keys = set(
                map(tuple, brute_force.read_columns(content, *GRAINS[path]))
            )
            duplicate_key_count = (
                len(records) - len(distinct_keys)
                if set(GRAINS[path]) <= set(header)
                else None
            )
            expected.append(
                (
                    workspace,
                    path,
                    len(records),
                    len(records) - len(set(map(tuple, records))),
                    duplicate_key_count,
                )
            )
    assert_same_rows(workspaces.count_file_duplicates(spark, data_dir), expected)


def test_audit_file_headcounts(spark, data_dir, files):
    expected = []
    for (workspace, path), content in files.items():
        records = brute_force.read_columns(
            content, "YEAR_PATH_STARTED", "REGION", "NB_ETUDIANTS"
        )
        if path == COHORT_PATH and records:
            years = {brute_force.year(year) for year, _, _ in records} - {None}
            regions = {region for _, region, _ in records} - {None}
            total_students = sum(
                brute_force.number(count) or 0.0 for _, _, count in records
            )
            year_range = (min(years, default=None), max(years, default=None))
            expected.append(
                (workspace, len(records), total_students, len(regions), *year_range)
            )
    assert_same_rows(workspaces.audit_file_headcounts(spark, data_dir), expected)


def test_audit_file_regions(spark, data_dir, files):
    expected = []
    for (workspace, path), content in files.items():
        header, records = brute_force.read_file(content)
        region_column = "REGION" if "REGION" in header else "INSEE_REGION"
        regions = {
            region
            for (region,) in brute_force.read_columns(content, region_column)
            if region
        }
        matching_regions = sorted(
            region for region in regions if "corse" in region.lower()
        )
        status = (
            "no_region_column"
            if region_column not in header
            else "found" if matching_regions else "not_found"
        )
        expected += [
            (workspace, path, status if records else "empty", matching_regions)
        ] * (path in GRAINS)
    assert_same_rows(workspaces.audit_file_regions(spark, data_dir), expected)


def test_summary_trend_from_files(spark, data_dir, files):
    measures_by_key = defaultdict(list)
    for workspace in find_ready_workspaces(files):
        content = files.get((workspace, SUMMARY_PATH), b"")
        records = brute_force.read_columns(
            content, "YEAR", "NB_ETUDIANTS", "POPULATION_INSEE", "ECART_POINTS"
        )
        has_gap_column = "ECART_POINTS" in brute_force.read_file(content)[0]
        for (year, *raw_values), derived_gap in zip(
            records, compute_expected_gaps(content)
        ):
            *counts, gap = map(brute_force.number, raw_values)
            measures_by_key[workspace, brute_force.year(year)].append(
                [*counts, gap if has_gap_column else derived_gap]
            )
    expected = []
    for (workspace, year), records in measures_by_key.items():
        students, populations, gaps = (
            [value for value in column if value is not None] for column in zip(*records)
        )
        mean_gap = round(sum(gaps) / len(gaps), 6) if gaps else None
        expected += [
            (workspace, year, sum(students, 0.0), sum(populations, 0.0), mean_gap)
        ] * (year is not None)
    assert_same_rows(workspaces.summary_trend_from_files(spark, data_dir), expected)


def test_count_file_students(spark, data_dir, fuller_files):
    expected = []
    for workspace in find_ready_workspaces(fuller_files):
        cohort_rows = brute_force.read_columns(
            fuller_files[workspace, COHORT_PATH], "NB_ETUDIANTS"
        )
        cohort_total, content = sum(
            brute_force.number(n) or 0.0 for (n,) in cohort_rows
        ), fuller_files.get((workspace, STUDENTS_PATH))
        user_ids = [
            user_id
            for (user_id,) in brute_force.read_columns(content or b"", "USER_ID")
        ]
        distinct_user_count = len(set(user_ids) - {None})
        if content is None:
            row = (workspace, "no_file", cohort_total, None, None, None)
        elif "USER_ID" not in brute_force.read_file(content)[0]:
            row = (workspace, "no_user_column", cohort_total, len(user_ids), None, None)
        else:
            row = (
                workspace,
                "counted",
                cohort_total,
                len(user_ids),
                distinct_user_count,
                cohort_total - distinct_user_count,
            )
        expected += [row] * bool(cohort_rows)
    assert_same_rows(workspaces.count_file_students(spark, data_dir), expected)


def test_counts_all_rows_of_large_student_file(spark, tmp_path):
    students_csv = "\n".join(
        ["USER_ID", *(f"U{i % 20_001}" for i in range(30_000))]
    ).encode()
    rows = [
        ("team", STUDENTS_PATH, students_csv),
        ("team", COHORT_PATH, b"NB_ETUDIANTS\n1"),
        ("team", POPULATION_PATH, b""),
    ]
    result_df = workspaces.count_file_students(
        spark, write_tables(tmp_path, workspace_files=rows)
    )
    assert_same_rows(result_df, [("team", "counted", 1.0, 30_000, 20_001, -20_000.0)])


def write_workspace_folder(data_dir, rows) -> str:
    for workspace, path, content in rows:
        file_path = data_dir / "workspace_files" / workspace / path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(content)
    return str(data_dir)


def test_large_student_file_in_folder_is_split_across_partitions(
    spark, tmp_path, monkeypatch
):
    students_csv = "\n".join(
        ["USER_ID,NOTE", *(f"U{i % 20_001},{'x' * 700}" for i in range(30_000))]
    ).encode()
    rows = [
        ("team", STUDENTS_PATH, students_csv),
        ("team", COHORT_PATH, b"NB_ETUDIANTS\n1"),
        ("team", POPULATION_PATH, b""),
    ]
    data_dir = write_workspace_folder(tmp_path, rows)
    result_df = workspaces.count_file_students(spark, data_dir)
    assert_same_rows(result_df, [("team", "counted", 1.0, 30_000, 20_001, -20_000.0)])

    monkeypatch.setattr(
        workspace_audits, "students_against_cells", lambda files_df: files_df
    )
    splits_df = workspaces.count_file_students(spark, data_dir).filter(
        f"file_path = '{STUDENTS_PATH}'"
    )
    partition_ids, split_sizes = zip(
        *splits_df.selectExpr("spark_partition_id()", "length(file_bytes)").collect()
    )
    assert (
        sum(split_sizes) == len(students_csv)
        and max(split_sizes) < len(students_csv) / 10
        and len(set(partition_ids)) > 1
    )


@pytest.mark.parametrize("piece_bytes", [3, 16])
def test_split_reads_match_whole_file_reads(spark, tmp_path, piece_bytes):
    # The malformed encodings and irregular line endings are synthetic test data.
    bom = "".encode("utf-8-sig")
    contents = [
        b"",
        b"\n\r\n\n\n",
        bom,
        bom + b"\r\n\n\n id\r\na\rb\r\r\n\r\nc\r",
        b"\n" + bom + b"ID\na\n",
        b"ID\n" + bom + "é\n".encode(),
        bom + "N,ID\n1,é\n2,b\n3,c\n4,".encode() + "é".encode("latin-1"),
        b'ID\n"longer than two pieces, with a comma"\nb',
    ]
    rows = [(f"team {i}", STUDENTS_PATH, content) for i, content in enumerate(contents)]
    whole_files_df = read_table(
        spark,
        write_tables(tmp_path / "tables", workspace_files=rows),
        "workspace_files",
    )
    splits_df = read_workspace_splits(
        spark, f"{write_workspace_folder(tmp_path, rows)}/workspace_files", piece_bytes
    )
    assert_same_rows(
        read_with_headers(splits_df, {"id": "ID"}),
        read_with_headers(whole_files_df, {"id": "ID"}),
    )


def test_student_counts_match_for_folder_and_table_inputs(
    spark, request, odd_dir, tmp_path
):
    data_dir = write_workspace_folder(
        tmp_path, read_raw_rows(odd_dir, "workspace_files")
    )
    expected = workspaces.count_file_students(spark, odd_dir).collect()
    assert_same_rows(workspaces.count_file_students(spark, data_dir), expected)
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(workspaces.count_file_students(spark, data_dir), expected)


def test_audit_file_join_scope(spark, data_dir, fuller_files):
    counts = Counter()
    for workspace in find_ready_workspaces(fuller_files):
        content = fuller_files.get((workspace, SUMMARY_PATH), b"")
        if "JOIN_SCOPE" in brute_force.read_file(content)[0]:
            for region, scope in brute_force.read_columns(
                content, "REGION", "JOIN_SCOPE"
            ):
                counts[workspace, None, scope] += 1
                counts.update(
                    [(workspace, region, scope)]
                    * bool(scope and "corse" in (region or "").lower())
                )
    assert_same_rows(
        workspaces.audit_file_join_scope(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_load_department_sheets(spark, data_dir, fuller_files):
    def cast_value(text: str | None, dtype: str):
        if text is None or dtype == "string":
            return text
        if not re.fullmatch(r" *[+-]?[0-9]+([.,][0-9]+)? *", text):
            raise ValueError(text)
        number = Decimal(text.strip().replace(",", "."))
        if dtype != "double" and (
            number != int(number)
            or int(number) not in brute_force.INTEGER_RANGES[dtype]
        ):
            raise ValueError(text)
        return float(number) if dtype == "double" else int(number)

    expected = []
    for key, content in fuller_files.items():
        records = brute_force.read_columns(
            content, *map(str.upper, DEPARTMENT_SHEET), separator=";"
        )
        with suppress(ValueError):
            rows = [
                (*key, n, *map(cast_value, record, DEPARTMENT_SHEET.values()))
                for n, record in enumerate(records, start=1)
            ]
            expected += rows * key[1].startswith("data/")
    assert_same_rows(workspaces.load_department_sheets(spark, data_dir), expected)


def test_sheet_loader_supports_custom_separator_and_schema_and_rejects_invalid_files(
    spark, tmp_path, output_dir
):
    csv_text = 'Code| NOM |Total|Part\n01|"Île| ""de"""| +3,00 |-0,5\n02|Corse'
    encodings = ["utf-8", "utf-8-sig", "latin-1"]
    invalid_values = ["1,5", "1 204", "3,", ",5", " ", "1e2", str(2**31)]
    rows = [
        ("team", f"data/{encoding}.csv", csv_text.encode(encoding))
        for encoding in encodings
    ]
    rows += [
        ("bad", f"data/{n}.csv", f"TOTAL\n1\n{value}".encode())
        for n, value in enumerate(invalid_values)
    ]
    schema = {"code": "string", "nom": "string", "total": "int", "part": "double"}

    data_dir = write_tables(tmp_path / "data", workspace_files=rows)
    result_df = workspaces.load_department_sheets(
        spark, data_dir, output_dir, "|", schema
    )

    assert_same_rows(
        result_df.select(*schema),
        [("01", 'Île| "de"', 3, -0.5), ("02", "Corse", None, None)] * 3,
    )
    rejected_df = Warehouse(spark, output_dir).read(workspaces.REJECTED_SHEETS)
    assert_same_rows(
        rejected_df,
        [("bad", f"data/{n}.csv", 1, 2, "total") for n in range(len(invalid_values))],
    )


def test_large_file_is_read_without_truncation(spark, tmp_path):
    lines = [
        "YEAR,REGION,AGE_GROUP,GENDER,NB_ETUDIANTS",
        *["2023,Île,20-24 ans,F,1"] * 300_000,
        "2023,Île,,F,env. 1",
    ]
    data_dir = write_tables(
        tmp_path,
        report_files=[("team", UNIFIED_PATH, "\r\n".join(lines).encode("utf-8-sig"))],
    )
    assert_same_rows(
        workspaces.check_export_rows(spark, data_dir).select("row_no"), [(300_001,)]
    )
    assert (
        workspaces.age_shares_from_export(spark, data_dir).first().nb_etudiants
        == 300_000
    )
    assert (
        workspaces.profile_report_files(spark, data_dir)
        .filter("column_no = 5")
        .first()
        .inferred_type
        == "text"
    )


def test_report_writes_outputs_and_lists_skipped_workspaces(
    spark, tmp_path, output_dir
):
    cohort_csv = (
        "gender,YEAR_PATH_STARTED,REGION,NB_ETUDIANTS\nFEMME,2023,Île,1\nH,2023,Île,3\n"
    )
    population_csv = (
        "YEAR,REGION,GENDER,POPULATION_INSEE\r\n2023,Île,F,50\r\n2023,Île,M,50"
    )
    rows = [
        ("whole", COHORT_PATH, cohort_csv.encode("latin-1")),
        ("whole", POPULATION_PATH, population_csv.encode("utf-8-sig")),
        ("lacking", COHORT_PATH, cohort_csv.encode()),
    ]

    comparison_df = workspaces.report_from_files(
        spark, write_tables(tmp_path / "data", report_files=rows), output_dir
    )

    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(
        comparison_df.select("region", "gender", "ecart_points"),
        [("Île", "F", -25.0), ("Île", "M", 25.0)],
    )
    assert_same_rows(
        warehouse.read("skipped_workspaces"),
        [("lacking", "fct_insee_par_region_age.csv")],
    )
    exported_df = exports.read_csv(
        spark, warehouse.location("workspace_comparison_csv"), comparison_df.schema
    )
    assert_same_rows(exported_df, comparison_df)
    assert (
        spark.read.csv(warehouse.location("workspace_inputs_csv"), header=True).count()
        == 4
    )


def test_read_table_accepts_workspace_folder(spark, tmp_path):
    rows = [
        ("team é 1", COHORT_PATH, b"a\xe9"),
        ("team_2", f"notebook/{UNIFIED_PATH}", b"b"),
        ("team_2", "a%20.csv", b"c"),
        ("team_2", POPULATION_PATH, b""),
        ("_b", "exports/_old.csv", b"d"),
        ("_b", ".hidden/year=2023/e.csv.gz", b"e"),
    ]
    data_dir = tmp_path / "my data"
    for workspace, path, content in rows:
        file_path = data_dir / "report_files" / workspace / path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(content)
    assert_same_rows(read_table(spark, str(data_dir), "report_files"), rows)


def test_job_results_match_for_folder_and_table_inputs(spark, odd_dir, tmp_path):
    for workspace, path, content in read_raw_rows(odd_dir, "report_files"):
        file_path = tmp_path / "report_files" / workspace / path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(content)
    for job in (
        workspaces.input_manifest,
        workspaces.clean_report_files,
        workspaces.age_shares_from_export,
    ):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, odd_dir))

"""Synthetic input rows for the tests, many of them intentionally malformed."""

import random
import unicodedata
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MIDYEAR = datetime(2023, 6, 1, tzinfo=UTC)

COHORT_PATH = "exports/fct_profil_sociodem.csv"
POPULATION_PATH = "exports/fct_insee_par_region_age.csv"
SUMMARY_PATH = "exports/fct_summary_analysis.csv"
STUDENTS_PATH = "exports/stg_etudiants.csv"
UNIFIED_PATH = "exports/fct_export_unifie.csv"


def enrolment_row(
    user_id="U1",
    category="Data",
    band="20-24 ans",
    gender="F",
    region="Corse",
    year="2023",
    at=MIDYEAR,
):
    return (user_id, category, band, gender, region, year, at)


def population_row(
    department_code="2A",
    region_code="94",
    region="Corse",
    men: Sequence[int] = (10,) * 5,
    women: Sequence[int] = (10,) * 5,
    overseas=0,
    year=2023,
):
    totals = [male + female for male, female in zip(men, women)]
    counts = [
        count
        for band_counts in (totals, men, women)
        for count in (*band_counts, sum(band_counts))
    ]
    return (
        year,
        department_code,
        f"Department {department_code}",
        *counts,
        region_code,
        region,
        overseas,
        "DROM" if overseas else None,
    )


def worked_example_tables() -> dict[str, list[tuple]]:
    """Return raw tables small enough to compute every expected result by hand."""
    overseas_counts = (10, 20, 10, 5, 5)
    return {
        "enrolments": [
            enrolment_row("U1", region="Ile-de-France"),
            enrolment_row(" U1 ", gender="femme", region="Île-de-France"),
            enrolment_row("U2", band="30 à 34 ans", region="Île-de-France"),
            enrolment_row("U3", gender="H", region="Île-de-France"),
            enrolment_row("U4", gender=None, region="Île-de-France"),
            enrolment_row("U5", band="60-64 ans", gender="M", region="Guyane"),
            enrolment_row("U6", band="40-44 ans", region="Mayotte"),
            enrolment_row(None),
            enrolment_row("U7", category="data"),
            enrolment_row("U8", band="15-19 ans"),
            enrolment_row("U9", region=""),
            enrolment_row("U10", year="n/a"),
            enrolment_row("U11", year="2021"),
        ],
        "population_wide": [
            population_row(
                "75",
                "11",
                "Ile-de-France",
                (100, 200, 150, 60, 40),
                (100, 300, 150, 80, 70),
            ),
            population_row(),
            population_row(
                "973", "03", "Guyane", overseas_counts, overseas_counts, overseas=1
            ),
            population_row(
                "976", "06", "Mayotte", overseas_counts, overseas_counts, overseas=1
            ),
        ],
    }


_COMMON_REGIONS = [
    "Île-de-France",
    "Ile-de-France",
    "Grand-Est",
    "Corse",
    "Guyane",
    "Centre-Val de Loire",
]
_EDGE_CASE_REGIONS = [
    *(
        None,
        "",
        " ",
        "\t",
        NBSP,
        "NULL",
        "DROM",
        "DOM",
        "Mayotte",
        "x",
        "CORSE",
        "Haute-Corse",
        "Corsé",
        "Cors",
    ),
    *(
        " Centre-Val de Loire ",
        "Sud Centre-Val de Loire",
        f"Corse{NBSP}",
        "\tCorse",
        "Gand Est",
        "#Est",
        "\\",
    ),
    *(
        'Val, "dit" d\'Or; 1.5',
        "Deux\nlignes",
        "Deux\r\nlignes",
        "Mer \N{WATER WAVE}",
        "long texte " * 300,
    ),
    unicodedata.normalize("NFD", "Île-de-France"),
]
_DEPARTMENT_CODES = [
    None,
    "",
    "01",
    "001",
    " 01",
    "2A",
    "2a",
    "100",
    "11",
    "971",
    "974",
    "976",
    *map(str, range(20, 40)),
]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate every raw table with nulls, duplicate rows, duplicate keys, negative counts and malformed text."""
    rng = random.Random(seed)
    tables = {
        "enrolments": _add_duplicates(
            rng, [_generate_dirty_enrolment(rng) for _ in range(1500)]
        ),
        "population_wide": _add_duplicates(
            rng,
            [
                (*_generate_dirty_estimate(rng), *_generate_dirty_region(rng))
                for _ in range(120)
            ],
        ),
        "geography": _add_duplicates(
            rng,
            [
                (rng.choice(_DEPARTMENT_CODES), "Nom", *_generate_dirty_region(rng))
                for _ in range(30)
            ],
        ),
        "population_revisions": [
            (
                revision_id,
                MIDYEAR + timedelta(days=rng.randrange(3)),
                *_generate_dirty_estimate(rng),
            )
            for revision_id in rng.sample(range(1000), 200)
        ],
        "enrolment_csv": _generate_dirty_delivery(
            rng, lambda: _generate_dirty_enrolment(rng)[:-1], damaged=0.15
        ),
        "geography_csv": _generate_dirty_delivery(
            rng,
            lambda: (
                rng.choice(_DEPARTMENT_CODES),
                "Nom",
                *_generate_dirty_region(rng),
            ),
            damaged=0.4,
        ),
        "population_csv": _generate_dirty_delivery(
            rng,
            lambda: (*_generate_dirty_estimate(rng), *_generate_dirty_region(rng)),
            damaged=0.15,
        ),
        "report_files": _generate_dirty_workspaces(rng),
    }
    return tables | {
        "resent_csv": _generate_redeliveries(rng, tables),
        "workspace_files": _generate_dense_workspaces(rng),
    }


def _choose_with_outliers(
    rng: random.Random,
    common_values: Sequence,
    outliers: Sequence,
    outlier_rate: float = 0.15,
):
    return rng.choice(outliers if rng.random() < outlier_rate else common_values)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_dirty_enrolment(rng: random.Random) -> tuple:
    bands = [f"{age}-{age + 4} ans" for age in range(20, 65, 5)]
    edge_case_years = [
        None,
        "",
        "n/a",
        "2021",
        " 2023 ",
        "2023.0",
        "2021.5",
        "2025.5",
        "2025.49",
        "+2024",
        "02024",
        "2024.",
    ]
    edge_case_years += [
        "2023\t",
        "2023\n",
        "2.023e3",
        "2023d",
        "-2023",
        "20230901120000",
        "9" * 50,
        "2023-2024",
    ]
    boundary = rng.choice(
        [
            datetime(year, month, 1, tzinfo=UTC)
            for year in (2023, 2025)
            for month in (1, 7)
        ]
    )
    return enrolment_row(
        _choose_with_outliers(
            rng,
            [f"U{i}" for i in range(300)],
            [None, "", "  ", " U1 ", "U1\t", "u1", "U0"],
            0.3,
        ),
        _choose_with_outliers(
            rng, ["Data"], [None, "", " Data ", "data", f"Data{NBSP}"], 0.1
        ),
        _choose_with_outliers(
            rng,
            bands,
            [
                None,
                "",
                "60+",
                "600",
                "60 ans ou plus",
                "65 ans",
                " 30 à 34 ans",
                "25 à 29 ans",
            ],
        ),
        _choose_with_outliers(
            rng,
            ["F", "M"],
            [None, "", "h", " Homme ", "FEMME", "F\t", "X", "ALL", "Non renseigné"],
            0.4,
        ),
        _choose_with_outliers(rng, _COMMON_REGIONS, _EDGE_CASE_REGIONS, 0.3),
        _choose_with_outliers(rng, ["2022", "2023", "2024", "2025"], edge_case_years),
        boundary
        + rng.choice(
            [
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(hours=rng.randrange(-90, 90)),
            ]
        ),
    )


def _generate_dirty_estimate(rng: random.Random) -> tuple:
    candidate_counts = _choose_with_outliers(
        rng, [range(1, 400)], [[0], [-1], [-1, 0, 1], range(10**11, 10**12)], 0.3
    )
    counts = population_row(
        men=rng.choices(candidate_counts, k=5), women=rng.choices(candidate_counts, k=5)
    )[3:-4]
    year = _choose_with_outliers(rng, [2022, 2023, 2024, 2025], [None, 2021, 2026])
    return (
        year,
        rng.choice(_DEPARTMENT_CODES),
        "Nom",
        *(
            _choose_with_outliers(rng, [count], [None, None, 0, -1], 0.1)
            for count in counts
        ),
    )


def _generate_dirty_region(rng: random.Random) -> tuple:
    overseas = _choose_with_outliers(rng, [0], [1, 1, None, 2])
    name = _choose_with_outliers(rng, _COMMON_REGIONS, _EDGE_CASE_REGIONS[::2], 0.4)
    return (
        rng.choice([None, "01", "11", "94"]),
        name,
        overseas,
        "DROM" if overseas else None,
    )


_MALFORMED_FIELDS = [
    '"open',
    '"a"b',
    '"a" "b"',
    '"',
    '""',
    '"""',
    '""""',
    'in"side',
    '" 1"',
    '"NULL"',
    " NULL\t",
    "null",
]
_MALFORMED_FIELDS += [
    "oui",
    "10",
    "-1",
    "+1",
    "1.0",
    "1 2",
    str(2**31),
    str(2**63),
    "a,b",
    f"1{NBSP}",
    "\v1",
]


def _format_csv_field(rng: random.Random, value) -> str:
    text = (
        rng.choice(["", "NULL"])
        if value is None
        else str(value).replace("\r", "").replace("\n", " ")
    )
    needs_quotes = "," in text or '"' in text or rng.random() < 0.05
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_dirty_delivery(
    rng: random.Random, generate_record, damaged: float
) -> list[tuple]:
    lines = []
    for file_name in (f"delivery_{i}.csv" for i in range(60)):
        for line_no in range(1, rng.randrange(2, 14)):
            fields = [
                _choose_with_outliers(rng, ["{}"], [" {}", "\t{} "]).format(
                    _format_csv_field(rng, value)
                )
                for value in generate_record()
            ]
            if rng.random() < damaged:
                fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
            line = _choose_with_outliers(
                rng,
                [",".join(fields)],
                ["", ";".join(fields), ",".join(fields[1:])],
                damaged / 5,
            )
            lines.append((file_name, line_no, line))
    rng.shuffle(lines)
    return lines


def _generate_redeliveries(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate redelivered files: unchanged, renumbered, header-only, mixed with other files' lines, or renamed."""
    lines = [("unknown_csv", "stray.csv", 2, "a,b,c,d,0,f")]
    for delivery in ("enrolment_csv", "geography_csv", "population_csv"):
        for file_name, line_no, text in tables[delivery]:
            replacement_text = _choose_with_outliers(
                rng, [text], [line[-1] for line in tables[delivery][:9]], 0.4
            )
            variants = [
                [],
                [(file_name, line_no, text)],
                [(file_name, 2 * line_no - 1, text)],
                [(file_name, line_no, replacement_text)],
            ]
            variants += [
                [(file_name, 1, text)] * (line_no == 1),
                [(f"late_{file_name}", line_no, text)],
            ]
            lines += [
                (delivery, *line) for line in random.Random(file_name).choice(variants)
            ]
    return lines


def _generate_dense_workspaces(rng: random.Random) -> list[tuple]:
    headers = {
        COHORT_PATH: ["REGION", "USER_ID", "NB_ETUDIANTS"],
        POPULATION_PATH: ["YEAR", "REGION"],
        SUMMARY_PATH: ["REGION", "GENDER", "JOIN_SCOPE"],
        STUDENTS_PATH: ["USER_ID", "NB_ETUDIANTS"],
    }
    files = [
        (f"team_{i}", path, _generate_dirty_file(rng, columns))
        for i in range(60)
        for path, columns in headers.items()
    ]
    return [file for file in files if rng.random() < 0.85]


def _generate_dirty_workspaces(rng: random.Random) -> list[tuple]:
    dimension_columns = ["REGION", "AGE_GROUP", "GENDER"]
    unified_columns = ["YEAR", *dimension_columns, "NB_ETUDIANTS"]
    headers = {
        COHORT_PATH: ["YEAR_PATH_STARTED", *dimension_columns, "NB_ETUDIANTS"],
        POPULATION_PATH: ["YEAR", *dimension_columns, "POPULATION_INSEE"],
        SUMMARY_PATH: [
            "YEAR",
            "REGION",
            "GENDER",
            "NB_ETUDIANTS",
            "POPULATION_INSEE",
            "ECART_POINTS",
        ],
        **dict.fromkeys(
            [
                UNIFIED_PATH,
                f"notebook/{UNIFIED_PATH}",
                "exports/old/fct_export_unifie.csv",
            ],
            unified_columns,
        ),
        **dict.fromkeys(
            ["exports/other.csv", "exports/.csv", "exports/LOUD.CSV", "notes.txt"],
            unified_columns,
        ),
    }
    return [
        (f"team_{i}", path, _generate_dirty_file(rng, columns))
        for i in range(30)
        for path, columns in headers.items()
        if rng.random() < (0.85 if "fct_" in path else 0.2)
    ]


def _generate_dirty_file(rng: random.Random, columns: list[str]) -> bytes:
    if rng.random() < 0.08:
        return rng.choice(
            [b"", b"\n\r\n", BOM.encode(), b"\xff", b",", BOM.encode() + b"YEAR\n\xe9"]
        )
    edge_case_numbers = [
        "12.0",
        "1.5",
        " 7 ",
        f"7{NBSP}",
        "+3",
        "-40",
        "0",
        ".5",
        "4.",
        "env. 12",
        "1e2",
        "NaN",
        "12d",
        " ",
    ]
    values_by_column = {
        "REGION": (
            ["Corse", "Île-de-France"],
            [region for region in _EDGE_CASE_REGIONS if region and len(region) < 40],
        ),
        "AGE_GROUP": (
            ["20-24 ans", "25-29 ans"],
            [" 20-24 ans", f"20-24 ans{NBSP}", " "],
        ),
        "GENDER": (["F", "M"], ["H", "HOMME", "FEMME", "femme", " M", "F\t", "ALL"]),
        **dict.fromkeys(
            ["YEAR", "YEAR_PATH_STARTED"],
            (["2023", "2024"], ["2023.0", "2023.5", " 2024", "9" * 12]),
        ),
    }
    columns = rng.sample(columns, len(columns) - (rng.random() < 0.1)) + rng.sample(
        columns, rng.random() < 0.1
    )
    lines = [
        ",".join(
            _choose_with_outliers(
                rng,
                [column],
                [column.lower(), f" {column.title()}{NBSP}", f'"{column}"'],
            )
            for column in columns
        )
    ]
    for _ in range(rng.randrange(20)):
        fields = [
            _format_csv_field(
                rng,
                _choose_with_outliers(
                    rng, *values_by_column.get(column, (range(60), edge_case_numbers))
                ),
            )
            for column in columns
        ]
        fields = [
            _choose_with_outliers(
                rng, [field], ["", "NA", "n/a", "nan", *_MALFORMED_FIELDS[:10]], 0.05
            )
            for field in fields
        ]
        lines += [
            ",".join(
                _choose_with_outliers(
                    rng, [fields], [fields[:-2], [*fields, "extra"], []]
                )
            )
        ] * _choose_with_outliers(rng, [1], [2])
    text = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r"])
    return text.encode(
        rng.choice(["utf-8", "utf-8", "utf-8-sig", "latin-1"]), errors="replace"
    )

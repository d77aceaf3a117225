"""Test column functions against exact arithmetic and Python's built-in string handling."""

import csv
import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import dates, fields, labels, numbers, text
from cohortlens.functions.literals import literal
from tests import brute_force
from tests.samples import NBSP
from tests.support import settings, table


def apply_column_function(spark, function, values, data_type: str = "string") -> list:
    df = table(spark, f"place int, value {data_type}", enumerate(values)).select(
        "place", function(F.col("value"))
    )
    return [result for _, result in sorted(df.collect())]


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (units if value >= 0 else -units) / 10**places


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing(spark, ansi):
    # Input string -> expected (parse_number, parse_nearest_int, parse_whole_int) results.
    cases = {
        "12": (12.0, 12, 12),
        " +012.00 ": (12.0, 12, 12),
        "12.": (12.0, 12, 12),
        "-.5": (-0.5, -1, None),
        "2023.5": (2023.5, 2024, None),
        "0." + "4" + "9" * 60: (0.5, 0, None),
        "0" * 60 + "7": (7.0, 7, 7),
        "2147483647": (2147483647.0, 2147483647, 2147483647),
        "2147483648": (2147483648.0, None, None),
        "9" * 60: (1e60, None, None),
        **dict.fromkeys(
            [None, "", ".", "-", "1e3", "NaN", "12d", "1 2", "12\n", "\t12", "1,5"],
            (None, None, None),
        ),
    }
    parsers = (numbers.parse_number, numbers.parse_nearest_int, numbers.parse_whole_int)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert list(
            zip(*(apply_column_function(spark, parse, cases) for parse in parsers))
        ) == list(cases.values())


def test_ratio_rounding_matches_exact_arithmetic(spark):
    rng = random.Random(5)
    edge_cases = [
        (201, 20_000, 0, 1),
        (-201, 20_000, 1, -8),
        (1, 3, 1, 3),
        (1, 10**7, 2, 10**7),
        (5, 0, 1, 0),
    ]
    large_cases = [
        (rng.randrange(10**12), 10**12, rng.randrange(2**62), 2**62) for _ in range(100)
    ]
    small_cases = [
        tuple(rng.choice([-1, 1]) * rng.randrange(1, 65) for _ in range(4))
        for _ in range(2000)
    ]
    df = table(
        spark,
        "a bigint, n bigint, b bigint, p bigint",
        edge_cases + large_cases + small_cases,
    ).select(
        "*",
        numbers.rounded_ratio("a", "n", 2, factor=100),
        numbers.rounded_gap_points(("a", "n"), ("b", "p"), 2),
    )
    for a, n, b, p, percent, gap in df.collect():
        assert repr(percent) == repr(
            round_half_away_from_zero(100 * Fraction(a, n), 2) if n else None
        )
        assert repr(gap) == repr(
            round_half_away_from_zero(100 * (Fraction(a, n) - Fraction(b, p)), 2)
            if n and p
            else None
        )


def test_split_values_matches_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('a," ', repeat=length)
    ]
    assert apply_column_function(spark, fields.split_values, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_values_handles_very_long_field(spark):
    value = 'a, "b" ' * 200_000
    line = '"' + value.replace('"', '""') + '",c'
    assert apply_column_function(spark, fields.split_values, [line]) == [[value, "c"]]


def test_decode_text_matches_python_decoding(spark):
    rng = random.Random(2)
    fragments = [
        b"a",
        b"\xef\xbb\xbf",
        "é".encode(),
        b"\xe9",
        b"\xc0\x80",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x8c\x8a",
        b"\x85",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(500)
    ]
    assert apply_column_function(spark, text.decode_text, payloads, "binary") == [
        brute_force.decode(payload)[1] for payload in payloads
    ]


def test_strips_only_leading_and_trailing_whitespace(spark):
    values = [
        f"\t{NBSP} a{NBSP}b\r\n\N{IDEOGRAPHIC SPACE}",
        " ",
        "",
        "\N{ZERO WIDTH SPACE}a",
    ]
    assert apply_column_function(spark, text.strip_white_space, values) == [
        value.strip() for value in values
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            labels.student_age_band,
            {
                " 30 à 34 ans": "30-34 ans",
                "25 à 29 ans": "25 à 29 ans",
                "60+": "60 ans ou plus",
            },
        ),
        (
            labels.student_gender,
            {" femme ": "F", "h": "M", "F\t": "Non renseigné", None: "Non renseigné"},
        ),
        (
            labels.student_region,
            {
                "DOM ": "DROM",
                "Mayotte": "Mayotte",
                "grand-est": "grand-est",
                "  ": None,
            },
        ),
        (
            labels.report_region,
            {
                f"Sud Centre-Val de Loire{NBSP}": "Sud Centre-Val-de-Loire",
                "\t": "",
                None: None,
            },
        ),
        (
            labels.report_gender,
            {"HOMME\t": "M", "femme": "femme", "ALL": "ALL", None: None},
        ),
        (
            labels.population_band,
            {"35-39 ans": "20-39 ans", "60 ans ou plus": "60+ ans", "15-19 ans": None},
        ),
    ],
)
def test_label_normalisation(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_timestamps_convert_to_utc_dates(spark):
    timestamps = [
        datetime(2023, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert apply_column_function(spark, dates.utc_date, timestamps, "timestamp") == [
        date(2023, 12, 31),
        date(1969, 12, 31),
    ]


def test_literals_round_trip_through_sql(spark):
    values = ["d'Azur", "back\\slash\\", '"', "a\nb", "", None, True, -3, 0.1, 1e-300]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )

"""Byte-level tests for CSV exports, and tests for the jobs that publish them."""

import csv
import io
import random
from codecs import BOM_UTF8
from pathlib import Path

import pytest

from cohortlens.jobs import builds, bundle, dashboards
from cohortlens.sources import exports
from cohortlens.sources.warehouse import Warehouse
from tests.samples import BOM, NBSP, enrolment_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_export_parts,
    settings,
    table,
    write_tables,
)

FIGURES_SCHEMA = "label string, year int, value double"


def read_csv_records(export_dir: str, separator: str = ",") -> list[dict[str, str]]:
    parts = (
        io.StringIO(part.decode("utf-8-sig"), newline="")
        for part in read_export_parts(export_dir)
    )
    return [
        record for part in parts for record in csv.DictReader(part, delimiter=separator)
    ]


def detect_format(export_dir: Path) -> str:
    first_part = read_export_parts(str(export_dir))[0]
    if first_part.startswith(BOM_UTF8):
        return "csv_fr" if b";" in first_part.splitlines()[0] else "csv_bom"
    return "parquet" if first_part.startswith(b"PAR1") else "csv"


@pytest.mark.parametrize(
    ("dialect", "text"),
    [
        (
            exports.PLAIN,
            'label,year,value\n" n.b., ""é"" ",2023,1.5\n,,0.00001\n"",2024,20000000.0\n',
        ),
        (
            exports.WITH_BOM,
            f'{BOM}label,year,value\n" n.b., ""é"" ",2023,1.5\n,,0.00001\n"",2024,20000000.0\n',
        ),
        (
            exports.FRENCH,
            f'{BOM}label;year;value\n" n.b., ""é"" ";2023;1,5\n;;0,00001\n"";2024;20000000,0\n',
        ),
    ],
)
def test_write_csv_formats_each_dialect(spark, output_dir, dialect, text):
    rows = [(' n.b., "é" ', 2023, 1.5), (None, None, 1e-5), ("", 2024, 2e7)]
    exports.write_csv(
        table(spark, FIGURES_SCHEMA, rows).coalesce(1), output_dir, dialect
    )
    assert read_export_parts(output_dir) == [text.encode()]


@pytest.mark.parametrize("dialect", [exports.PLAIN, exports.WITH_BOM, exports.FRENCH])
def test_csv_round_trip_preserves_labels_and_numbers(spark, output_dir, dialect):
    rng = random.Random(1)
    tokens = [
        "a",
        "é",
        " ",
        "\t",
        NBSP,
        ",",
        ";",
        '"',
        "\\",
        "#",
        "\n",
        "\r",
        "\r\n",
        "NULL",
        "1.5",
        "\N{WATER WAVE}",
    ]
    rows = [
        (
            "".join(rng.choices(tokens, k=rng.randrange(5))),
            year,
            rng.uniform(-1, 1) * 10 ** rng.randrange(-20, 20),
        )
        for year in range(3000)
    ]
    source_df = table(spark, FIGURES_SCHEMA, [*rows, (None, None, None)])
    exports.write_csv(source_df, output_dir, dialect)

    assert sorted(
        exports.read_csv(spark, output_dir, source_df.schema, dialect)
        .dropna()
        .collect()
    ) == sorted(rows)
    stdlib_parsed_labels = [
        record["label"] for record in read_csv_records(output_dir, dialect.separator)
    ]
    assert sorted(stdlib_parsed_labels) == sorted(
        ["", *(label for label, _, _ in rows)]
    )


def test_unified_export_is_sorted_across_part_files(spark, odd_dir, output_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mart_df = builds.export_unified_csv(spark, odd_dir, output_dir)

    export_dir = Warehouse(spark, output_dir).location(builds.UNIFIED_EXPORT)
    parts = read_export_parts(export_dir)
    assert len(parts) > 1 and all(
        part.startswith(",".join(mart_df.columns).encode() + b"\n") for part in parts
    )
    sort_keys = [
        (-int(row["year"]), row["region"], row["age_group"], row["gender"])
        for row in read_csv_records(export_dir)
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == mart_df.count()


@pytest.mark.parametrize("name", ["indicator_feed", "dashboard_feed"])
def test_feed_export_preserves_rows_and_order_in_both_dialects(
    spark, odd_dir, output_dir, name
):
    feed_rows = getattr(dashboards, name)(spark, odd_dir, output_dir).collect()
    for dialect in (exports.PLAIN, exports.FRENCH):
        exported_rows = read_csv_records(
            Warehouse(spark, output_dir).location(f"{name}_{dialect.name}"),
            dialect.separator,
        )
        assert [list(row.values())[:-1] for row in exported_rows] == [
            [str(value or "") for value in row[:-1]] for row in feed_rows
        ]
        values = [
            (
                float(row["value"].replace(dialect.decimal_mark, "."))
                if row["value"]
                else None
            )
            for row in exported_rows
        ]
        assert values == [row.value for row in feed_rows]


def test_bundle_contains_every_report_in_expected_formats(
    spark, worked_dir, output_dir
):
    manifest = bundle.export_report_bundle(spark, worked_dir, output_dir).collect()

    bundle_dir = Path(Warehouse(spark, output_dir).location(bundle.BUNDLE))
    assert all(
        row.format == detect_format(bundle_dir / row.file_name) for row in manifest
    )
    assert sorted(row.format for row in manifest) == ["csv"] * 6 + ["csv_bom"] * 14 + [
        "csv_fr"
    ] * 2 + ["parquet"]
    assert read_export_parts(bundle_dir / "pbi_repartition_genre_oc.csv") == [
        f"{BOM}gender,nb_etudiants,part_oc\nF,3,0.6\nM,2,0.4\n".encode()
    ]


def test_rebuilt_bundle_drops_empty_outputs(
    spark, worked_dir, empty_dir, tmp_path, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    students_only_dir = write_tables(tmp_path / "data", enrolments=[enrolment_row()])
    for data_dir, expected_count in (
        (worked_dir, 23),
        (students_only_dir, 18),
        (empty_dir, 0),
    ):
        manifest_files = {
            row.file_name
            for row in bundle.export_report_bundle(
                spark, data_dir, output_dir
            ).collect()
        }
        assert len(manifest_files) == expected_count
        assert {
            path.name
            for path in Path(warehouse.location(bundle.BUNDLE)).glob("[a-z]*.*")
        } == manifest_files


def test_slice_unified_mart_applies_only_provided_filters(spark, worked_dir):
    filters = {
        "years": None,
        "regions": None,
        "genders": ["M"],
        "age_groups": ["20-24 ans", "30-34 ans"],
    }
    filtered_df = dashboards.slice_unified_mart(spark, worked_dir, **filters)
    assert_same_rows(
        filtered_df.select("region", "nb_etudiants", "total_etu_region"),
        [("Île-de-France", 1, 3)],
    )
    assert dashboards.slice_unified_mart(
        spark, worked_dir, **filters | {"years": []}
    ).isEmpty()


def test_version_diff_keeps_both_mart_versions_readable(spark, odd_dir, output_dir):
    added_count = (
        dashboards.export_version_diff(spark, odd_dir, output_dir)
        .filter("change_type = 'added'")
        .count()
    )
    old_df, new_df = map(
        spark.read.parquet,
        Warehouse(spark, output_dir).versions(dashboards.VERSIONED_MART),
    )
    assert_matches_sql(new_df, odd_dir, "unified_mart")
    assert added_count > 0 and old_df.count() == new_df.count() - added_count


def test_nul_character_label_is_not_read_as_null(spark, output_dir):
    source_df = table(
        spark, FIGURES_SCHEMA, [("\0", 2023, 1.0), (None, 2024, 2.0), ("", 2025, 3.0)]
    )
    assert_same_rows(
        exports.read_csv(
            spark,
            Warehouse(spark, output_dir).export("figures", source_df),
            source_df.schema,
        ),
        source_df,
    )

"""Test line-by-line loading of CSV deliveries and upserts of population revisions."""

import gzip
from itertools import product

import pytest

from cohortlens.jobs import builds, loading
from cohortlens.schemas import DELIVERY_LINES, POPULATION_WIDE, to_ddl
from cohortlens.sources import deliveries, storage
from cohortlens.sources.files import read_lines
from cohortlens.sources.warehouse import Warehouse
from tests import brute_force
from tests.samples import BOM, population_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_raw_rows,
    table,
    write_tables,
)

LOAD_CASES = {
    "enrolments": (loading.load_enrolments_csv, deliveries.ENROLMENTS),
    "geography": (loading.load_geography_csv, deliveries.GEOGRAPHY),
    "population": (loading.load_population_csv, deliveries.POPULATION),
}


def expected_load(data_dir: str, delivery: deliveries.DeliverySpec):
    return brute_force.load(
        read_raw_rows(data_dir, delivery.source),
        delivery.columns,
        delivery.all_or_nothing,
    )


def build_numbered_lines(file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, line_no, line)
        for line_no, line in enumerate(("header", *lines), start=1)
    ]


def population_line(**overrides) -> str:
    fields = dict(zip(POPULATION_WIDE, population_row())) | overrides
    return ",".join("" if value is None else str(value) for value in fields.values())


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("kind", LOAD_CASES)
def test_load_matches_brute_force(spark, request, output_dir, kind, tables):
    job, delivery = LOAD_CASES[kind]
    data_dir = request.getfixturevalue(tables)
    expected_rows, expected_rejects = expected_load(data_dir, delivery)
    assert tables == "empty_dir" or (expected_rows and expected_rejects)

    assert_same_rows(job(spark, data_dir, output_dir), expected_rows)
    rejects_df = Warehouse(spark, output_dir).read(f"{delivery.landing_table}_rejects")
    assert_same_rows(rejects_df.select("file_name", "line_no"), expected_rejects)


@pytest.mark.parametrize(
    ("second_column", "strict"), [("string", True), ("int", True), ("int", False)]
)
def test_parsing_matches_brute_force_on_short_and_very_long_lines(
    spark, second_column, strict
):
    texts = [
        "".join(characters)
        for length in range(8)
        for characters in product('1," ', repeat=length)
    ]
    edge_tokens = [
        "",
        "1",
        "0",
        "\t",
        "\r",
        "\0",
        "#",
        "\\",
        BOM,
        chr(0xFFFE),
        chr(0xFFFF),
    ]
    texts += [
        f"{quote}{first}{second}{quote},1"
        for first, second in product(edge_tokens, repeat=2)
        for quote in ("", '"')
    ]
    texts.append('"' + 'a, ""b"" ' * 200_000 + '" , 1')
    lines = [(f"{i}.csv", 2, text) for i, text in enumerate(texts)]
    columns = {"first": "string", "second": second_column}
    delivery = deliveries.DeliverySpec(
        "lines", "rows", columns, keeps_empty_text=strict
    )

    expected_rows, expected_rejects = brute_force.load(lines, columns, strict)

    lines_df = table(spark, to_ddl(DELIVERY_LINES), lines)
    assert_same_rows(
        deliveries.get_accepted_rows(lines_df, delivery).drop("file_name"),
        expected_rows,
    )
    assert_same_rows(
        deliveries.get_rejected_lines(lines_df, delivery).select(
            "file_name", "line_no"
        ),
        expected_rejects,
    )


def test_lenient_load_skips_malformed_lines_and_writes_report(
    spark, tmp_path, output_dir
):
    valid_lines = [' 01 ," a, ""b"" ",NULL,"",0,', "01,c,11,Est,1,DROM"]
    malformed_lines = ["02,c,11,Est,0", '03,"open,11,Est,0,', "04,c,11,Est,10,"]
    data_dir = write_tables(
        tmp_path / "data",
        geography_csv=build_numbered_lines("a.csv", *valid_lines, *malformed_lines),
    )

    landed_df = loading.load_geography_csv(spark, data_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(
        landed_df,
        [("01", ' a, "b" ', None, None, 0, None), ("01", "c", "11", "Est", 1, "DROM")],
    )
    assert_same_rows(
        warehouse.read("landed_geography_rejects").select("fault", "line_text"),
        zip(["wrong field count", "unclosed quote", "invalid number"], malformed_lines),
    )
    assert_same_rows(
        warehouse.read("landed_geography_report"),
        [
            ("loaded_row", None, 2),
            ("skipped_line", None, 3),
            ("repeated_code", "01", 2),
            ("null_key", None, 1),
        ],
    )


@pytest.mark.parametrize(
    ("texts", "good", "bad"),
    [(["a,b,c,d,e,f", "bad"], 1, 1), (["bad"], 0, 1), ([], 0, 0)],
)
def test_lenient_load_reads_each_line_once(
    spark, monkeypatch, output_dir, texts, good, bad
):
    read_count = spark.sparkContext.accumulator(0)
    lines_df = table(
        spark, to_ddl(DELIVERY_LINES), build_numbered_lines("a.csv", *texts)
    )

    def count_rows_read(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    monkeypatch.setattr(
        loading,
        "read_table",
        lambda *_: lines_df.mapInArrow(count_rows_read, lines_df.schema),
    )
    assert loading.load_enrolments_csv(spark, "unused", output_dir).count() == good

    warehouse = Warehouse(spark, output_dir)
    assert read_count.value == 1 + len(texts)
    assert warehouse.read("landed_enrolments").columns == [
        *deliveries.ENROLMENTS.columns,
        "file_name",
    ]
    assert [
        warehouse.read(f"landed_enrolments{suffix}").count()
        for suffix in ("", "_rejects", "_files")
    ] == [good, bad, 1]


def test_malformed_line_rejects_only_its_own_file(spark, tmp_path, output_dir):
    lines = build_numbered_lines(
        "good.csv", population_line(department_name='""'), population_line(is_drom=1)
    )
    lines += build_numbered_lines(
        "bad.csv", population_line(), population_line(femmes_total="env. 50")
    )

    landed_df = loading.load_population_csv(
        spark, write_tables(tmp_path / "data", population_csv=lines), output_dir
    )

    assert_same_rows(
        landed_df.select("department_name", "is_drom"), [("", 0), ("Department 2A", 1)]
    )
    assert_same_rows(
        Warehouse(spark, output_dir).read("landed_population_report"),
        [
            ("loaded_row", None, 2),
            ("aborted_file", "bad.csv", 1),
            ("overseas_flag", "0", 1),
            ("overseas_flag", "1", 1),
        ],
    )


def test_reload_overwrites_landing_table(spark, odd_dir, small_dir, output_dir):
    for data_dir in (odd_dir, small_dir):
        loading.load_enrolments_csv(spark, data_dir, output_dir)
    expected_rows, _ = expected_load(small_dir, deliveries.ENROLMENTS)
    assert_same_rows(
        Warehouse(spark, output_dir).read("landed_enrolments").drop("file_name"),
        expected_rows,
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    files = {
        "long + é 100%.csv": [f"line {i}" for i in range(3000)],
        "short.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())

    actual = read_lines(spark, str(tmp_path), block_bytes=2000).collect()

    assert_same_rows(
        actual,
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_load_accepts_csv_directory_instead_of_lines_table(spark, tmp_path):
    (tmp_path / "geography_csv").mkdir()
    (tmp_path / "geography_csv" / "a.csv").write_text(
        "header\n01,Ain,84,Rhône,0,\nbad\n", encoding="utf-8"
    )
    assert_same_rows(
        loading.load_geography_csv(spark, str(tmp_path)),
        [("01", "Ain", "84", "Rhône", 0, None)],
    )


def test_load_includes_hidden_nested_and_compressed_files(spark, tmp_path, output_dir):
    names = ["a.csv", "_b.csv", ".c.csv", "late/a.csv", "_old/deep/e.txt", "f.csv.gz"]
    for i, name in enumerate([*names, "empty.csv"]):
        path = tmp_path / "geography_csv" / name
        content = f"header\n{i},Ain,84,Est,0,\n".encode() * (name in names)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    loading.load_geography_csv(spark, str(tmp_path), output_dir)
    landed_df = (
        Warehouse(spark, output_dir)
        .read("landed_geography")
        .select("department_code", "file_name")
    )
    assert_same_rows(landed_df, [(str(i), name) for i, name in enumerate(names)])


def test_resent_files_replace_their_rows_idempotently_and_atomically(
    spark, monkeypatch, tmp_path, output_dir
):
    def build_geography_lines(file_name: str, *codes: str) -> list[tuple]:
        return build_numbered_lines(
            file_name, *(f"{code},Ain,84,Est,0," for code in codes)
        )

    initial_lines = (
        build_geography_lines("kept.csv", "1")
        + build_geography_lines("same.csv", "2")
        + build_geography_lines("fixed.csv", "3", "3", "4")
        + build_geography_lines("void.csv", "5")
    )
    resent_lines = (
        build_geography_lines("same.csv", "2")
        + build_geography_lines("fixed.csv", "6", "3", '"7')
        + build_geography_lines("void.csv")
        + build_geography_lines("late.csv", "8")
    )
    data_dir = write_tables(
        tmp_path / "data",
        geography_csv=initial_lines,
        population_csv=build_numbered_lines("p.csv", population_line()),
        resent_csv=[("geography_csv", *line) for line in resent_lines]
        + [("population_csv", "p.csv", 2, "bad")],
    )
    warehouse = Warehouse(spark, output_dir)
    original_create_marker = storage.create_marker
    observed_versions = set()

    def create_marker_and_record_versions(session, path):
        original_create_marker(session, path)
        if warehouse.has("landed_geography"):
            locations = warehouse.locations(
                "landed_geography", "landed_geography_files"
            )
            observed_versions.add(
                tuple(location.split("/")[-2] for location in locations)
            )

    monkeypatch.setattr(storage, "create_marker", create_marker_and_record_versions)
    assert_same_rows(
        loading.apply_resent_files(spark, data_dir, output_dir).drop("delivery"),
        [
            ("kept.csv", "kept", 1, 0, 0, 1),
            ("same.csv", "unchanged", 1, 0, 0, 1),
            ("fixed.csv", "replaced", 3, 1, 2, 2),
            ("void.csv", "replaced", 1, 0, 1, 0),
            ("late.csv", "added", 0, 1, 0, 1),
            ("p.csv", "refused", 1, 0, 0, 1),
        ],
    )
    rerun_df = loading.apply_resent_files(spark, data_dir, output_dir)
    assert {row.action for row in rerun_df.collect()} == {
        "kept",
        "unchanged",
        "refused",
    }
    assert all(
        rows_version == files_version <= "v00000002"
        for rows_version, files_version in observed_versions
    )
    assert sorted(
        row.department_code for row in warehouse.read("landed_geography").collect()
    ) == list("12368")
    assert_same_rows(
        warehouse.read("landed_geography_resent_rejects").drop("line_text"),
        [("fixed.csv", 4, "unclosed quote")],
    )


def test_enriched_export_round_trips_as_population_delivery(
    spark, medium_dir, output_dir
):
    enriched_df = loading.enrich_population(spark, medium_dir, output_dir)
    lines_df = read_lines(
        spark, Warehouse(spark, output_dir).location("enriched_population_csv")
    )
    loaded_df = deliveries.get_accepted_rows(lines_df, deliveries.POPULATION).drop(
        "file_name"
    )
    assert_same_rows(loaded_df, enriched_df.select(*POPULATION_WIDE))


def test_population_revision_upsert_is_idempotent(spark, odd_dir, output_dir):
    first_df, second_df = (
        loading.merge_population_revisions(spark, odd_dir, output_dir) for _ in range(2)
    )
    assert_same_rows(second_df.drop("merge_action"), first_df.drop("merge_action"))
    assert {row.merge_action for row in first_df.collect()} == {
        "kept",
        "updated",
        "inserted",
    }
    assert {row.merge_action for row in second_df.collect()} == {"kept", "updated"}


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_refresh_from_csv_matches_mart_built_from_loaded_rows(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    loaded_dir = write_tables(
        tmp_path,
        enrolments=[
            (*row, None) for row in expected_load(data_dir, deliveries.ENROLMENTS)[0]
        ],
        population_wide=expected_load(data_dir, deliveries.POPULATION)[0],
    )
    assert_matches_sql(
        builds.refresh_from_csv(spark, data_dir), loaded_dir, "unified_mart"
    )

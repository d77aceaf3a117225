"""Parse CSV deliveries, given as one row per line, into typed rows.

Each line is parsed independently, so the work is distributed evenly regardless of file size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import fields
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import with_columns_no_pushdown

NULL_TEXT = "NULL"


@dataclass(frozen=True)
class DeliverySpec:
    """The source table, landing table and parsing options for a type of delivery.

    Fields map to ``columns`` by position. Empty fields and the text NULL are parsed as null, quoted or
    not, except that ``keeps_empty_text`` preserves ``""`` as an empty string. With ``all_or_nothing``,
    a single invalid line rejects the whole file.
    """

    source: str
    landing_table: str
    columns: Mapping[str, str]
    one_digit: tuple[str, ...] = ()
    keeps_empty_text: bool = False
    all_or_nothing: bool = False


ENROLMENTS = DeliverySpec(
    "enrolment_csv", "landed_enrolments", schemas.ENROLMENT_FIELDS
)
GEOGRAPHY = DeliverySpec(
    "geography_csv", "landed_geography", schemas.GEOGRAPHY, one_digit=("is_drom",)
)
POPULATION = DeliverySpec(
    "population_csv",
    "landed_population",
    schemas.POPULATION_WIDE,
    one_digit=("is_drom",),
    keeps_empty_text=True,
    all_or_nothing=True,
)
DELIVERIES = (ENROLMENTS, GEOGRAPHY, POPULATION)


def validate_lines(lines: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Return every line with its typed values and an ``is_good`` flag, for single-pass loads.

    Invalid lines have their line_no, fault and line_text in the ``reject`` struct. Other columns pass through.
    """
    reject = F.when(
        ~F.col("is_good"), F.struct("line_no", _rejection_reason(spec), "line_text")
    ).alias("reject")
    passthrough_cols = lines.drop("line_no", "line_text").columns
    return _parse_lines(lines, spec).select(
        *_build_value_columns(spec), *passthrough_cols, "is_good", reject
    )


def get_rejected_lines(lines: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Return the lines that cannot be loaded, with the rejection reason in ``fault``."""
    # Skip parsing well-formed lines whose numbers are too short to overflow, as they are always valid.
    candidates = lines.filter(
        ~F.col("line_text").rlike(_build_line_pattern(spec, digits="{1,9}"))
    )
    return (
        _parse_lines(candidates, spec)
        .filter("NOT is_good")
        .select("file_name", "line_no", _rejection_reason(spec), "line_text")
    )


def get_accepted_rows(
    lines: DataFrame, spec: DeliverySpec, aborted_files: DataFrame | None = None
) -> DataFrame:
    """Return the valid lines as typed rows with their file_name, excluding files listed in ``aborted_files``."""
    if aborted_files is not None:
        lines = lookup_join(
            lines, aborted_files.select("file_name"), ["file_name"], "left_anti"
        )
    return (
        _parse_lines(lines, spec)
        .filter("is_good")
        .select(*_build_value_columns(spec), "file_name")
    )


def summarise_files(lines: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Return each file's line counts and expected load status: complete, partial or aborted."""
    counts = (
        _parse_lines(lines, spec)
        .groupBy("file_name")
        .agg(
            F.expr("count(is_good) AS nb_lines"),
            F.expr("count_if(NOT is_good) AS nb_bad"),
            F.expr("min(IF(NOT is_good, line_no, NULL)) AS first_bad_line"),
        )
    )
    loadable_on_error, status_on_error = (
        ("0L", "'aborted'")
        if spec.all_or_nothing
        else ("nb_lines - nb_bad", "'partial'")
    )
    return counts.selectExpr(
        "*",
        f"IF(nb_bad = 0, nb_lines, {loadable_on_error}) AS nb_loadable",
        f"IF(nb_bad = 0, 'complete', {status_on_error}) AS status",
    )


def _parse_lines(lines: DataFrame, spec: DeliverySpec) -> DataFrame:
    """Add the parsed ``record`` and an ``is_good`` flag, which is null for header lines.

    Spark's CSV parser accepts unclosed quotes, so lines are validated against a regex before parsing.
    """
    line = F.col("line_text")
    is_well_formed = line.rlike(_build_line_pattern(spec, digits="+"))
    quoted_empty = "" if spec.keeps_empty_text else NULL_TEXT
    record = F.when(
        is_well_formed, fields.parse_record(line, spec.columns, NULL_TEXT, quoted_empty)
    )
    is_valid = F.expr(
        "IF(line_no = 1, NULL, record IS NOT NULL AND record._failed IS NULL)"
    )
    return with_columns_no_pushdown(lines, record=record).withColumn(
        "is_good", is_valid
    )


def _build_value_columns(spec: DeliverySpec) -> list[Column]:
    return [
        F.expr(
            fields.text_field_sql(f"record.{name}")
            if data_type == "string"
            else f"record.{name}"
        ).alias(name)
        for name, data_type in spec.columns.items()
    ]


def _rejection_reason(spec: DeliverySpec) -> Column:
    line = F.col("line_text")
    return (
        F.when(~line.rlike(fields.ANY_RECORD_PATTERN), "unclosed quote")
        .when(
            ~line.rlike(
                fields.build_record_pattern(
                    [fields.TEXT_FIELD_PATTERN] * len(spec.columns)
                )
            ),
            "wrong field count",
        )
        .otherwise("invalid number")
        .alias("fault")
    )


def _build_line_pattern(spec: DeliverySpec, digits: str) -> str:
    """Build a regex for a well-formed line. ``digits`` is the quantifier for the digit count of its integers."""
    null_pattern = NULL_TEXT if spec.keeps_empty_text else f"{NULL_TEXT}|"
    integer_pattern, one_digit_pattern = (
        fields.build_field_pattern(f"[+-]?{number}|{null_pattern}")
        for number in (f"[0-9]{digits}+", "0*[0-9]")
    )
    return fields.build_record_pattern(
        (
            fields.TEXT_FIELD_PATTERN
            if data_type == "string"
            else one_digit_pattern if name in spec.one_digit else integer_pattern
        )
        for name, data_type in spec.columns.items()
    )

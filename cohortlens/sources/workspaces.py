"""Parse hand-edited CSV files, supplied as one row per file, with varying encodings and headers.

Column names and order differ between files, so headers are treated as data rather than as a schema.
Every reader keeps the file's metadata columns, such as its workspace, and drops file_bytes.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.fields import split_values
from cohortlens.functions.literals import literal_list
from cohortlens.functions.numbers import parse_number, parse_whole_int
from cohortlens.functions.text import decode_text, is_utf8, strip_white_space
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import with_columns_no_pushdown
from cohortlens.session import checkpoint
from cohortlens.sources.files import SPLIT_START

# Folders and file names of the analysts' copies of the marts.
EXPORTS_DIR = "exports/"
COHORT_FILE = "fct_profil_sociodem.csv"
POPULATION_FILE = "fct_insee_par_region_age.csv"
SUMMARY_FILE = "fct_summary_analysis.csv"
UNIFIED_FILE = "fct_export_unifie.csv"
STUDENTS_FILE = "stg_etudiants.csv"
UNIFIED_FOLDERS = (EXPORTS_DIR, f"notebook/{EXPORTS_DIR}")
SHEETS_DIR = "data/"

# Strings that analysts and their tools use for missing values.
NULL_TOKENS = ("", "NULL", "NA", "n/a", "nan")

_LINES_PER_CHUNK = 10_000


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep the files with a ``.csv`` extension (case-sensitive)."""
    return files_df.filter(F.col("file_path").endswith(".csv"))


def is_utf8_with_header() -> Column:
    """Return a condition that is true if a file is valid UTF-8 and has at least one non-empty line."""
    return is_utf8(F.col("file_bytes")) & (F.size(_file_lines()) > 0)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Return each file's encoding, data row count and full decoded text."""
    content = F.col("file_bytes")
    return files_df.select(
        *_get_metadata_columns(files_df),
        F.when(is_utf8(content), "utf-8").otherwise("latin-1").alias("encoding"),
        _row_count(_file_lines()),
        decode_text(content).alias("file_text"),
    )


def find_first_header(candidates: Sequence[str]) -> Column:
    """Return the first candidate name present in a file's header, or null if there is none."""
    return F.expr(f"get(array_intersect(array({literal_list(candidates)}), header), 0)")


def read_columns(
    files_df: DataFrame,
    headers: Mapping[str, str | Column],
    years: Sequence[str] = (),
    numbers: Sequence[str] = (),
    separator: str = ",",
) -> DataFrame:
    """Return one row per data line, numbered by ``row_no``, with one column per entry in ``headers``.

    ``headers`` maps output columns to header names; if a name is duplicated, its first occurrence is used.
    Values remain raw strings unless the column is listed in ``years`` or ``numbers``. Missing headers,
    short lines, null tokens and unparseable numbers all produce null.
    """
    lines_df = _explode_lines(
        _with_header_positions(_parse_files(files_df, separator), headers), separator
    ).filter("row_no > 0")
    return _extract_columns(lines_df, headers, years, numbers).select(
        *_get_metadata_columns(files_df), "row_no", *headers
    )


def read_with_headers(
    files_df: DataFrame,
    headers: Mapping[str, str | Column],
    numbers: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Like ``read_columns``, but add the ``header`` column and a row 0 of nulls for every file, even an empty one.

    ``spread`` repartitions the lines before parsing, which helps with very long files. The input may also
    be file splits (``read_workspace_splits``), which are already distributed and are never reassembled.
    """
    if SPLIT_START in files_df.columns:
        lines_df = _explode_lines(
            _with_header_positions(_parse_file_splits(files_df), headers)
        )
    else:
        parsed_df = _with_header_positions(_parse_files(files_df), headers)
        lines_df = _explode_lines(
            _repartition_line_chunks(parsed_df, _get_metadata_columns(files_df))
            if spread
            else parsed_df
        )
    return _extract_columns(lines_df, headers, (), numbers).select(
        *_get_metadata_columns(files_df), "header", "row_no", *headers
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data line, with the file's ``header`` and a ``record`` array of one value or null per name."""
    record_expr = f"transform(header, (name, place) -> {_null_if_missing('get(values, place)')}) AS record"
    return (
        _explode_lines(_parse_files(files_df))
        .filter("row_no > 0")
        .selectExpr(*_get_metadata_columns(files_df), "header", record_expr)
    )


def read_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per field that has a header, with column_no, column_name, value and the file's row_count.

    Missing values are null. The header line's own fields are also included, with null values, so
    that columns without any data still appear.
    """
    fields_df = _explode_lines(_parse_files(files_df)).selectExpr(
        "*", "posexplode(values) AS (place, field)"
    )
    return fields_df.filter("place < size(header)").selectExpr(
        *_get_metadata_columns(files_df),
        "row_count",
        "place + 1 AS column_no",
        "header[place] AS column_name",
        f"IF(row_no > 0, {_null_if_missing('field')}, NULL) AS value",
    )


def _file_lines() -> Column:
    """Return the non-empty lines of a file, starting with the header."""
    return _text_to_lines(decode_text(F.col("file_bytes")))


def _text_to_lines(text: Column) -> Column:
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def _parse_header(line: Column, separator: str = ",") -> Column:
    return F.transform(
        split_values(line, separator), lambda name: F.upper(strip_white_space(name))
    )


def _row_count(lines: Column) -> Column:
    return F.greatest(F.size(lines) - 1, F.lit(0)).cast("bigint").alias("row_count")


def _parse_files(files_df: DataFrame, separator: str = ",") -> DataFrame:
    """Parse each file into its ``lines`` and a ``header`` of trimmed, upper-case column names."""
    header = _parse_header(F.get("lines", 0), separator)
    return with_columns_no_pushdown(files_df, lines=_file_lines()).select(
        *_get_metadata_columns(files_df),
        "lines",
        F.lit(0).alias("skipped"),
        header.alias("header"),
        _row_count(F.col("lines")),
    )


def _parse_file_splits(splits_df: DataFrame) -> DataFrame:
    """Parse each split into its ``lines``, its line offset (``skipped``) and its file's ``header``.

    The encoding and header are determined per file. Only per-split summaries are shuffled to compute them.
    """
    file_keys = _get_metadata_columns(splits_df)
    content = F.col("file_bytes")
    is_first_split = F.col(SPLIT_START) == 0
    split_keys = [*file_keys, SPLIT_START]
    checkpointed_df = checkpoint(splits_df)
    encodings_df = checkpoint(
        checkpointed_df.groupBy(*file_keys).agg(
            F.bool_and(is_utf8(content)).alias("is_utf8")
        )
    )
    text = (
        F.when(~F.col("is_utf8"), F.decode(content, "ISO-8859-1"))
        .when(is_first_split, decode_text(content))
        .otherwise(content.cast("string"))
    )
    lines_df = with_columns_no_pushdown(
        lookup_join(checkpointed_df, encodings_df, file_keys),
        lines=_text_to_lines(text),
    ).select(*split_keys, "lines")

    running_window = Window.partitionBy(*file_keys).orderBy(SPLIT_START)
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries_df = lines_df.select(
        *split_keys,
        F.size("lines").alias("count"),
        F.get("lines", 0).alias("first_line"),
    ).select(
        *split_keys,
        (F.sum("count").over(running_window) - F.col("count")).alias("skipped"),
        F.first("first_line", ignorenulls=True).over(file_window).alias("header_line"),
    )
    joined_df = lookup_join(lines_df, checkpoint(summaries_df), split_keys)
    # Keep the first split of a file with no lines, so that the file still gets a row 0.
    filtered_df = joined_df.filter(
        (F.size("lines") > 0) | (is_first_split & F.col("header_line").isNull())
    )
    return filtered_df.select(
        *file_keys,
        "lines",
        "skipped",
        _parse_header(F.col("header_line")).alias("header"),
    )


def _repartition_line_chunks(
    parsed_df: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    chunks = F.transform(
        F.sequence(F.lit(0), F.col("row_count").cast("int"), F.lit(_LINES_PER_CHUNK)),
        lambda offset: F.struct(
            offset.alias("skipped"),
            F.slice("lines", offset + 1, _LINES_PER_CHUNK).alias("lines"),
        ),
    )
    other_columns = parsed_df.drop("skipped", "lines").columns
    return parsed_df.select(*other_columns, F.inline_outer(chunks)).repartition(
        *file_keys, "skipped"
    )


def _explode_lines(parsed_df: DataFrame, separator: str = ",") -> DataFrame:
    """Explode to one row per line with its parsed ``values``. Row 0 is the header and exists even for empty files."""
    lines_df = parsed_df.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (row_no, line)"
    )
    numbered_df = lines_df.withColumn(
        "row_no", F.expr("bigint(skipped + zeroifnull(row_no))")
    )
    return with_columns_no_pushdown(
        numbered_df, values=split_values(F.col("line"), separator)
    )


def _with_header_positions(
    parsed_df: DataFrame, headers: Mapping[str, str | Column]
) -> DataFrame:
    return parsed_df.withColumn(
        "places",
        F.array(*(F.array_position("header", name) for name in headers.values())),
    )


def _extract_columns(
    lines_df: DataFrame,
    names: Iterable[str],
    years: Sequence[str],
    numbers: Sequence[str],
) -> DataFrame:
    raw_columns = {
        name: F.when(
            F.col("row_no") > 0,
            F.expr(_null_if_missing(f"get(values, int(places[{i}]) - 1)")),
        )
        for i, name in enumerate(names)
    }
    parsers = dict.fromkeys(years, parse_whole_int) | dict.fromkeys(
        numbers, parse_number
    )
    parsed_columns = {
        name: parse(strip_white_space(F.col(name))) for name, parse in parsers.items()
    }
    return with_columns_no_pushdown(
        with_columns_no_pushdown(lines_df, **raw_columns), **parsed_columns
    )


def _get_metadata_columns(files_df: DataFrame) -> list[str]:
    return [
        column
        for column in files_df.columns
        if column not in ("file_bytes", SPLIT_START)
    ]


def _null_if_missing(value: str) -> str:
    return f"IF({value} IN ({literal_list(NULL_TOKENS)}), NULL, {value})"

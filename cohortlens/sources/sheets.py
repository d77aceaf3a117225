"""Read spreadsheets saved as CSV with an explicit separator and schema, so that codes remain strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.workspaces import read_columns

# Numbers may use a decimal comma or point. Integers allow only zeros in the fractional part.
_NUMBER_PATTERN = r"\A *+([+-]?[0-9]++(?:[.,][0-9]++)?) *+\z"
_INTEGER_PATTERN = r"\A *+([+-]?[0-9]++)(?:[.,]0++)? *+\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
}


def read_sheets(
    files: DataFrame, separator: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per data line, with ``columns`` typed as string, int, bigint or double.

    ``bad_column`` names the first numeric column whose value cannot be parsed as its type, if any.
    """
    if unsupported_types := set(columns.values()) - {"string", *_PATTERNS_BY_TYPE}:
        raise ValueError(
            f"A sheet cannot have columns of type {', '.join(sorted(unsupported_types))}."
        )
    rows = read_columns(
        files, {name: name.upper() for name in columns}, separator=separator
    )
    parsed_numbers = {
        name: _parse_number(name, data_type)
        for name, data_type in columns.items()
        if data_type in _PATTERNS_BY_TYPE
    }
    parse_errors = (
        F.when(F.col(name).isNotNull() & number.isNull(), name)
        for name, number in parsed_numbers.items()
    )
    return rows.withColumns(
        {
            **parsed_numbers,
            "bad_column": F.coalesce(*parse_errors, F.lit(None).cast("string")),
        }
    )


def _parse_number(name: str, data_type: str) -> Column:
    return F.replace(
        F.regexp_extract(name, _PATTERNS_BY_TYPE[data_type], 1), F.lit(","), F.lit(".")
    ).try_cast(data_type)

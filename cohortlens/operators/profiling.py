"""Data profiling: column statistics, duplicate counts and value search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import identifier, literal_columns
from cohortlens.functions.text import contains_ignoring_case
from cohortlens.operators.checks import count_rows
from cohortlens.operators.reshape import expand_rows


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null count, in a single scan."""
    count_exprs = ", ".join(f"count({identifier(name)})" for name in df.columns)
    totals_df = df.selectExpr("count(*) AS nb_rows", f"array({count_exprs}) AS filled")
    row_exprs = (
        literal_columns(column_name=name, column_no=i + 1, data_type=dtype)
        | {"row_count": "nb_rows", "null_count": f"nb_rows - filled[{i}]"}
        for i, (name, dtype) in enumerate(df.dtypes)
    )
    return expand_rows(totals_df, [], row_exprs)


def count_surplus(
    df: DataFrame, grain: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, exact duplicates and duplicates at ``grain`` per ``by`` group. First occurrences are not duplicates."""
    distinct_df = count_rows(df, map(identifier, df.columns), "_copies")
    grain_df = distinct_df.groupBy(*by, *grain).agg(
        F.expr("sum(_copies) AS _rows"), F.expr("count(*) AS _variants")
    )
    return grain_df.groupBy(*by).agg(
        F.expr("coalesce(sum(_rows), 0) AS row_count"),
        F.expr("coalesce(sum(_rows - _variants), 0) AS surplus_rows"),
        F.expr("coalesce(sum(_rows - 1), 0) AS surplus_at_grain"),
    )


def find_spellings(df: DataFrame, column: str, search_term: str) -> DataFrame:
    """Return one row with a status (empty, found or not_found) and the sorted distinct values containing ``search_term``."""
    matching_value = F.when(
        contains_ignoring_case(F.col(column), search_term), F.col(column)
    )
    matches_df = df.agg(
        F.count("*").alias("nb_rows"),
        F.sort_array(F.collect_set(matching_value)).alias("spellings"),
    )
    return matches_df.selectExpr(
        "CASE WHEN nb_rows = 0 THEN 'empty' WHEN size(spellings) > 0 THEN 'found' ELSE 'not_found' END AS status",
        "spellings",
    )

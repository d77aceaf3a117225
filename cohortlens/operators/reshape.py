"""Helpers to unpivot, union and create DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import Constant, literal, literal_list


def expand_rows(
    df: DataFrame, id_cols: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Expand each input row into one output row per entry of ``row_exprs``, in a single scan.

    Each entry maps output column names to SQL expressions over the input row. This generalises
    ``unpivot`` to any number of label and value columns.
    """
    structs = (
        ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        for row in row_exprs
    )
    return df.selectExpr(
        *id_cols,
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[Constant]]
) -> DataFrame:
    """Create a small DataFrame from rows of literal values."""
    values = ", ".join(f"({literal_list(row)})" for row in rows)
    empty_df = create_empty_df(spark, schema)
    return empty_df.union(spark.sql(f"VALUES {values}")) if values else empty_df


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive, frequently referenced columns, blocking predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do this through a generator, so these columns are evaluated once per row.
    """
    if not columns:
        return df
    row_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline_outer(F.array(row_struct)),
    )

"""Sorting and ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import map_lookup
from cohortlens.operators.joins import lookup_join
from cohortlens.session import checkpoint


class CategoricalSortKey(NamedTuple):
    """A sort key that orders a column by an explicit list of labels, with unlisted values last."""

    column: str
    order: Sequence[str]


def sort_by(df: DataFrame, *keys: str | CategoricalSortKey) -> DataFrame:
    """Sort by ``keys``, with nulls last and strings in code point order. A leading ``-`` means descending."""
    return df.orderBy(*map(_parse_sort_key, keys)) if keys else df


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each task shuffles
    at most ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(*map(_parse_sort_key, order_by))
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def rank_by_count(
    df: DataFrame, by: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``count_col``, as in SQL ``RANK``. ``df`` is read twice.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) + 1
    distinct values, regardless of the number of rows in the group.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram_df = df.groupBy(*by, count_col).agg(F.count("*").alias("_rows"))
    rank = 1 + F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
    ranks_df = histogram_df.select(*by, count_col, rank.cast("int").alias(rank_col))
    return lookup_join(df, checkpoint(ranks_df), [*by, count_col])


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Each task pre-aggregates to one row per key."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def _parse_sort_key(key: str | CategoricalSortKey) -> Column:
    if isinstance(key, CategoricalSortKey):
        return map_lookup(
            F.col(key.column), {label: rank for rank, label in enumerate(key.order)}
        ).asc_nulls_last()
    return F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)

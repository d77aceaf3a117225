"""Compare two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import label_match_status


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], shown: Sequence[str]
) -> DataFrame:
    """Return the keys of rows that were added, removed or changed in any column, using null-safe comparison.

    ``keys`` must be unique and non-null in each version. The columns in ``shown`` are included
    for both versions, as ``old_<column>`` and ``new_<column>``.
    """
    values = F.struct(*(column for column in new_df.columns if column not in keys))
    joined = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), list(keys), "full"
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        *keys,
        label_match_status("old", "new", ("changed", "removed", "added")).alias(
            "change_type"
        ),
        *(
            F.expr(f"{version}.{column} AS {version}_{column}")
            for column in shown
            for version in ("old", "new")
        ),
    )


def fingerprint(*columns: str) -> Column:
    """Return an order-independent checksum aggregate over a multiset of rows. It is additive across partitions."""
    values = list(map(F.col, columns))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.sum(
        F.xxhash64(*values, *(value.isNull() for value in values)).cast(
            "decimal(28, 0)"
        )
    )

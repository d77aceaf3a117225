"""Declarative data quality checks. Row-level checks on a table share a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import (
    Constant,
    literal,
    literal_columns,
    literal_list,
)
from cohortlens.operators.reshape import expand_rows, union_all

WHOLE_ROW = "*"


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that counts one failure per row matching the SQL predicate ``violation``."""

    name: str
    column: str
    violation: str


@dataclass(frozen=True)
class UniqueKeyCheck:
    """Uniqueness check that counts one failure per duplicated combination of ``keys``. Nulls compare equal."""

    keys: tuple[str, ...]


Check = RowCheck | UniqueKeyCheck


class DataQualityError(Exception):
    """Raised when data quality checks fail. ``failed`` holds the result rows of the failed checks."""

    def __init__(self, failed: list[dict]):
        super().__init__(
            "\n".join([f"{len(failed)} data checks failed:", *map(str, failed)])
        )
        self.failed = failed


def not_null(*columns: str) -> list[RowCheck]:
    """Build a not-null check for each column. Empty strings pass."""
    return [RowCheck("not_null", column, f"{column} IS NULL") for column in columns]


def accepted_values(**allowed: Iterable[Constant]) -> list[RowCheck]:
    """Build checks that restrict each column to its allowed values. Nulls pass; use ``not_null`` to catch them."""
    return [
        RowCheck("accepted_values", column, f"{column} NOT IN ({literal_list(values)})")
        for column, values in allowed.items()
    ]


def row_contract(checks: Iterable[RowCheck]) -> RowCheck:
    """Combine ``checks`` into a single check that counts one failure per row violating any of them."""
    return RowCheck(
        "row_contract",
        WHOLE_ROW,
        " OR ".join(f"({check.violation})" for check in checks),
    )


def run_checks(df: DataFrame, checks: Sequence[Check], **aggregates: str) -> DataFrame:
    """Run ``checks`` and return one row per check: check_name, column_name, rows_checked, failures and passed.

    Each keyword argument defines a SQL aggregate over the table. It is computed in the same scan as the
    row checks and added as a column to their results.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    results = []
    for unique_check in (
        check for check in checks if isinstance(check, UniqueKeyCheck)
    ):
        # Checks on key columns give the same result for rows with equal keys, so they need no separate scan.
        key_checks = [
            check
            for check in row_checks
            if check.column in unique_check.keys and not aggregates
        ]
        row_checks = [check for check in row_checks if check not in key_checks]
        failures = {
            **_build_failure_count_exprs(key_checks),
            ("unique_grain", WHOLE_ROW): "count_if(_copies > 1)",
        }
        results.append(
            _build_check_results(count_rows(df, unique_check.keys, "_copies"), failures)
        )
    if row_checks:
        results.append(
            _build_check_results(
                df.withColumn("_copies", F.lit(1)),
                _build_failure_count_exprs(row_checks),
                **aggregates,
            )
        )
    return union_all(results).withColumn("passed", F.expr("failures = 0"))


def _build_failure_count_exprs(
    checks: Sequence[RowCheck],
) -> dict[tuple[str, str], str]:
    return {
        (
            check.name,
            check.column,
        ): f"coalesce(sum(IF({check.violation}, _copies, 0)), 0)"
        for check in checks
    }


def _build_check_results(
    df: DataFrame, failures: Mapping[tuple[str, str], str], **aggregates: str
) -> DataFrame:
    """Return one result per (check name, column) by evaluating its failure count over rows weighted by ``_copies``."""
    totals = df.selectExpr(
        "coalesce(sum(_copies), 0) AS nb_rows",
        f"array({', '.join(failures.values())}) AS counts",
        *(f"{sql} AS {name}" for name, sql in aggregates.items()),
    )
    results = (
        literal_columns(check_name=name, column_name=column)
        | {"rows_checked": "nb_rows", "failures": f"counts[{i}]"}
        for i, (name, column) in enumerate(failures)
    )
    return expand_rows(totals, list(aggregates), results)


def raise_on_failed_checks(results: DataFrame) -> None:
    """Raise ``DataQualityError`` if any result from ``run_checks`` failed."""
    failed = [row.asDict() for row in results.filter("NOT passed").collect()]
    if failed:
        raise DataQualityError(failed)


def find_invalid_rows(df: DataFrame, checks: Iterable[RowCheck]) -> DataFrame:
    """Return the rows that violate any of ``checks``."""
    return df.filter(row_contract(checks).violation)


def find_invalid_values(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return column_name, raw_value and nb_rows for each non-null value that violates its column's check."""
    projections = (
        {
            "column_name": literal(check.column),
            "raw_value": f"IF({check.violation}, string({check.column}), NULL)",
        }
        for check in checks
    )
    invalid_values = expand_rows(find_invalid_rows(df, checks), [], projections).filter(
        "raw_value IS NOT NULL"
    )
    return count_rows(invalid_values, ["column_name", "raw_value"])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the combinations of ``keys`` that occur more than once, with their row_count."""
    return count_rows(df, keys, "row_count").filter("row_count > 1")


def count_rows(
    df: DataFrame, keys: Iterable[str], output_column: str = "nb_rows"
) -> DataFrame:
    """Count the rows per key, including null keys."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {output_column}"))

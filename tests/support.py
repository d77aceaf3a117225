"""Test helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.jobs import sql
from cohortlens.schemas import RAW_TABLES
from cohortlens.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as ``"name string, size int"``."""
    return spark.createDataFrame(
        arrow_table(dict(field.split() for field in schema.split(",")), rows)
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every raw table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in RAW_TABLES.items():
        pq.write_table(
            arrow_table(columns, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_raw_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def run_reference_sql(
    data_dir: str, query_name: str, columns: Sequence[str] = ()
) -> list[tuple]:
    """Run a job's reference SQL in DuckDB and return its rows, with the columns in the given order."""
    with duckdb.connect() as conn:
        for table_name in RAW_TABLES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = conn.sql(sql.build_query(query_name))
        assert not columns or sorted(result.columns) == sorted(columns)
        column_indices = [
            result.columns.index(column) for column in columns or result.columns
        ]
        return [tuple(row[i] for i in column_indices) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    assert_same_rows(df, run_reference_sql(data_dir, query_name, df.columns))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, before adaptive query execution re-optimises it."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``rows_read`` is incremented each time a row is read."""

    def increment_counter() -> bool:
        rows_read.add(1)
        return True

    return df.filter(F.udf(increment_counter, "boolean").asNondeterministic()())


def track_table_reads(
    monkeypatch, warehouse: Warehouse, table_names: Iterable[str]
) -> dict[str, Accumulator]:
    """Return an accumulator for each given published table that counts the rows subsequently read from it."""
    rows_read = {
        name: warehouse.spark.sparkContext.accumulator(0) for name in table_names
    }
    tracked_dfs = {
        warehouse.location(name): with_read_counter(warehouse.read(name), counter)
        for name, counter in rows_read.items()
    }
    original_read_version = Warehouse.read_version
    monkeypatch.setattr(
        Warehouse,
        "read_version",
        lambda self, folder: tracked_dfs.get(folder)
        or original_read_version(self, folder),
    )
    return rows_read


def read_export_parts(export_dir: str) -> list[bytes]:
    """Return the contents of an export's part files, sorted by file name."""
    return [part.read_bytes() for part in sorted(Path(export_dir).glob("part-*"))]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

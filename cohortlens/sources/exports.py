"""CSV exports for dashboards and spreadsheets.

An export is a folder of part files written by the executors. Each part is a complete CSV file
with its own header, and reading the parts in file name order preserves a table's sort order.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType

from cohortlens.functions.literals import identifier, literal
from cohortlens.functions.text import BYTE_ORDER_MARK

# Enough decimal places to represent the smallest double in full.
_PLAIN_NOTATION = "0.0" + "#" * 330


@dataclass(frozen=True)
class CsvDialect:
    """Formatting options for a UTF-8 CSV file with a header."""

    name: str
    separator: str = ","
    decimal_mark: str = "."
    byte_order_mark: bool = False
    null_text: str = ""
    quote_all: bool = False

    @property
    def options(self) -> Mapping[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "lineSep": "\n",
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


PLAIN = CsvDialect("csv")
# Spreadsheet applications only detect UTF-8 if the file starts with a byte order mark (BOM).
WITH_BOM = CsvDialect("csv_bom", byte_order_mark=True)
FRENCH = CsvDialect("csv_fr", separator=";", decimal_mark=",", byte_order_mark=True)
# For reloading as a delivery. All values are quoted because the loader trims unquoted ones.
RELOADABLE = CsvDialect("csv_delivery", null_text="NULL", quote_all=True)


def write_csv(df: DataFrame, path: str, dialect: CsvDialect = PLAIN) -> None:
    """Write ``df`` as CSV to a new folder. Strings are unchanged, and numbers never use scientific notation."""
    names = df.columns
    names[0] = BYTE_ORDER_MARK * dialect.byte_order_mark + names[0]
    column_exprs = (
        (
            _format_number_sql(field.name, dialect)
            if isinstance(field.dataType, FractionalType)
            else identifier(field.name)
        )
        for field in df.schema
    )
    formatted = df.selectExpr(
        *(f"{sql} AS {identifier(name)}" for sql, name in zip(column_exprs, names))
    )
    formatted.write.options(
        **dialect.options, nullValue=dialect.null_text, quoteAll=dialect.quote_all
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, dialect: CsvDialect = PLAIN
) -> DataFrame:
    """Read an export written by ``write_csv`` and cast its columns to ``schema``."""
    reader = _create_csv_reader(spark, dialect).schema(
        ", ".join(f"{identifier(name)} string" for name in schema.names)
    )
    column_exprs = []
    for field in schema:
        name = value = identifier(field.name)
        if isinstance(field.dataType, FractionalType):
            value = f"replace({name}, {literal(dialect.decimal_mark)}, '.')"
        column_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS {name}"
        )
    return reader.option("mode", "FAILFAST").csv(path).selectExpr(*column_exprs)


def count_csv_rows(
    spark: SparkSession, paths: list[str], dialect: CsvDialect
) -> DataFrame:
    """Count the data rows of multiple exports in one scan. Returns file_name (the export's folder) and row_count."""
    records = _create_csv_reader(spark, dialect).schema("first_field string").csv(paths)
    return records.groupBy(
        F.expr("split_part(_metadata.file_path, '/', -2) AS file_name")
    ).agg(F.count("*").alias("row_count"))


def _create_csv_reader(spark: SparkSession, dialect: CsvDialect) -> DataFrameReader:
    # With an empty nullValue Spark also reads "" as null, so use a random sentinel that matches no real value.
    # Unquoted empty fields are read as null either way.
    null_text = dialect.null_text or uuid4().hex
    return spark.read.options(**dialect.options, multiLine=True, nullValue=null_text)


def _format_number_sql(name: str, dialect: CsvDialect) -> str:
    number = identifier(name)
    plain_sql = f"IF(contains(string({number}), 'E'), format_number({number}, '{_PLAIN_NOTATION}'), string({number}))"
    return f"replace({plain_sql}, '.', {literal(dialect.decimal_mark)})"

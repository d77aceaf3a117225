"""Readers for the raw tables in a data folder, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import RAW_TABLES, to_ddl
from cohortlens.sources import files, sizing, storage

# Tables that can also be supplied as a ``<name>/`` folder of source files instead of Parquet.
_FOLDER_READERS = {
    "enrolment_csv": files.read_lines,
    "geography_csv": files.read_lines,
    "population_csv": files.read_lines,
    "resent_csv": files.read_lines_by_delivery,
    "report_files": files.read_workspaces,
    "workspace_files": files.read_workspaces,
}
# The ``_metadata`` fields that identify a specific version of a file.
FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the ``FILE_METADATA_COLUMNS`` of each Parquet file in a raw table, without opening the files."""
    files_df = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return files_df.select(*(f"_metadata.{field}" for field in FILE_METADATA_COLUMNS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    path = table_path(data_dir, name)
    if name in _FOLDER_READERS and not storage.exists(spark, path):
        return _FOLDER_READERS[name](spark, f"{data_dir}/{name}")
    return spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(path)


def read_for_grouping(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table in partitions small enough to aggregate even if every key is unique."""
    return sizing.read_in_small_partitions(
        spark, table_path(data_dir, name), RAW_TABLES[name]
    )


def read_in_splits(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of workspace files, in splits if supplied as a folder. Parquet values can only be read whole."""
    if storage.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return files.read_workspace_splits(spark, f"{data_dir}/{name}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Read a raw table as a file stream, processing any backlog in micro-batches of about ``max_batch_bytes``."""
    # By default, Spark ignores late-arriving files that are more than a week older than the newest file.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    # A file stream requires a folder or a glob. The braces make the path a glob, which also matches a single file.
    return reader.schema(to_ddl(RAW_TABLES[name])).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )

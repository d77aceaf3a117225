"""Limit task input size for tables with high-cardinality grouping keys.

When nearly every key is unique, a task's aggregation hash tables take at least ten times the
compressed input size, so Spark's default 128 MiB file splits or 64 MiB shuffle partitions can
exhaust executor memory. These helpers scale the number of tasks with the table size instead.
Session settings that already request smaller partitions are respected.
"""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.reshape import create_empty_df
from cohortlens.session import temporary_settings
from cohortlens.sources import storage
from cohortlens.sources.warehouse import read_parquet_folders

# Target compressed input size per task, for both file scans and shuffle reads.
TASK_BYTES = 16 * 1024 * 1024

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 3
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def is_large(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` is too large to aggregate in a single task."""
    return storage.size(spark, path) > TASK_BYTES


def read_in_small_partitions(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet in partitions of about ``TASK_BYTES``, or one row group. ``_metadata`` may be unavailable."""
    if _get_bytes_setting(
        spark, _MAX_PARTITION_BYTES_SETTING
    ) <= TASK_BYTES or not is_large(spark, path):
        return read_parquet_folders(spark, [path], columns)
    # A scan gets its split size from the session that created it, and no read option overrides it.
    scan_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {_MAX_PARTITION_BYTES_SETTING: str(TASK_BYTES)}
    ).items() - scan_session.conf.getAll.items():
        # The session config may include cluster-level settings, which Spark refuses to set at runtime.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    # A union uses the session of its left side, so downstream operations run in the caller's session.
    return create_empty_df(spark, columns).union(
        read_parquet_folders(scan_session, [path], columns)
    )


@contextmanager
def small_shuffle_tasks(spark: SparkSession, path: str) -> Iterator[None]:
    """Temporarily configure shuffles to split the table at ``path`` into partitions of about ``TASK_BYTES``."""
    required_partitions = math.ceil(
        _SHUFFLE_EXPANSION_FACTOR * storage.size(spark, path) / TASK_BYTES
    )
    settings = {
        _SHUFFLE_PARTITIONS_SETTING: str(
            max(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), required_partitions)
        ),
        _ADVISORY_PARTITION_BYTES_SETTING: str(
            min(
                _get_bytes_setting(spark, _ADVISORY_PARTITION_BYTES_SETTING), TASK_BYTES
            )
        ),
    }
    with temporary_settings(spark, settings if required_partitions > 1 else {}):
        yield


def _get_bytes_setting(spark: SparkSession, key: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")

"""Versioned storage for the tables and exports that jobs produce.

Outputs are never overwritten in place, since an interrupted write would lose both the old and the
new data. Each write goes to a new folder, ``<root>/<name>/v<number>/<attempt>``, and is published
atomically by creating a marker file in it. Readers use the latest published version, so they
never see a partial write. Older versions remain readable.

Outputs that must be updated together get markers that reference a shared commit file. They all
become current when that file is created. Each output is assumed to have one writer at a time.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import create_empty_df
from cohortlens.schemas import to_ddl
from cohortlens.session import get_shared_folder
from cohortlens.sources import exports, storage

PUBLISHED_MARKER = "_PUBLISHED"

_COMMITS_DIR = "_commits"
_COMMIT_MARKER_PREFIX = "_WITH_"
# Written by ``patch``: the pointer file to the base version, and the folder of keys replaced in that version.
_BASE, _REPLACED = "_BASE", "replaced"
# Written by ``publish_where``: the schema file that defines which of the stored columns belong to the table.
_SCHEMA = "_SCHEMA"

logger = logging.getLogger(__name__)


class Warehouse:
    """Store of named, versioned outputs under ``root``, which defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_folder(spark)}/cohortlens-{uuid4().hex}"
        )
        self._marker = PUBLISHED_MARKER

    def version(self, name: str, number: int) -> str | None:
        """Return the folder of version ``number`` (1-based), or None if unpublished, without listing other versions."""
        version_dir = f"{self.root}/{name}/v{number:08d}"
        for marker_path in storage.glob(
            self.spark, f"{version_dir}/*/{PUBLISHED_MARKER}*"
        ):
            *_, attempt_id, marker_name = marker_path.split("/")
            commit_id = marker_name.partition(_COMMIT_MARKER_PREFIX)[2]
            if not commit_id or storage.exists(
                self.spark, f"{self.root}/{_COMMITS_DIR}/{commit_id}"
            ):
                return f"{version_dir}/{attempt_id}"
        return None

    def versions(self, name: str) -> list[str]:
        """List the folders of the published versions, oldest first."""
        return [folder for _, folder in self._newest_first(name)][::-1]

    def version_number(self, name: str) -> int:
        """Return the latest published version number, or 0 if there is none. Unaffected by deleting older versions."""
        return next((number for number, _ in self._newest_first(name)), 0)

    def has(self, name: str) -> bool:
        """Return whether any version has been published."""
        return self.version_number(name) > 0

    def location(self, name: str) -> str:
        """Return the folder of the current version."""
        for _, folder in self._newest_first(name):
            return folder
        raise LookupError(f"Nothing has been published as {name} under {self.root}.")

    def locations(self, *names: str) -> list[str]:
        """Return a consistent snapshot of the folders of several outputs, even during a concurrent commit."""
        previous = None
        current = list(map(self.location, names))
        while current != previous:
            previous = current
            current = list(map(self.location, names))
        return current

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.read_version(self.location(name))

    def read_version(self, folder: str) -> DataFrame:
        """Read the table version in ``folder``, merging it with its base version if it is a patch."""
        df = self._stored(folder)
        base_folder = self._base_of(folder)
        if base_folder is None:
            return df
        keys_df = self.spark.read.parquet(f"{folder}/{_REPLACED}")
        return df.unionByName(
            lookup_join(
                self._stored(base_folder), keys_df, keys_df.columns, "left_anti"
            )
        )

    @contextmanager
    def together(self) -> Iterator["Warehouse"]:
        """Yield a transactional view of this warehouse whose writes are committed atomically if the block succeeds."""
        commit_id, transaction = uuid4().hex, copy(self)
        transaction._marker = f"{PUBLISHED_MARKER}{_COMMIT_MARKER_PREFIX}{commit_id}"
        yield transaction
        storage.create_marker(self.spark, f"{self.root}/{_COMMITS_DIR}/{commit_id}")

    @contextmanager
    def draft(self, name: str, number: int | None = None) -> Iterator[str]:
        """Yield a new output folder, and publish it as version ``number`` (default: the next) if the block succeeds."""
        folder = f"{self._attempts(name, number)}/{uuid4().hex[:8]}"
        yield folder
        self._mark(name, folder)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, and return its stored rows."""
        with self.draft(name) as folder:
            return write_table(df, folder)

    def publish_where(
        self, name: str, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> list[DataFrame]:
        """Publish ``columns`` of the rows matching ``condition``, and store the other rows alongside in the same pass.

        Returns the stored matching and non-matching rows, both with all their columns.
        """
        version_dir = self._attempts(name)
        attempt_id = uuid4().hex[:8]
        partition_value = F.when(condition, f"{attempt_id}-table").otherwise(
            f"{attempt_id}-rest"
        )
        df.withColumn("part", partition_value).write.parquet(
            version_dir, mode="append", partitionBy="part"
        )
        folders = [
            f"{version_dir}/part={attempt_id}-{suffix}" for suffix in ("table", "rest")
        ]
        # Writing the schema file also creates the folder of an empty partition.
        for folder, schema_df in zip(folders, (df.select(*columns), df)):
            storage.write_json(
                self.spark, f"{folder}/{_SCHEMA}", schema_df.schema.jsonValue()
            )
        self._mark(name, folders[0])
        return [self.spark.read.schema(df.schema).parquet(folder) for folder in folders]

    def patch(self, name: str, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace all rows matching the materialized ``keys_df`` with ``updates_df``, without rewriting the others.

        The new version holds every change since the last ``publish``, whose folder remains its base (merge-on-read).
        """
        base_folder = current_folder = self.location(name)
        if existing_base := self._base_of(current_folder):
            updates_df = updates_df.unionByName(
                lookup_join(
                    self.spark.read.parquet(current_folder),
                    keys_df,
                    keys_df.columns,
                    "left_anti",
                )
            )
            base_folder = existing_base
            keys_df = keys_df.unionByName(
                self.spark.read.parquet(f"{current_folder}/{_REPLACED}")
            ).distinct()
        with self.draft(name) as folder:
            updates_df.write.parquet(folder)
            keys_df.write.parquet(f"{folder}/{_REPLACED}")
            storage.write_json(
                self.spark,
                f"{folder}/{_BASE}",
                base_folder.removeprefix(f"{self.root}/"),
            )

    def export(
        self, name: str, df: DataFrame, dialect: exports.CsvDialect = exports.PLAIN
    ) -> str:
        """Create or replace a CSV export, and return its folder."""
        with self.draft(name) as folder:
            exports.write_csv(df, folder, dialect)
        return folder

    def _attempts(self, name: str, number: int | None = None) -> str:
        return f"{self.root}/{name}/v{number or self.version_number(name) + 1:08d}"

    def _mark(self, name: str, folder: str) -> None:
        storage.create_marker(self.spark, f"{folder}/{self._marker}")
        logger.info("Wrote %s at %s", name, folder)

    def _stored(self, folder: str) -> DataFrame:
        reader = self.spark.read
        schema_file = f"{folder}/{_SCHEMA}"
        if storage.exists(self.spark, schema_file):
            reader = reader.schema(
                StructType.fromJson(storage.read_json(self.spark, schema_file))
            )
        return reader.parquet(folder)

    def _newest_first(self, name: str) -> Iterator[tuple[int, str]]:
        numbers = (
            int(path.rpartition("/v")[2])
            for path in storage.glob(self.spark, f"{self.root}/{name}/v*")
        )
        return (
            (number, folder)
            for number in sorted(numbers, reverse=True)
            if (folder := self.version(name, number))
        )

    def _base_of(self, folder: str) -> str | None:
        pointer_file = f"{folder}/{_BASE}"
        return (
            f"{self.root}/{storage.read_json(self.spark, pointer_file)}"
            if storage.exists(self.spark, pointer_file)
            else None
        )


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet to a new folder, and return the stored rows."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read the given columns from Parquet folders. Returns an empty DataFrame if ``folders`` is empty."""
    return (
        spark.read.schema(to_ddl(columns)).parquet(*folders)
        if folders
        else create_empty_df(spark, columns)
    )

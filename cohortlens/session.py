"""Spark session setup, the cluster's shared folder, and checkpointing."""

import atexit
import os
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Allows a table of a few megabytes to be read with one task per row group.
    "spark.sql.files.openCostInBytes": "512k",
    # The jobs share most of their generated code, and a single warehouse build exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("cohortlens").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def make_importable(spark: SparkSession) -> None:
    """Add this library to the Python workers' PYTHONPATH in local mode. On a cluster, use ``--py-files``."""
    if _is_local_mode(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).parents[1]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset, and then gets a temporary folder
    that lasts as long as the process.
    """
    context = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = context.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if folder is None:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that the whole cluster shares."
                )
            folder = _get_temp_folder()
        if checkpoint_dir is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(checkpoint, df) for df in frames)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to keep the cluster utilised.

    Returns their results in order. If one fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    with temporary_settings(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    ):
        yield


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_settings = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in previous_settings:
                spark.conf.set(key, previous_settings[key])
            else:
                spark.conf.unset(key)

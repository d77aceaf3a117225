"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cohortlens.jobs import (
    analyses,
    audits,
    builds,
    bundle,
    dashboards,
    incremental,
    loading,
    models,
    reports,
    streams,
    workspaces,
)

MODULES = (
    loading,
    models,
    builds,
    incremental,
    streams,
    reports,
    dashboards,
    bundle,
    workspaces,
    audits,
    analyses,
)
# The name of a job's second parameter declares its input type: raw tables, a warehouse, or either.
INPUT_PARAMETERS = ("data_dir", "warehouse_dir", "source")


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that take ``spark`` and an input, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2]
        in (["spark", input_param] for input_param in INPUT_PARAMETERS)
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}

"""The command line: ``python -m cohortlens JOB (--data-dir DIR | --warehouse-dir DIR) [--output-dir DIR]``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from cohortlens.jobs.catalog import INPUT_PARAMETERS, JOBS
from cohortlens.operators.checks import DataQualityError
from cohortlens.session import build_session
from cohortlens.sources.warehouse import Warehouse

_COMMON_PARAMETERS = ("spark", *INPUT_PARAMETERS, "output_dir")
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    purpose: str = "Compare a cohort of students with the population.",
) -> int:
    """Run a job and print its first rows. Return exit status 1 if a data quality check fails."""
    options = vars(_build_parser(jobs, purpose).parse_args(argv))
    job_name, output_dir, num_rows = (
        options.pop(key) for key in ("job", "output_dir", "show")
    )
    data_dir = options.pop("data_dir", None)
    warehouse_dir = options.pop("warehouse_dir", None)
    job = jobs[job_name]
    parameters = inspect.signature(job).parameters
    job_writes_output = "output_dir" in parameters
    if job_writes_output:
        options["output_dir"] = output_dir

    spark = build_session()
    warehouse_source = (
        Warehouse(spark, warehouse_dir)
        if warehouse_dir and "source" in parameters
        else warehouse_dir
    )
    try:
        result_df = job(spark, data_dir or warehouse_source, **options)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    if output_dir and not job_writes_output:
        result_df = Warehouse(spark, output_dir).publish(job_name, result_df)
    result_df.show(num_rows, truncate=40)
    return 0


def _build_parser(
    jobs: Mapping[str, Callable], purpose: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlens", description=purpose)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    input_group = subparser.add_mutually_exclusive_group(required=True)
    if "warehouse_dir" not in parameters:
        input_group.add_argument("--data-dir", help="folder of the raw tables")
    if "data_dir" not in parameters:
        input_group.add_argument(
            "--warehouse-dir", help="warehouse folder whose stored models are read"
        )
    subparser.add_argument(
        "--output-dir",
        required="output_dir" in parameters,
        help="warehouse folder to publish in",
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    for name, parameter in parameters.items():
        if name not in _COMMON_PARAMETERS:
            converter = _PARSERS.get(parameter.annotation, json.loads)
            format_hint = "JSON; " if converter is json.loads else ""
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help=f"{format_hint}default: %(default)s",
            )


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    sys.exit(main())

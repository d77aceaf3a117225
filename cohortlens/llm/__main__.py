"""The command line: ``python -m cohortlens.llm JOB --data-dir DIR [--output-dir DIR]``."""

import sys

from cohortlens.__main__ import main
from cohortlens.jobs.catalog import discover_jobs
from cohortlens.llm import jobs

JOBS = {
    name: job
    for name, job in discover_jobs(jobs).items()
    if not name.startswith("read_")
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS, purpose="Prepare a text corpus for training."))

"""Corpus job entry point: `python -m meterlake.llm JOB --source FOLDER --save-as RESULT`."""

import sys

from meterlake.catalog import discover_jobs
from meterlake.cli import main
from meterlake.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))

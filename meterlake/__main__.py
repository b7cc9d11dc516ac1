"""Job entry point: run `python -m meterlake JOB ...`, or pass this file to `spark-submit`."""

import sys

from meterlake.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI for the corpus jobs: ``python -m claimcast.llm JOB --input FOLDER --result TABLE``."""

import sys

from claimcast.cli import main
from claimcast.llm import jobs
from claimcast.plans.catalog import discover_jobs

if __name__ == "__main__":
    sys.exit(
        main(
            jobs=discover_jobs(jobs),
            summary="Prepare training data for language models.",
        )
    )

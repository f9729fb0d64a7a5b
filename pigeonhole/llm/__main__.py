"""Command-line entry point for the corpus jobs: ``python -m pigeonhole.llm JOB FOLDER``."""

from pigeonhole.__main__ import main
from pigeonhole.llm.queries import JOBS

if __name__ == "__main__":
    main(
        jobs={job.__name__: job for job in JOBS},
        purpose="Prepare a corpus for training.",
    )

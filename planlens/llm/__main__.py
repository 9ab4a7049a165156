"""Command-line entry point: ``python -m planlens.llm <job> --data-dir <folder>``."""

from planlens.cli import main
from planlens.llm.jobs import COMMANDS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in COMMANDS})

"""CLI entry point for the corpus jobs: `python -m yearmark.llm JOB --input DIR --output DIR`."""

from yearmark.cli import main
from yearmark.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

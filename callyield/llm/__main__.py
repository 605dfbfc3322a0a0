"""Command-line entry point for the corpus jobs: ``python -m callyield.llm JOB DATA_DIR``."""

from callyield.cli import main
from callyield.jobs import discover_jobs
from callyield.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))

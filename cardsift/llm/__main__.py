"""Command-line entry point for the corpus jobs: ``python -m cardsift.llm JOB --data FOLDER``."""

from cardsift.cli import find_jobs_in_modules, main
from cardsift.llm import jobs

if __name__ == "__main__":
    main(available=find_jobs_in_modules([jobs]))

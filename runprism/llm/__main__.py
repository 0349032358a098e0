"""Run one corpus job: `python -m runprism.llm JOB FOLDER [options]`."""

from runprism.__main__ import main
from runprism.jobs import discover_jobs
from runprism.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))

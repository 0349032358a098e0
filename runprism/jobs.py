"""Registry of jobs that can be run by name. Each takes a SparkSession and a source, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from runprism import loading
from runprism.analysis import queries as analysis
from runprism.compare import queries as compare
from runprism.eventlog import queries as eventlog
from runprism.listings import queries as listings
from runprism.plans import queries as plans
from runprism.rules import queries as rules
from runprism.sources import queries as sources
from runprism.sources.archives import ingest_archive_folder
from runprism.sources.audit import audit_logs
from runprism.sources.log_files import ingest_log_folder
from runprism.sources.refresh import refresh_from_folder
from runprism.sources.snapshots import load_snapshot_folder
from runprism.streaming import queries as streaming


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


_FILE_JOBS = (
    ingest_log_folder,
    ingest_archive_folder,
    refresh_from_folder,
    load_snapshot_folder,
    audit_logs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    **{job.__name__: job for job in _FILE_JOBS},
    **discover_jobs(
        sources, loading, eventlog, analysis, listings, plans, rules, compare, streaming
    ),
}

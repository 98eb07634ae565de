"""Job discovery. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tickloom import analytics, audits, feeds, models, plans, reports, streaming

Job = Callable[..., DataFrame]

JOB_PACKAGES = (feeds, plans, reports, audits, analytics, models, streaming)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs exported by ``JOB_PACKAGES``, keyed by name."""
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query in the job's package, or None if it has no SQL version."""
    path = resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None

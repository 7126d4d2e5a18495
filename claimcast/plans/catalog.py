"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from claimcast.plans import (
    features,
    forecasts,
    ingest,
    insights,
    labelling,
    modelling,
    monitoring,
    quality,
    reports,
    runs,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    runs,
    ingest,
    quality,
    labelling,
    features,
    modelling,
    forecasts,
    monitoring,
    reports,
    insights,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]

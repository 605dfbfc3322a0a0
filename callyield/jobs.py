"""Registry of reports and jobs: public functions in the modules below whose first parameters are (spark, data_dir)."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from callyield.plans import (
    end_to_end,
    evaluation,
    ingest,
    preparation,
    profiling,
    reports,
    scoring,
    segments,
    serving,
    training,
)
from callyield.streaming import call_lists, calls, requests

Job = Callable[..., DataFrame]

BATCH_MODULES = (
    ingest,
    profiling,
    segments,
    reports,
    preparation,
    training,
    evaluation,
    scoring,
    serving,
    end_to_end,
)
STREAMING_MODULES = (calls, requests, call_lists)


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs by name, in module order and then definition order."""
    return discover_jobs(*BATCH_MODULES, *STREAMING_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def _is_job(member: object, module: ModuleType) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module.__name__
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]

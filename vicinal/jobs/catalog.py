"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vicinal.jobs import (
    approximate_search,
    clustering,
    declared_collections,
    exact_search,
    filtered_search,
    hybrid_search,
    inverted_search,
    loads,
    maintenance,
    quantization,
    relevance,
    schema_changes,
    streams,
    text_search,
)

_MODULES = (
    loads,
    maintenance,
    schema_changes,
    declared_collections,
    exact_search,
    filtered_search,
    inverted_search,
    text_search,
    hybrid_search,
    quantization,
    clustering,
    approximate_search,
    relevance,
    streams,
)
_JOB_SIGNATURES = (["spark", "data_dir"], ["spark", "data_dir", "out_dir"])

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) in _JOB_SIGNATURES
}


def writes_output(job_name: str) -> bool:
    """Return whether the job accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(JOBS[job_name]).parameters

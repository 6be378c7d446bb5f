"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stayspark.plans import (
    approximate,
    audits,
    cleaning,
    datasets,
    exploration,
    extraction,
    run_logs,
    scoring,
    training,
)
from stayspark.streaming import jobs as streams

_MODULES = (
    extraction,
    cleaning,
    datasets,
    training,
    scoring,
    run_logs,
    audits,
    exploration,
    approximate,
    streams,
)

# Every public function in these modules is a job that takes a SparkSession and a tables directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]

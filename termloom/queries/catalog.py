"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.queries import changes, dumps, features, matrices, models, records, text

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (dumps, records, text, features, matrices, changes, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(job).parameters
}


def purpose(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def run(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a job by name, passing ``output`` if the job accepts it."""
    accepts_output = "output" in inspect.signature(JOBS[name]).parameters
    return (
        JOBS[name](spark, data_dir, output=output)
        if accepts_output
        else JOBS[name](spark, data_dir)
    )

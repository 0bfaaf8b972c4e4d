"""Entry points that run each job and report against the tables in a data directory.

A plan is a function `(spark, data_dir) -> DataFrame`. Plans that write output use a new directory
under `spark.checkpoint.dir` and return the written data. Streaming plans replay the stored topics
through the production streaming job.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "collection",
    "ingestion",
    "loads",
    "reports",
    "audits",
    "changes",
    "monitors",
    "flights",
)


def catalog() -> dict[str, Plan]:
    """Return all plans keyed by name, discovered from the public functions defined in `_MODULES`."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

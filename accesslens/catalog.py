"""Job discovery: public functions in `plans` and `streaming` that take `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from accesslens import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in alphabetical order."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: member
                for name, member in members
                if _is_job_function(member, module.name)
            }
    return dict(sorted(jobs_by_name.items()))


def _is_job_function(func: Callable, module_name: str) -> bool:
    is_public_in_module = (
        func.__module__ == module_name and not func.__name__.startswith("_")
    )
    return is_public_in_module and list(inspect.signature(func).parameters)[:2] == [
        "spark",
        "data_dir",
    ]

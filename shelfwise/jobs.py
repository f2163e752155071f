"""Discovery of the package's batch and streaming jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from shelfwise import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the ``plans`` and ``streaming`` functions that take ``(spark, data_dir)``, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs

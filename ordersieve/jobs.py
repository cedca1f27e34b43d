"""Discover the available jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordersieve import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions in ``plans`` and ``streaming`` whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and func.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = func
    return jobs

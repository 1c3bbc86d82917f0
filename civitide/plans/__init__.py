"""End-to-end jobs over a raw layer. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only reads tables and composes operators, sinks and streams. Plans that persist tables take a
``store`` directory and can safely be resumed or rerun against the same store. If no store is given,
they use a new directory under ``spark.checkpoint.dir`` for the lifetime of the application.

The ``.sql`` files alongside the plans define their results in plain SQL; see
:mod:`civitide.plans.definitions`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name: the public functions defined in the subpackages' modules."""
    plans = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        if "." in module_info.name.removeprefix(f"{__name__}."):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    plans[name] = function
    return plans

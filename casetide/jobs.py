"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

from casetide import plans, streaming

_LEADING_PARAMETERS = (["spark", "data"], ["spark", "panel_dir"])


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``plans`` and ``streaming`` that take ``spark`` and an input."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] in _LEADING_PARAMETERS
        and not name.startswith("_")
    }

"""Registry of jobs and queries by name, used by the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotatlas import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `plans` and `streaming` whose first parameters are `spark` and `data_dir`."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return dict(sorted(queries.items()))

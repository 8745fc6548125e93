"""Predefined queries over a folder of study tables. Each is a function of (spark, folder).

Queries that write output use a new folder under `spark.checkpoint.dir`; call the job in
`tellscope.plans` or `tellscope.streaming` to set the output path. Each module has a companion
`*_sql` module with reference implementations in plain DuckDB SQL, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

QUERY_MODULES = (
    "manifests",
    "images",
    "metadata",
    "training",
    "evaluation",
    "reports",
)


def all_queries() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

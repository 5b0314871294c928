"""Discover the built-in queries and look them up by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from hourlake import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`hourlake.queries`, by name."""
    queries_by_name = {}
    for module in iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, member in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(member).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries_by_name[name] = member
    return queries_by_name


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]

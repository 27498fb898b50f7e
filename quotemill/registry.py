"""The library's queries by name. Each takes a session and a data folder."""

import inspect
from collections.abc import Callable, Mapping
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_REPORT_MODULES = (
    "operators.queries",
    "quality.queries",
    "analytics.queries",
    "models.queries",
)
_JOB_MODULES = ("sources.queries", "plans.queries", "plans.steps", "streaming.queries")


def _collect_public_functions(*module_names: str) -> dict[str, Query]:
    modules = (import_module(f"quotemill.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_report_queries() -> dict[str, Query]:
    """The queries that only read, and that also take tables by name in place of a folder."""
    return _collect_public_functions(*_REPORT_MODULES)


def get_all_queries() -> dict[str, Query]:
    """The reports, and the jobs that run in a scratch warehouse."""
    return _collect_public_functions(*_REPORT_MODULES, *_JOB_MODULES)


def bind_settings(query: Query, settings: Mapping[str, object]) -> Query:
    """The query with those of the ``settings``, such as ``run_date``, that it is able to take."""
    parameters = inspect.signature(query).parameters
    return partial(
        query, **{name: settings[name] for name in settings if name in parameters}
    )

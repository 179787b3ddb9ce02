"""Query registry used by the CLI to look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from clickcast.plans import (
    extracts,
    features,
    file_metrics,
    lifecycle,
    logistic,
    saved_models,
    served_models,
    streams,
    trees,
    trials,
    workflows,
)

_QUERY_MODULES = (
    workflows,
    lifecycle,
    extracts,
    features,
    trees,
    logistic,
    trials,
    saved_models,
    file_metrics,
    served_models,
    streams,
)


def all_queries() -> dict[str, Callable]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

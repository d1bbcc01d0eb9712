"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbflow.analysis import queries as analysis
from kerbflow.models import queries as models
from kerbflow.network import queries as network
from kerbflow.operators import queries as operators
from kerbflow.plans import queries as plans
from kerbflow.quality import queries as quality
from kerbflow.questions import queries as questions
from kerbflow.sources import queries as sources
from kerbflow.streaming import queries as streaming

_MODULES = (
    sources,
    operators,
    plans,
    quality,
    analysis,
    questions,
    streaming,
    network,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``queries`` functions by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Registry for looking up reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rxveil.plans import (
    drilldown,
    incremental,
    insights,
    members,
    metrics,
    privacy,
    quality,
    spend,
    synthetic,
)

TOPIC_MODULES = (
    metrics,
    quality,
    drilldown,
    privacy,
    insights,
    spend,
    members,
    incremental,
    synthetic,
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: obj
        for module in TOPIC_MODULES
        for name, obj in vars(module).items()
        if inspect.isfunction(obj)
        and obj.__module__ == module.__name__
        and name[0] != "_"
    }

"""Catalog of all queries, keyed by name, for the CLI and programmatic use."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sector_signals.plans import (
    archive,
    feed,
    models,
    registry,
    report,
    search,
    signals,
    steps,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        report,
        search,
        feed,
        archive,
        registry,
        signals,
        streams,
        models,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

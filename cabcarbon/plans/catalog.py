"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cabcarbon.plans import (
    corrections,
    estimates,
    quality,
    reports,
    stages,
    time_patterns,
    trip_patterns,
    zone_graph,
)

MODULES = (
    stages,
    reports,
    corrections,
    quality,
    time_patterns,
    trip_patterns,
    zone_graph,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemate.plans import (
    deliveries,
    estimates,
    evaluation,
    exports,
    learned,
    neighbours,
    predictions,
    ratings,
    recommendations,
    updates,
)

TOPICS = (
    deliveries,
    exports,
    ratings,
    neighbours,
    predictions,
    evaluation,
    recommendations,
    updates,
    estimates,
    learned,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

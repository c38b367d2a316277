"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from electorate.plans import (
    archive,
    estimates,
    feeds,
    history,
    profile,
    publishing,
    quality,
    rule,
    votes,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        rule,
        publishing,
        profile,
        history,
        votes,
        quality,
        archive,
        feeds,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

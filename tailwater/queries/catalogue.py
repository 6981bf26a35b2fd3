"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tailwater.queries import (
    history,
    impact,
    ingest,
    models,
    monitors,
    network,
    publishing,
    streams,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            publishing,
            ingest,
            monitors,
            network,
            impact,
            history,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

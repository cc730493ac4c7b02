"""Registry for looking up built-in queries by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flowcast.queries import (
    features,
    flows,
    models,
    quality,
    requests,
    streams,
    updates,
    weather,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries exported by this package's modules, keyed by name."""
    modules = (flows, weather, quality, features, models, requests, updates, streams)
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }

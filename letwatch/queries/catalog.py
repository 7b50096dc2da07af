"""Catalog of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from letwatch.queries import (
    licences,
    loading,
    maps,
    market,
    models,
    quality,
    streams,
    warehouse,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first parameters are `(spark, data_dir)`."""
    modules = (loading, warehouse, quality, licences, market, maps, streams, models)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }

"""Look up the built-in queries and their SQL by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from furrow.queries import (
    cleaning,
    corrections,
    datasets,
    enrichment,
    gaps,
    health,
    ingest,
    landing,
    models,
    stages,
    streams,
    upkeep,
)

_MODULES = (
    stages,
    upkeep,
    ingest,
    landing,
    corrections,
    datasets,
    cleaning,
    enrichment,
    gaps,
    health,
    streams,
    models,
)


class Query(NamedTuple):
    """A query function and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def get_all_queries() -> dict[str, Query]:
    """Return a `Query` for every public function defined in a query module, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

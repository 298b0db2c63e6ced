"""Registry of all predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmodule, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from versegate.queries import (
    chain,
    embeddings,
    evaluation,
    experiments,
    inference,
    preparation,
    profiling,
    sampling,
    streams,
    terms,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order.
TOPICS = (
    preparation,
    profiling,
    sampling,
    terms,
    embeddings,
    training,
    inference,
    evaluation,
    experiments,
    chain,
    streams,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and getmodule(member) is module
        and not name.startswith("_")
    }


QUERIES = {
    name: query for module in TOPICS for name, query in discover_queries(module).items()
}

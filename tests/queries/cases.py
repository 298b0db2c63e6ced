"""Test cases that pair a predefined query with a dataset directory."""

from collections.abc import Callable
from typing import NamedTuple

import pytest


class Case(NamedTuple):
    query: Callable
    folder: str

    def __str__(self) -> str:
        return f"{self.query.__name__}-{self.folder}"


def parametrize_queries(*queries: Callable, on: tuple[str, ...] = ("small", "odd")):
    """Parametrize a test over every combination of ``queries`` and the datasets in ``on``."""
    cases = [Case(query, dataset) for query in queries for dataset in on]
    return pytest.mark.parametrize("case", cases, ids=str)

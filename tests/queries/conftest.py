"""The result of a case, and the tables that it was computed from."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.queries.cases import Case
from versegate.queries import streams


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """The module's selected cases, computed side by side: on small tables each leaves cores idle.

    Streams take turns, because they share one channel back to Python.
    """

    def compute(case: Case):
        return case.query(spark.newSession(), folders[case.folder]).toArrow()

    own = (item for item in request.session.items if item.module is request.module)
    cases = dict.fromkeys(item.callspec.params["case"] for item in own)
    for_batches = ThreadPoolExecutor(6)
    for_streams = ThreadPoolExecutor(1)
    for case in cases:
        pool = for_streams if case.query.__module__ == streams.__name__ else for_batches
        cases[case] = pool.submit(compute, case)
    yield cases
    for pool in (for_batches, for_streams):
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, case) -> list[dict]:
    return results[case].result().to_pylist()


@pytest.fixture
def read(folders, case):
    """A function from a table's name to its rows."""
    return lambda name: pq.read_table(
        f"{folders[case.folder]}/{name}.parquet"
    ).to_pylist()


@pytest.fixture
def stop_words(read) -> set[str]:
    return {row["word"] for row in read("stop_words")}


@pytest.fixture
def token_vectors(folders, case) -> dict[str, np.ndarray]:
    stored = pq.read_table(f"{folders[case.folder]}/token_vectors.parquet")
    vectors = (vector.astype(np.float64) for vector in stored["vector"].to_numpy())
    return dict(zip(stored["token"].to_pylist(), vectors))

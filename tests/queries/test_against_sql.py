"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb

from tests.queries.cases import parametrize_queries
from tests.support.comparing import assert_same_rows
from versegate.queries.catalogue import TOPICS, discover_queries
from versegate.queries.embeddings import mean_pool_token_vectors
from versegate.queries.evaluation import write_metrics_documents

# Single-precision floats and values rounded to four decimals can differ in their last digit.
TOLERANCES = {mean_pool_token_vectors: 1e-6, write_metrics_documents: 1.01e-4}


def collect_sql_statements() -> dict:
    """Map each query ``<topic>.name`` to its SQL constant ``<topic>_sql.NAME``, if one exists."""
    sql_by_query = {}
    for topic in TOPICS:
        if find_spec(f"{topic.__name__}_sql"):
            constants = vars(import_module(f"{topic.__name__}_sql"))
            for name, query in discover_queries(topic).items():
                if name.upper() in constants:
                    sql_by_query[query] = constants[name.upper()]
    return sql_by_query


SQL_STATEMENTS = collect_sql_statements()


@parametrize_queries(*SQL_STATEMENTS, on=("tiny", "odd", "empty"))
def test_query_matches_reference_sql(case, results, folders):
    with duckdb.connect() as connection:
        for file in Path(folders[case.folder]).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(SQL_STATEMENTS[case.query]).to_arrow_table()
    actual = results[case].result()

    assert actual.column_names == expected.column_names
    assert_same_rows(
        actual.to_pylist(), expected.to_pylist(), TOLERANCES.get(case.query, 1e-9)
    )

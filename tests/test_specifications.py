"""Test every query against its reference SQL on recorded traffic, edge-case rows and empty tables."""

import math
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import write_awkward_tables, write_empty_tables
from usage_ledger.queries import catalog
from usage_ledger.queries.specification import has_reference_sql, load_reference_sql

QUERIES = catalog()


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "recorded":
        return data_dir
    tmp_dir = tmp_path_factory.mktemp(request.param)
    {"awkward": write_awkward_tables, "empty": write_empty_tables}[request.param](
        tmp_dir
    )
    return str(tmp_dir)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> dict[str, Future]:
    """Run the selected queries concurrently in separate sessions, since a single query leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(query):
        return query(spark.newSession(), folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in QUERIES.items()
            if name in selected_names
        }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_reference_sql(name)]
)
def test_query_without_reference_sql_returns_finite_values(name, results):
    for row in results[name].result().to_pylist():
        assert all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )

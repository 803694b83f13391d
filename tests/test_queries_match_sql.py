"""Check each query against its reference SQL, if it has any, on realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import data_dir, diff_tables, normalized_column_types, run_sql
from varloom.queries.catalogue import QUERIES
from varloom.queries.sql import has_sql_file, build_sql_query

# No sample in the edge-case tables passes QC.
EXPECTED_EMPTY_CASES = [("joint_genotyping_from_manifest", "awkward")]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Submit the selected cases to a thread pool up front, because a single small query leaves most cores idle."""
    input_dirs = {"realistic": data_dir("sf0.001"), "awkward": awkward_dir}

    def run_case(name, tables):
        input_dir = input_dirs[tables]
        expected = run_sql(build_sql_query(name), input_dirs[tables])
        if not len(expected) and tables == "realistic":
            input_dir = data_dir("sf0.01")
            expected = run_sql(build_sql_query(name), data_dir("sf0.01"))
        return QUERIES[name](spark.newSession(), input_dir).toArrow(), expected

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_file(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    result, expected = comparisons[name, tables].result()
    assert diff_tables(result, expected) == ""
    assert normalized_column_types(result) == normalized_column_types(expected)
    assert len(expected) or (name, tables) in EXPECTED_EMPTY_CASES

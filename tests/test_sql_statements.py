"""Check that every job with a SQL statement returns the same result as that statement.

On tables this small, Spark scheduling overhead dominates the runtime, so the comparisons run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from classmill.catalog import JOBS
from classmill.statements import list_statement_names
from tests.made_up import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]
# Edge cases for these jobs' input tables are covered in their own test modules.
TESTED_ELSEWHERE = ("employee_csv", "csv_", "model_", "pet_", "stream_")
CASES = [(name, "sample") for name in JOBS_WITH_SQL]
CASES += [
    (name, "odd_as_if_large")
    for name in JOBS_WITH_SQL
    if not name.startswith(TESTED_ELSEWHERE)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tiny_dir, tmp_path_factory):
    """Submit a comparison for each selected test case and yield the futures, keyed by case."""
    scenarios = {
        "sample": (tiny_dir, {}),
        "odd_as_if_large": (
            write_edge_case_tables(tmp_path_factory.mktemp("odd")),
            LARGE_DATA_CONF,
        ),
    }

    def compare_with_sql(name, tables):
        (input_dir, conf), session = scenarios[tables], spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(JOBS[name](session, input_dir), name, input_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("name, tables", CASES)
def test_job_matches_sql_statement(comparisons, name, tables):
    comparisons[name, tables].result()

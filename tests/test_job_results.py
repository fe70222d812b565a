"""Compare each exact-result job with its SQL or brute-force reference, using the sample tables plus edge-case rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedmill.catalog import jobs
from tests.support import brute_force
from tests.support.tables import assert_same_rows, collect_rows

JOBS = jobs()


def get_sql_path(name):
    return Path(inspect.getfile(JOBS[name])).with_name(f"{name}.sql")


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a mapping from each selected job name to a future of its (columns, rows).

    The tables are small, so several jobs run concurrently to keep all cores busy.
    """

    def run_job(name):
        result_df = JOBS[name](spark, tables.folder)
        return result_df.columns, collect_rows(result_df)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_sql_path(name).exists()])
def test_job_matches_reference_sql(results, tables, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = tables.sql(
        get_sql_path(name).read_text(encoding="utf-8")
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(brute_force, name)])
def test_job_matches_brute_force(results, tables, name):
    _, rows = results[name].result()
    assert_same_rows(rows, getattr(brute_force, name)(tables))

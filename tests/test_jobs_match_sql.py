"""Test every job that has a SQL spec against the result of that spec."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from accesslens import catalog
from accesslens.sql_specs import has_spec
from tests.support import assert_matches_sql, get_physical_plan

JOBS = catalog.jobs()


def check_against_sql(spark, data_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, data_dir, name)


def check_no_rows(spark, data_dir: str, name: str) -> None:
    assert JOBS[name](spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def side_by_side(spark):
    """Check multiple jobs concurrently, since a single job on small tables leaves cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)

    @cache
    def submit_checks(check, data_dir: str, job_names: tuple[str, ...]):
        return {name: pool.submit(check, spark, data_dir, name) for name in job_names}

    yield submit_checks
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def selected(request) -> tuple[str, ...]:
    """Return the job names selected for the current test function in this pytest session."""
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    return tuple(sorted({item.callspec.params["name"] for item in cases}))


@pytest.mark.parametrize("name", [name for name in JOBS if has_spec(name)])
def test_job_matches_sql_spec(side_by_side, selected, data_dir, name):
    side_by_side(check_against_sql, data_dir, selected)[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(side_by_side, selected, empty_dir, name):
    side_by_side(check_no_rows, empty_dir, selected)[name].result()

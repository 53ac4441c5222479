"""Tests that every job expressible in SQL matches its reference query on sample and edge-case tables."""

from importlib import import_module

import pytest

from ridetide.cli import discover_jobs
from tests.comparing import assert_same_rows, run_sql, running_jobs

REFERENCE_QUERIES = {
    name.lower(): sql
    for area in (
        "catalog",
        "ingest",
        "audits",
        "flows",
        "exploration",
        "features",
        "evaluation",
    )
    for name, sql in vars(import_module(f"ridetide.plans.{area}_sql")).items()
    if name.lower() in discover_jobs()
}


def test_all_reference_queries_are_discovered():
    assert len(REFERENCE_QUERIES) == 52


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Start only the jobs whose tests were selected."""
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    job_names = dict.fromkeys(
        callspec.params["name"] for callspec in callspecs if callspec
    )
    with running_jobs(spark, data_dir, job_names) as futures:
        yield futures


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(results, data_dir, name):
    expected = run_sql(REFERENCE_QUERIES[name], data_dir)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)

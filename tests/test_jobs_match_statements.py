"""Tests that compare each job with its reference SQL on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from liveboard.catalog import JOBS
from liveboard.statements import has_statement
from tests.support import assert_tables_equal, run_reference_sql


@pytest.fixture(scope="module")
def folders(data_dir, messy_dir, empty_dir):
    return {"sample": str(data_dir / "sf0.001"), "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since query planning dominates small jobs' runtime."""

    @inheritable_thread_target(spark)
    def run_job(job, tables):
        return JOBS[job](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(job, tables, results, folders):
    assert_tables_equal(
        results[job, tables].result(), run_reference_sql(job, folders[tables])
    )


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if not has_statement(name)])
def test_job_without_reference_sql_handles_messy_and_empty_tables(job, tables, results):
    actual = results[job, tables].result()
    assert actual.num_columns > 0
    assert tables == "messy" or actual.num_rows == 0

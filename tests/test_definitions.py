"""Test each job against its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopstrata.definitions import load_sql_definition
from shopstrata.jobs import discover_jobs
from tests.support import assert_matches_sql

JOBS = discover_jobs()

# Jobs whose SQL definition has a different name from the job.
SQL_NAMES_BY_JOB = {
    "order_staging": "staged_orders",
    "category_staging": "product_categories",
}

# Approximate, iterative and model-based jobs are tested separately.
JOBS_WITHOUT_SQL = (
    "active_customer_estimates",
    "category_proposals",
    "copurchase_groups",
    "delivery_hubs",
    "delivery_prediction",
    "dissatisfaction_prediction",
    "dominant_ids",
    "order_forecast",
    "recommendations",
    "repeat_prediction",
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Return a completed comparison future per selected job. Jobs run concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare_to_sql(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir),
            data_dir,
            load_sql_definition(SQL_NAMES_BY_JOB.get(name, name)),
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_to_sql, name) for name in sorted(job_names)}


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_unknown_sql_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        load_sql_definition("no_such_statement")

"""Every query expressible in SQL matches its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tastemate.plans.catalog import QUERIES
from tests.compare import assert_tables_equal, run_subtests, run_sql

MODULES_WITHOUT_SQL = (
    "tastemate.plans.estimates",
    "tastemate.plans.exports",
    "tastemate.plans.learned",
)

QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if query.__module__ not in MODULES_WITHOUT_SQL
]

# Together, these queries cover every operator with special handling for hot keys.
HOT_KEY_QUERIES = [
    "holdout_audit",
    "liked_movies",
    "rank_requests",
]


def check(spark, name: str, data_dir: str) -> None:
    sql = getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())
    assert_tables_equal(QUERIES[name](spark, data_dir), run_sql(sql, data_dir))


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def checks(spark, request):
    """Check the selected queries concurrently, since Spark query planning dominates their runtime on small tables."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, spark, name, data_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(checks, name):
    checks[name].result()


def test_salting_hot_keys_preserves_results(spark, set_limits, awkward_dir, subtests):
    set_limits(small_table_bytes=0, hot_key_rows=6)
    run_subtests(
        subtests, lambda name: check(spark, name, awkward_dir), HOT_KEY_QUERIES
    )

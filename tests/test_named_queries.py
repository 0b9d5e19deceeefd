"""Tests that compare each exact named query with its reference SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import query_duckdb, assert_same_table
from tideline.catalog import named_queries

QUERIES = named_queries()

# These queries are covered by separate accuracy tests instead.
APPROXIMATE_QUERIES = {
    "arrival_lag_quantiles",
    "window_distinct_names_approx",
    "heavy_words_approx",
    "name_frequency_approx",
    "vocabulary_growth_approx",
    "late_arrival_model",
    "feeder_load_forecast",
    "window_count_nowcast",
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently in one session and verify they leave it unchanged."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(QUERIES[name], spark, data_dir) for name in selected_names
        }
        pool.shutdown(cancel_futures=True)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_reference_sql(results, data_dir, name):
    module = inspect.getmodule(QUERIES[name])
    sql = getattr(module, name.upper().removesuffix("_SQL") + "_SQL")
    assert_same_table(
        results[name].result().drop("started_at"), query_duckdb(data_dir, sql)
    )

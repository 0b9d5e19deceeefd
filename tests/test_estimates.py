"""Test the error bounds of approximate queries against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate, lit, pmod, when, xxhash64

from tests.support import query_duckdb, to_tuples
from tideline.operators.sketches import (
    CountMin,
    HeavyHitters,
    approx_quantiles,
    distinct_sketch,
)
from tideline.plans import estimates, lateness
from tideline.plans.sql_parts import (
    PERSONS_CTE,
    ASCII_WORDS_CTE,
    TIMED_CTE,
    WINDOWED_CTES,
)


def query_exact_results(data_dir, sql):
    return {row[0]: row[1:] for row in to_tuples(query_duckdb(data_dir, sql))}


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_heavy_hitters(estimated_counts, exact_counts, min_support=0.001):
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count / total >= min_support
    } <= set(estimated_counts)
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= min_support / 2 * total
        assert 0 <= estimate - exact_counts[value] <= min_support / 2 * total


def assert_frequencies(estimated_counts, exact_counts, total):
    errors = [
        estimate - exact_counts[value] for value, estimate in estimated_counts.items()
    ]
    assert estimated_counts.keys() == exact_counts.keys()
    assert min(errors) >= 0
    assert sum(error > 0.0001 * total for error in errors) <= math.ceil(
        0.01 * len(errors)
    )


def assert_quantile(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_distinct_names_per_window_within_error_bounds(spark, data_dir):
    sql = (
        "SELECT window_start, count(*), count(DISTINCT name) FROM windowed GROUP BY ALL"
    )
    expected = query_exact_results(data_dir, f"WITH {WINDOWED_CTES} {sql}")
    actual = estimates.window_distinct_names_approx(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == [
        (w, n, approx_count(d)) for w, (n, d) in sorted(expected.items())
    ]


def test_heavy_hitter_words_within_error_bounds(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir, f"WITH {ASCII_WORDS_CTE} SELECT word, count(*) FROM words GROUP BY 1"
    )
    actual = estimates.heavy_words_approx(spark, data_dir).collect()
    assert_heavy_hitters(dict(actual), dict(to_tuples(exact_counts)))


def test_name_frequencies_within_error_bounds(spark, data_dir):
    names_subquery = "(SELECT DISTINCT name FROM people WHERE name IS NOT NULL)"
    sql = f"SELECT name, count(sex) FROM {names_subquery} LEFT JOIN persons USING (name) GROUP BY name"
    exact_counts = dict(to_tuples(query_duckdb(data_dir, f"WITH {PERSONS_CTE} {sql}")))
    [total] = query_exact_results(
        data_dir, f"WITH {PERSONS_CTE} SELECT count(*) FROM persons"
    )
    actual = estimates.name_frequency_approx(spark, data_dir).collect()
    assert_frequencies(dict(actual), exact_counts, total)


def test_vocabulary_growth_within_error_bounds(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""WITH {ASCII_WORDS_CTE}
        SELECT d.delivery, count(word) FILTER (w.delivery = d.delivery),
               count(DISTINCT word) FILTER (w.delivery = d.delivery), count(DISTINCT word)
        FROM (SELECT DISTINCT delivery FROM text_lines) d
        LEFT JOIN words w ON w.delivery <= d.delivery GROUP BY ALL ORDER BY 1""",
    )
    actual = sorted(
        map(tuple, estimates.vocabulary_growth_approx(spark, data_dir).collect())
    )
    assert actual == [
        (d, n, approx_count(distinct), approx_count(cumulative))
        for d, (n, distinct, cumulative) in expected.items()
    ]


def test_arrival_lag_quantiles_within_error_bounds(spark, data_dir):
    lags_expr = "list_sort(list(epoch_us(received_at) - epoch_us(t)))"
    expected = query_exact_results(
        data_dir,
        f"WITH {TIMED_CTE} SELECT feeder, {lags_expr} FROM timed GROUP BY feeder",
    )
    actual = lateness.arrival_lag_quantiles(spark, data_dir).collect()
    assert {row.feeder: row.records for row in actual} == {
        feeder: len(lags) for feeder, (lags,) in expected.items()
    }
    for feeder, _, *values in actual:
        assert values == sorted(values)
        for value, quantile in zip(values, (0.5, 0.95, 0.99)):
            assert_quantile(value, expected[feeder][0], quantile)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    """Check the bounds on data where half the values follow a power law and the rest are unique."""
    rank = F.pow(1e4, pmod(xxhash64("id"), lit(10**6)) / 1e6).cast("bigint")
    df = spark.range(600_000).select(
        when(col("id") % 2 == 0, rank).otherwise(-col("id"))
    )
    df = df.toDF("n")
    exact_counts = dict(to_tuples(df.groupBy("n").count().toArrow()))

    heavy_hitters = HeavyHitters()
    report_df = heavy_hitters.report(heavy_hitters.summarise(df, "n")).select(
        "value", "estimate"
    )
    assert_heavy_hitters(dict(report_df.collect()), exact_counts)

    sketch = CountMin()
    counters_df = sketch.summarise(df, "n")
    assert counters_df.count() <= sketch.depth * sketch.width < len(exact_counts)
    estimated_counts = dict(to_tuples(sketch.estimate(counters_df, df, "n").toArrow()))
    assert_frequencies(estimated_counts, exact_counts, total=600_000)

    distinct_expr = hll_sketch_estimate(distinct_sketch("n"))
    distinct_estimate, [p20, p99] = df.agg(
        distinct_expr, approx_quantiles(df.n, [0.2, 0.99])
    ).first()
    sorted_values = sorted(df.toArrow()["n"].to_pylist())
    assert distinct_estimate == approx_count(len(exact_counts))
    assert_quantile(p20, sorted_values, 0.2)
    assert_quantile(p99, sorted_values, 0.99)

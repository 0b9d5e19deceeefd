"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import query_duckdb, at, to_multiset, to_tuples
from tideline.jobs.forecasts import (
    forecast_feeder_loads,
    nowcast_window_totals,
    score_late_arrivals,
)
from tideline.plans import forecasts
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import TIMED_CTE, WINDOWED_CTES
from tideline.sources.schemas import FEED_SCHEMA
from tideline.sources.tables import static_table
from tideline.storage import new_scratch_dir

PERIOD = timedelta(minutes=2)


def mean_squared_error(pairs):
    return fmean((actual - predicted) ** 2 for actual, predicted in pairs)


def feed(spark, records):
    """Build a feed DataFrame from ``(delivery, arrival_minute, feeder, event_minute)`` tuples."""
    rows = [
        (line_id, delivery, at(arrival_minute), feeder, f"{at(event_minute)},ana,f")
        for line_id, (delivery, arrival_minute, feeder, event_minute) in enumerate(
            records
        )
    ]
    return static_table(spark, rows, FEED_SCHEMA)


def test_late_arrival_model_is_comparable_to_per_feeder_rate_baseline(spark, data_dir):
    sql = f"""WITH {TIMED_CTE}
    SELECT line_id, feeder, received_at > t + INTERVAL 2 MINUTE,
           delivery = (SELECT max(delivery) FROM timed_lines) FROM timed"""
    train_labels, holdout = defaultdict(list), {}
    for line_id, feeder, is_late, is_holdout in to_tuples(query_duckdb(data_dir, sql)):
        if is_holdout:
            holdout[line_id] = feeder, is_late
        else:
            train_labels[feeder].append(is_late)
    overall_rate = fmean(
        is_late for labels in train_labels.values() for is_late in labels
    )
    late_rates = defaultdict(
        lambda: overall_rate,
        {feeder: fmean(train_labels[feeder]) for feeder in train_labels},
    )
    baseline_mse = mean_squared_error(
        (is_late, late_rates[feeder]) for feeder, is_late in holdout.values()
    )

    predictions = forecasts.late_arrival_model(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (n, is_late) for n, (_, is_late) in holdout.items()
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert mean_squared_error(row[1:] for row in predictions) <= baseline_mse + 0.005


def test_late_arrival_score_is_independent_of_arrival_time(spark):
    train_records = [
        (1, 10, "slow", 0),
        (1, 10, None, 9),
        (2, 20, "slow", 15),
        (2, 20, None, 1),
    ]

    def get_scores(arrival_minute):
        holdout = [(3, arrival_minute, feeder, 25) for feeder in ("slow", None, "new")]
        scored_df = score_late_arrivals(
            feed(spark, train_records + holdout), new_scratch_dir(spark)
        )
        return [row.probability for row in sorted(scored_df.collect())]

    slow_score, null_feeder_score, unseen_score = get_scores(arrival_minute=25)
    assert [slow_score, null_feeder_score, unseen_score] == get_scores(
        arrival_minute=90
    )
    assert slow_score > unseen_score > null_feeder_score


def test_late_probability_defaults_to_half_without_training_data(spark):
    scored_df = score_late_arrivals(
        feed(spark, [(1, 9, "north", 0)]), new_scratch_dir(spark)
    )
    assert to_multiset(scored_df) == to_multiset([(0, True, 0.5)])


def test_load_forecast_is_comparable_to_moving_average_baseline(spark, data_dir):
    sql = "SELECT feeder, time_bucket(INTERVAL 2 MINUTE, received_at), delivery FROM timed_lines"
    rows = to_tuples(query_duckdb(data_dir, sql))
    loads = Counter(row[:2] for row in rows)
    latest_delivery = max(row[2] for row in rows)
    feeders = {feeder for feeder, _, _ in rows} - {None}
    holdout_periods = {
        period for _, period, delivery in rows if delivery == latest_delivery
    }
    holdout_keys = [
        (feeder, period) for feeder in feeders for period in holdout_periods
    ]
    baseline_mse = mean_squared_error(
        (
            loads[feeder, period],
            fmean(loads[feeder, period - n * PERIOD] for n in range(1, 6)),
        )
        for feeder, period in holdout_keys
    )

    predictions = forecasts.feeder_load_forecast(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        (*key, loads[key]) for key in holdout_keys
    )
    assert min(row.forecast for row in predictions) >= 0
    assert (
        mean_squared_error(row[2:] for row in predictions) <= 0.01 + 1.25 * baseline_mse
    )


def test_load_forecast_has_no_target_leakage(spark):
    train_records = [
        (1, minute, "north", 0) for minute in range(80) for _ in range(minute % 7)
    ]

    def get_forecast(load):
        lines_df = feed(spark, train_records + [(2, 80, "north", 0)] * load)
        [row] = forecast_feeder_loads(lines_df, new_scratch_dir(spark)).collect()
        return row.forecast

    assert get_forecast(load=1) == pytest.approx(get_forecast(load=500))


def test_load_forecast_falls_back_to_moving_average_without_training_data(spark):
    lines_df = feed(spark, [(1, 0, "north", 0)] * 10 + [(1, 2, None, 0)])
    forecast_df = forecast_feeder_loads(lines_df, new_scratch_dir(spark))
    assert to_multiset(forecast_df) == to_multiset(
        [("north", at(0), 10, 0.0), ("north", at(2), 0, 2.0)]
    )


def test_nowcast_is_more_accurate_than_partial_counts(spark, recorded_dir):
    sql = (
        f"WITH {WINDOWED_CTES} SELECT window_start, count(*) FROM windowed GROUP BY ALL"
    )
    final_counts = dict(to_tuples(query_duckdb(recorded_dir, sql)))
    lines_df = Recording(spark, recorded_dir).table("timed_lines")
    observed_df = lines_df.where(
        col("delivery") < lines_df.agg(F.max("delivery")).first()[0]
    )

    predictions = select_with_utc_timestamps(
        nowcast_window_totals(observed_df, new_scratch_dir(spark))
    ).collect()
    nowcast_mse = mean_squared_error(
        (final_counts[row.window_start], row.predicted_total) for row in predictions
    )
    baseline_mse = mean_squared_error(
        (final_counts[row.window_start], row.count_so_far) for row in predictions
    )
    assert nowcast_mse < baseline_mse / 4


def test_nowcast_is_exact_for_constant_rate_feed(spark):
    """Each minute has one on-time record and one that arrives seven minutes late."""
    records = [
        (1, minute + lag, "north", minute)
        for minute in range(-7, 120)
        for lag in (0, 7)
    ]
    observed_df = feed(spark, [record for record in records if 0 <= record[1] < 120])
    predictions = nowcast_window_totals(observed_df, new_scratch_dir(spark)).collect()
    assert min(row.count_so_far for row in predictions) == 2
    assert [row.predicted_total for row in predictions] == pytest.approx([20] * 20)


def test_nowcast_handles_history_shorter_than_slide_interval(spark):
    lines_df = feed(spark, [(1, 0.5, "north", 0.5), (1, 1, "north", 1)])
    predictions = nowcast_window_totals(lines_df, new_scratch_dir(spark)).collect()
    assert [(row.count_so_far, row.predicted_total) for row in predictions] == [
        (2, 2)
    ] * 5


def test_nowcast_is_bounded_below_by_observed_counts(spark, data_dir):
    sql = (
        f"WITH {WINDOWED_CTES} SELECT window_start, count(*) FROM windowed GROUP BY ALL"
    )
    counts = dict(to_tuples(query_duckdb(data_dir, sql)))
    predictions = forecasts.window_count_nowcast(spark, data_dir).collect()
    assert predictions
    for row in predictions:
        assert counts[row.window_start] == row.count_so_far <= row.predicted_total
        assert 0 <= row.completeness <= 1

"""Predictions from models trained on the recorded timed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import forecasts
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.storage import new_scratch_dir


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arrival label and predicted probability per record of the latest delivery."""
    lines_df = Recording(spark, data_dir).table("timed_lines")
    return forecasts.score_late_arrivals(lines_df, new_scratch_dir(spark))


def feeder_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery's forecast and actual line counts per feeder and two-minute window."""
    lines_df = Recording(spark, data_dir).table("timed_lines")
    return select_with_utc_timestamps(
        forecasts.forecast_feeder_loads(lines_df, new_scratch_dir(spark))
    )


def window_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and predicted final record counts for windows in the last 30 minutes."""
    lines_df = Recording(spark, data_dir).table("timed_lines")
    return select_with_utc_timestamps(
        forecasts.nowcast_window_totals(lines_df, new_scratch_dir(spark))
    )

"""Jobs that train a model on a stored feed, save it to ``model`` and reload it for inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    explode,
    lit,
    timestamp_micros,
)

from tideline.functions.times import (
    ntz_to_micros,
    duration_to_micros,
    period_index,
    to_instant,
)
from tideline.functions.windows import ALLOWED_DELAY, WINDOW_SLIDE, Windows
from tideline.jobs.feeds import in_latest_delivery, parse_timed_records
from tideline.models.feeder_load import FeederLoadModel, build_load_history
from tideline.models.late_arrival import LateArrivalModel, is_late
from tideline.models.nowcast import CompletenessCurve, build_arrival_triangle
from tideline.storage import materialize


def score_late_arrivals(
    lines: DataFrame, model: str, delay: str = ALLOWED_DELAY
) -> DataFrame:
    """Train a late-arrival model on earlier deliveries and score the latest delivery.

    Returns ``(line_id, late, probability)``, where ``late`` is the ground-truth label.
    """
    is_latest = in_latest_delivery(lines)
    train_lines = lines.where(~is_latest)
    LateArrivalModel.fit(train_lines, parse_timed_records(train_lines), delay).save(
        model
    )
    test_records = parse_timed_records(lines.where(is_latest))
    scored = LateArrivalModel.load(lines.sparkSession, model).score(test_records)
    return scored.select("line_id", is_late(delay).alias("late"), "probability")


def forecast_feeder_loads(
    lines: DataFrame, model: str, period: str = WINDOW_SLIDE
) -> DataFrame:
    """Forecast each feeder's line count one period ahead for each period in the latest delivery.

    The model is trained on the earlier periods. Returns
    ``(feeder, period_start, actual, forecast)``, including periods where a feeder sent nothing.
    """
    spark = lines.sparkSession
    history = _split_load_history(lines, period)
    FeederLoadModel.fit(history.where("is_past")).save(spark, model)
    forecasts = FeederLoadModel.load(spark, model).predict(history.where("is_tested"))
    start = timestamp_micros(col("period") * duration_to_micros(period)).alias(
        "period_start"
    )
    return forecasts.select("feeder", start, "actual", "forecast")


def nowcast_window_totals(
    lines: DataFrame,
    model: str,
    windows: Windows = Windows(),
    horizon: str = "30 minutes",
) -> DataFrame:
    """Predict the final totals of recent windows from their partial counts.

    A window is recent if, as of the last received line, it is in progress or ended less than
    ``horizon`` ago.
    """
    spark = lines.sparkSession
    time_range = lines.agg(
        ntz_to_micros(F.min("received_at")), ntz_to_micros(F.max("received_at"))
    )
    start_micros, as_of_micros = time_range.toDF("since", "now").fillna(0).first()
    triangle = build_arrival_triangle(
        parse_timed_records(lines), windows, start_micros, as_of_micros
    )
    CompletenessCurve.fit(triangle, windows, horizon).save(spark, model)
    return CompletenessCurve.load(spark, model).predict(triangle)


def _split_load_history(lines: DataFrame, period: str) -> DataFrame:
    """Build the load history, flagging test periods (latest delivery) and earlier training ones."""
    index = period_index(to_instant("received_at"), period).alias("period")
    agg_exprs = count("*").alias("load"), F.max("delivery").alias("delivery")
    loads = materialize(lines.groupBy("feeder", index).agg(*agg_exprs))

    latest_loads = loads.where(col("delivery") == loads.agg(F.max("delivery")).scalar())
    # The array size depends on the number of periods in one delivery, not on its line count.
    test_periods = latest_loads.agg(collect_set("period")).scalar()
    split_flags = {
        "is_past": col("period") < array_min(test_periods),
        "is_tested": array_contains(test_periods, col("period")),
    }

    observed_loads = loads.where(col("feeder").isNotNull()).drop("delivery")
    # Zero-fill so that every feeder has a row in each test period, even if it sent nothing.
    zero_loads = (
        observed_loads.select("feeder")
        .distinct()
        .select("feeder", explode(test_periods), lit(0))
    )
    return materialize(
        build_load_history(observed_loads.union(zero_loads)).withColumns(split_flags)
    )

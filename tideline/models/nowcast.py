"""Nowcast the final counts of recent windows, accounting for late-arriving records.

This applies Benktander's loss reserving method from insurance (see Mack, "Credible claims
reserves", ASTIN Bulletin 30, 2000). Settled windows give the fraction of the final count observed
at each age, and the missing fraction of an unsettled window is imputed from the current volume.
Ages are measured in slide intervals since the window end, and are negative while it is open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    lit,
    try_divide,
    unix_micros,
    when,
)

from tideline.functions.times import ntz_to_micros, floor_div, duration_to_micros
from tideline.functions.windows import Windows
from tideline.operators.counts import window_aggregate
from tideline.storage import Location, materialize


def build_arrival_triangle(
    records: DataFrame, windows: Windows, since: int, now: int
) -> DataFrame:
    """Count records by window and arrival age, as of ``now``.

    Takes records ``(received_at, timestamp)`` and returns
    ``(window_start, window_end, age, arrived_at_age, records, is_whole)``. ``is_whole`` is false
    for windows that start before recording began at ``since``, because their early records were
    never observed. ``since`` and ``now`` are in microseconds.
    """
    slide = duration_to_micros(windows.slide)
    slides_ago = floor_div(now - ntz_to_micros("received_at"), slide)
    observed = records.select("timestamp", slides_ago.alias("slides_ago")).where(
        "slides_ago >= 0"
    )
    record_count = count("*").alias("records")
    counts = window_aggregate(
        observed, "timestamp", "slides_ago", windows, record_count
    )
    age = floor_div(now - unix_micros("window_end"), slide)
    started_windows = counts.where(unix_micros("window_start") <= now)
    is_fully_observed = (unix_micros("window_start") >= since).alias("is_whole")
    age_columns = age.alias("age"), (age - col("slides_ago")).alias("arrived_at_age")
    return materialize(
        started_windows.select(
            "window_start", "window_end", *age_columns, "records", is_fully_observed
        )
    )


@dataclass(frozen=True)
class CompletenessCurve:
    """The cumulative fraction of a window's final count received by each age below ``settled``."""

    shares: dict[int, float]
    settled: int

    @classmethod
    def fit(
        cls, triangle: DataFrame, windows: Windows, horizon: str
    ) -> CompletenessCurve:
        """Fit on the fully observed windows that ended at least ``horizon`` ago.

        If there are none, completeness defaults to 1.0 at every age.
        """
        slide = duration_to_micros(windows.slide)
        settled_age = duration_to_micros(horizon) // slide
        ages = range(-duration_to_micros(windows.size) // slide, settled_age)
        shares = [
            F.sum(when(col("arrived_at_age") <= age, col("records")).otherwise(0))
            / F.sum("records")
            for age in ages
        ]
        training_df = triangle.where(col("is_whole") & (col("age") >= settled_age))
        [curve] = training_df.agg(array(*shares)).first()
        return cls(
            {age: 1.0 if share is None else share for age, share in zip(ages, curve)},
            settled_age,
        )

    def predict(self, triangle: DataFrame) -> DataFrame:
        """Predict the final count of each unsettled window in ``triangle``.

        Returns ``(window_start, window_end, count_so_far, completeness, predicted_total)``.
        """
        curve = create_map(
            *(lit(item) for entry in self.shares.items() for item in entry)
        )
        unsettled = (
            triangle.where(col("age") < self.settled)
            .groupBy("window_start", "window_end", "age")
            .agg(F.sum("records").alias("count_so_far"))
            .withColumn("completeness", curve[col("age").cast("int")])
            .drop("age")
        )
        expected_total = unsettled.agg(
            try_divide(F.sum("count_so_far"), F.sum("completeness"))
        ).scalar()
        missing_share = 1 - col("completeness")
        initial_estimate = col("count_so_far") + missing_share * coalesce(
            expected_total, lit(0.0)
        )
        return unsettled.withColumn(
            "predicted_total", col("count_so_far") + missing_share * initial_estimate
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, f"{path}/curve.json").write_json(vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompletenessCurve:
        parameters = Location(spark, f"{path}/curve.json").read_json()
        return cls(
            {int(age): share for age, share in parameters["shares"].items()},
            parameters["settled"],
        )

"""Estimate the probability that a record arrives later than the allowed delay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros, when

from tideline.functions.times import ntz_to_micros, duration_to_micros
from tideline.operators.lateness import max_over_previous_batches
from tideline.storage import Location, materialize

_COUNTS_SCHEMA = "feeder STRING, overdue BOOLEAN, records BIGINT, late BIGINT"

# Pseudo-count of records given to the pooled rate when smoothing a feeder's own rate.
PRIOR_WEIGHT = 1.0


def is_late(delay: str) -> Column:
    """Return whether a record was received more than ``delay`` after its ``timestamp``."""
    return _older_than(delay, ntz_to_micros("received_at"))


@dataclass(frozen=True)
class LateArrivalModel:
    """Per-feeder late-arrival rates, smoothed towards the pooled rate across all feeders.

    Records are overdue if their allowed delay had expired when the previous delivery closed. They
    are backlog and do not reflect a feeder's typical latency, so their rates are fitted separately.
    """

    cells: DataFrame
    delay: str
    closed_at: int | None
    usual_rate: float
    overdue_rate: float | None

    @classmethod
    def fit(cls, lines: DataFrame, records: DataFrame, delay: str) -> LateArrivalModel:
        """Fit on a feed's ``records``, using ``lines`` to determine when each delivery closed."""
        # Materialize so that Spark knows this table is small and joins without shuffling the records.
        close_times = materialize(
            max_over_previous_batches(
                lines, "delivery", "received_at", into="closed_at"
            )
        )
        counts = materialize(
            records.join(close_times, "delivery")
            .groupBy(
                "feeder",
                _older_than(delay, ntz_to_micros("closed_at")).alias("overdue"),
            )
            .agg(
                count("*").alias("records"),
                count_if(is_late(delay)).alias("late"),
                ntz_to_micros(F.max("received_at")).alias("received"),
            )
        )
        is_overdue = col("overdue")
        usual_rate = coalesce(_pooled_rate(~is_overdue), lit(0.5))
        pooled_stats = counts.agg(
            F.max("received"), usual_rate, _pooled_rate(is_overdue)
        ).first()
        return cls(counts.drop("received"), delay, *pooled_stats)

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``probability`` to the next delivery's records, using only feeder and event time."""
        has_overdue_rate = self.overdue_rate is not None
        is_overdue = (
            _older_than(self.delay, lit(self.closed_at))
            if has_overdue_rate
            else lit(False)
        )
        counts = self.cells.toDF("_feeder", "_overdue", "_records", "_late")
        join_condition = col("feeder").eqNullSafe(col("_feeder")) & (
            is_overdue == col("_overdue")
        )
        prior = when(is_overdue, self.overdue_rate).otherwise(self.usual_rate)
        smoothed_rate = (col("_late") + PRIOR_WEIGHT * prior) / (
            col("_records") + PRIOR_WEIGHT
        )
        probability = coalesce(smoothed_rate, prior).alias("probability")
        return records.join(counts, join_condition, "left").select(
            *records.columns, probability
        )

    def save(self, path: str) -> None:
        self.cells.write.parquet(f"{path}/cells")
        parameters = {
            name: value for name, value in vars(self).items() if name != "cells"
        }
        Location(self.cells.sparkSession, f"{path}/parameters.json").write_json(
            parameters
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LateArrivalModel:
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/cells")
        return cls(counts, **Location(spark, f"{path}/parameters.json").read_json())


def _older_than(delay: str, as_of_micros: Column) -> Column:
    return coalesce(
        as_of_micros - unix_micros("timestamp") > duration_to_micros(delay), lit(False)
    )


def _pooled_rate(condition: Column) -> Column:
    return F.sum(when(condition, col("late"))) / F.sum(when(condition, col("records")))

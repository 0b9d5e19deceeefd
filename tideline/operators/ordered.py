"""Batch operators that depend on row order within a key.

A plain window function would sort all of a key's rows in one task. These operators stay parallel
even when the data is heavily skewed toward a single key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, row_number, struct, unix_micros

from tideline.functions.columns import Keys, column, normalize_keys
from tideline.functions.times import period_index


def top_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based ``rank``.

    The limit is applied first, so the single ranking task processes only those rows.
    """
    top_n = df.orderBy(*order).limit(limit)
    return top_n.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, keys: Keys, order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark pushes the limit down to each input partition before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*normalize_keys(keys)).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def running_max(
    df: DataFrame, keys: Keys, order: Column, bucket: Column, value_col: str, into: str
) -> DataFrame:
    """Add column ``into`` with the running maximum of ``value_col`` per key, sorted by ``order``.

    ``bucket`` numbers consecutive ranges of ``order``. Each bucket is sorted independently and
    seeded with an extra row that holds the maximum of the preceding buckets.
    """
    keys = normalize_keys(keys)
    bucketed = df.withColumns({"_slice": bucket, "_order": order, "_real": lit(True)})
    previous_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_slice")
        .agg(F.max(value_col).alias(value_col))
        .withColumns(
            {value_col: F.max(value_col).over(previous_buckets), "_real": lit(False)}
        )
        .where(col(value_col).isNotNull())
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_real", "_order")
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(into, F.max(value_col).over(bucket_window))
        .where("_real")
        .drop("_slice", "_order", "_real")
    )


def bucketed_lag(
    df: DataFrame, keys: Keys, order: Column, bucket: Column, value_col: str, into: str
) -> DataFrame:
    """Add column ``into`` with ``value_col`` from the key's previous row by ``order``, or null.

    Each ``bucket`` is seeded with an extra row that holds the last value of the preceding bucket.
    """
    keys = normalize_keys(keys)
    bucketed = df.withColumns({"_slice": bucket, "_order": order, "_real": lit(True)})
    last_values = bucketed.groupBy(*keys, "_slice").agg(
        max_by(value_col, "_order").alias(value_col)
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    seed_rows = last_values.withColumns(
        {value_col: lag(value_col).over(key_window), "_real": lit(False)}
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_real", "_order")
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(into, lag(value_col).over(bucket_window))
        .where("_real")
        .drop("_slice", "_order", "_real")
    )


def versions(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    bucket_duration: str = "1 minute",
) -> DataFrame:
    """Build an SCD Type 2 history ``(key, value_col, valid_from, valid_to)``.

    Consecutive equal values form one version, and a key's latest version has a null ``valid_to``.
    The input must have at most one row per key and timestamp, and no null values.
    """
    order = unix_micros(time_col)
    bucket = period_index(time_col, bucket_duration)
    lagged = bucketed_lag(
        df.select(key, value_col, time_col), key, order, bucket, value_col, "_before"
    )
    changes = lagged.where(~column(value_col).eqNullSafe(col("_before"))).drop(
        "_before"
    )
    history = bucketed_lag(changes, key, -order, -bucket, time_col, "valid_to")
    return history.withColumnRenamed(time_col, "valid_from")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    left_time: str,
    right_time: str,
    tie_break: str,
    bucket_duration: str = "1 minute",
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    Ties are resolved by the highest ``tie_break``. To avoid a range join, both sides are reduced
    to their distinct timestamps per key, and the latest right row is forward-filled across them.
    """
    keys = normalize_keys(on)
    payload_cols = [
        name for name in right.columns if name not in (*keys, right_time, tie_break)
    ]
    candidates = right.where(column(right_time).isNotNull()).select(
        *keys,
        column(right_time).alias(left_time),
        struct(right_time, tie_break, *payload_cols).alias("_offer"),
    )
    lookup_times = left.select(*keys, left_time, lit(True).alias("_asked"))
    timeline = (
        lookup_times.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*keys, left_time)
        .agg(F.max("_offer").alias("_offer"), F.max("_asked").alias("_asked"))
    )
    bucket = period_index(left_time, bucket_duration)
    matches = running_max(
        timeline, keys, column(left_time), bucket, "_offer", into="_newest"
    )
    matches = matches.where(col("_asked") & col("_newest").isNotNull())
    return left.join(
        matches.select(*keys, left_time, "_newest.*"), [*keys, left_time], "left"
    )

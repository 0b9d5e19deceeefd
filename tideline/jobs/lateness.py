"""Jobs that audit late-arriving data and the records dropped by watermarks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros, when

from tideline.functions.times import ntz_to_micros
from tideline.functions.windows import ALLOWED_DELAY, Windows
from tideline.jobs.feeds import parse_timed_records
from tideline.jobs.windows import NAME_WINDOWS_SCHEMA, count_name_windows
from tideline.operators.lateness import loss_by_delay
from tideline.operators.records import FAULT_COL, check_lines
from tideline.operators.sketches import approx_quantiles
from tideline.sinks.base import PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sources.schemas import RECORD_SCHEMAS
from tideline.sources.state import read_aggregate_state
from tideline.streaming.runner import StreamJob
from tideline.streaming.watermarks import (
    BatchTotals,
    SideTable,
    FanOutWithTotals,
    results_of,
    union_with_inputs,
)

BATCH_METRICS_SCHEMA = (
    "delivery INT, line_count BIGINT, malformed BIGINT, missed BIGINT, "
    "emitted_rows BIGINT, emitted_count BIGINT"
)


def audit_name_windows(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = "append",
    windows: Windows = Windows(),
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Run ``count_name_windows`` with side outputs for every line excluded from the counts.

    Under ``output``, ``windows`` contains the counts, ``malformed`` the invalid lines and ``late``
    the records that missed at least one window. ``progress`` contains one row of metrics per
    batch: a record counts as dropped if it missed all its windows, ``emitted_rows`` is the number
    of window rows written, and ``emitted_count`` is the sum of their counts.
    """
    is_valid = col(FAULT_COL).isNull()

    def select_malformed(validated: DataFrame, watermark: Column) -> DataFrame:
        return validated.where(~is_valid).select(
            "line_id", "delivery", "value", FAULT_COL
        )

    def select_late(validated: DataFrame, watermark: Column) -> DataFrame:
        missed_windows = when(is_valid, windows.missed("timestamp", watermark)).alias(
            "missed_windows"
        )
        records = validated.select(
            "line_id", "delivery", "timestamp", "name", missed_windows
        )
        return records.where("missed_windows > 0")

    def with_lateness(batch: DataFrame, watermark: Column) -> DataFrame:
        # These three expressions are null for rows that are not valid input records.
        event_time = when(col(f"input.{FAULT_COL}").isNull(), col("input.timestamp"))
        missed_windows = when(
            event_time.isNotNull(), windows.missed(event_time, watermark)
        )
        is_dropped = missed_windows == windows.holding(event_time)
        return batch.withColumns(
            {
                "time": event_time,
                "missed": missed_windows,
                "dropped": is_dropped,
                "watermark": watermark,
            }
        )

    metric_exprs = {
        "delivery": F.max("input.delivery"),
        "line_count": count("input"),
        "malformed": count(f"input.{FAULT_COL}"),
        "records": count("time"),
        "max_time": F.max("time"),
        "watermark": F.max("watermark"),
        "missed": coalesce(F.sum("missed"), lit(0)),
        "late_records": count_if(col("missed") > 0),
        "dropped_records": count_if("dropped"),
        "emitted_rows": count("result"),
        "emitted_count": coalesce(F.sum("result.count"), lit(0)),
    }

    count_job = count_name_windows(
        lines, f"{output}/windows", checkpoint, mode, windows, delay
    )
    validated = check_lines(
        lines.select("line_id", "delivery", "value"), RECORD_SCHEMAS["timed_lines"]
    )
    validated = validated.withColumn("value", when(~is_valid, col("value"))).drop("sex")
    side_tables = {
        "malformed": SideTable(
            validated, select_malformed, f"{output}/malformed", checkpoint
        ),
        "late_records": SideTable(validated, select_late, f"{output}/late", checkpoint),
    }
    stream = union_with_inputs(count_job.stream, validated)
    progress = BatchTotals(
        stream, with_lateness, metric_exprs, f"{output}/progress", checkpoint
    )
    sink = FanOutWithTotals(PerBatch(results_of, count_job.sink), side_tables, progress)
    return StreamJob(stream, sink, checkpoint, mode, count_job.every)


def balance_window_ledger(
    spark: SparkSession, audit: str, checkpoint: str
) -> DataFrame:
    """Reconcile cumulative counts after each batch of an append-mode ``audit_name_windows`` job.

    ``audit`` is that job's output path. Each window of a record is missed, closed or still open.
    Open windows are read from the checkpoint, which must retain every batch; see
    ``spark.sql.streaming.minBatchesToRetain``.
    """
    progress = BatchLog(spark, f"{audit}/progress", BATCH_METRICS_SCHEMA).read()
    windows = BatchLog(spark, f"{audit}/windows", NAME_WINDOWS_SCHEMA)
    batches = progress.collect()
    latest_batch_id = max((batch.batch_id for batch in batches), default=-1)
    # Read window output only for batches with no totals in the progress log. This happens if the
    # log was created without these columns, or after a failure between the two writes.
    ids_without_totals = [
        batch.batch_id for batch in batches if batch.emitted_rows is None
    ]
    ids_without_totals += [
        batch_id for batch_id in windows.batch_ids() if batch_id > latest_batch_id
    ]
    emitted_counts = (
        windows.read()
        .where(col("batch_id").isin(ids_without_totals))
        .select("batch_id", "count")
    )
    state_snapshots = [
        read_aggregate_state(spark, checkpoint, batch_id).select(lit(batch_id), "count")
        for batch_id in sorted(batch.batch_id for batch in batches if batch.line_count)
    ]
    state_counts = reduce(DataFrame.union, state_snapshots, emitted_counts.limit(0))

    metrics = progress
    for prefix, counts in (("emitted", emitted_counts), ("held", state_counts)):
        metric_cols = lit(1).alias(f"{prefix}_rows"), col("count").alias(
            f"{prefix}_count"
        )
        metrics = metrics.unionByName(
            counts.select("batch_id", *metric_cols), allowMissingColumns=True
        )
    sums = [
        F.sum(name).alias(name) for name in metrics.drop("batch_id", "delivery").columns
    ]
    per_batch = metrics.groupBy("batch_id").agg(
        F.max("delivery").alias("delivery"), *sums
    )

    # An unpartitioned window is safe here because there is only one row per batch.
    batch_order = Window.orderBy("batch_id")
    # Windows closed by a batch's records are evicted from state in the next batch.
    next_batch = batch_order.rangeBetween(1, 1)
    closed_cols = {
        f"closed_{n}": F.sum(f"emitted_{n}").over(next_batch) for n in ("rows", "count")
    }
    open_cols = {
        f"open_{n}": col(f"held_{n}") - col(f"closed_{n}") for n in ("rows", "count")
    }
    running_totals = [
        F.sum(name).over(batch_order).alias(name)
        for name in ("line_count", "malformed", "missed", *closed_cols)
    ]
    return (
        per_batch.withColumns(closed_cols)
        .where("line_count > 0")
        .fillna(0, [*closed_cols, "held_rows", "held_count"])
        .withColumns(open_cols)
        .select("delivery", *running_totals, *open_cols)
    )


def compare_delays(
    lines: DataFrame,
    minutes: Sequence[int] = (1, 2, 5, 10, 30, 60),
    windows: Windows = Windows(),
) -> DataFrame:
    """Compute a windowed count's data loss per watermark delay, with one batch per delivery."""
    return loss_by_delay(
        parse_timed_records(lines), "delivery", "timestamp", minutes, windows
    )


def estimate_arrival_lags(
    lines: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate per-feeder percentiles of the lag from event time to arrival, in microseconds."""
    lag_micros = ntz_to_micros("received_at") - unix_micros("timestamp")
    lag_quantiles = approx_quantiles(
        lag_micros, [percentile / 100 for percentile in percentiles]
    )
    per_feeder = parse_timed_records(lines).groupBy("feeder")
    percentile_cols = [
        col("lags")[i].alias(f"p{p}_micros") for i, p in enumerate(percentiles)
    ]
    summary = per_feeder.agg(count("*").alias("records"), lag_quantiles.alias("lags"))
    return summary.select("feeder", "records", *percentile_cols)

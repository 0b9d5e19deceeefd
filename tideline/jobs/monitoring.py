"""Jobs that monitor feeder health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_micros, when

from tideline.functions.times import timestamp_literal, duration_to_micros, to_instant
from tideline.operators.counts import count_by
from tideline.operators.records import FAULT_COL, check_lines
from tideline.operators.sessions import find_inactivity_gaps
from tideline.sinks.base import BatchSink
from tideline.sinks.derived_table import DerivedTable
from tideline.sinks.keyed_table import KeyedTable
from tideline.sinks.session_table import SessionTable
from tideline.sources.schemas import RECORD_SCHEMAS
from tideline.storage import cached
from tideline.streaming.runner import StreamJob

SILENCE_ALERTS_SCHEMA = (
    "feeder STRING, silent_from TIMESTAMP_LTZ, resumed_at TIMESTAMP_LTZ"
)


def report_feed_quality(lines: DataFrame, feed: str = "timed_lines") -> DataFrame:
    """Count total lines, malformed lines and duplicate values per delivery and feeder."""
    validated = check_lines(
        count_by(lines, "delivery", "feeder", "value"), RECORD_SCHEMAS[feed]
    )
    occurrences = col("count")
    report = validated.groupBy("delivery", "feeder").agg(
        F.sum(occurrences).alias("line_count"),
        F.sum(when(col(FAULT_COL).isNotNull(), occurrences).otherwise(0)).alias(
            "malformed"
        ),
        F.sum(when(col("value").isNotNull(), occurrences - 1).otherwise(0)).alias(
            "repeated"
        ),
    )
    return report.select(lit(feed).alias("feed"), "*")


def alert_on_silent_feeders(
    lines: DataFrame, output: str, checkpoint: str, gap: str = "10 minutes"
) -> StreamJob:
    """Record an alert whenever a feeder is inactive for longer than ``gap``, and when it resumed.

    Every line counts as a heartbeat. Alerts in ``<output>/alerts`` are derived from the sessions
    in ``<output>/activity``, so an out-of-order line can also retract an alert.
    """
    heartbeats = lines.select("feeder", to_instant("received_at").alias("received_at"))
    return StreamJob(heartbeats, _SilenceAlertSink(heartbeats, output, gap), checkpoint)


class _SilenceAlertSink(BatchSink):
    """Sink that recomputes only the alerts overlapping the time range a batch can affect."""

    def __init__(self, heartbeats: DataFrame, path: str, gap: str):
        spark = heartbeats.sparkSession
        self.gap = gap
        self.activity = SessionTable(
            heartbeats, f"{path}/activity", "feeder", "received_at", gap
        )
        self.clock = KeyedTable(
            spark, f"{path}/clock", "now BIGINT", keys=[], merge=F.max
        )
        self.alerts = DerivedTable(spark, f"{path}/alerts", SILENCE_ALERTS_SCHEMA)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.activity.write(batch, batch_id)
            timestamps = self.clock.read(batch_id).union(
                batch.select(unix_micros("received_at"))
            )
            cutoff, now = timestamps.agg(
                F.min("now") - duration_to_micros(self.gap), F.max("now")
            ).first()
        one_row = batch.sparkSession.range(1, numPartitions=1)
        self.clock.write(one_row.select(lit(now).cast("bigint").alias("now")), batch_id)

        cutoff = timestamp_literal(cutoff)
        now = timestamp_literal(now)
        old_alerts = self.alerts.read(batch_id)
        old_alerts = old_alerts.where(
            isnull("resumed_at") | (col("resumed_at") >= cutoff)
        )
        # An alert that starts before the cutoff is a placeholder for the session preceding it.
        boundary_alerts = old_alerts.where(col("silent_from") < cutoff)
        sessions = (
            self.activity.read().where(col("last_time") >= cutoff).drop("records")
        )
        sessions = sessions.union(
            boundary_alerts.select("feeder", "silent_from", "silent_from")
        )
        # Lines with a null feeder advance the clock but get no alerts of their own.
        new_alerts = find_inactivity_gaps(
            sessions.where(col("feeder").isNotNull()), "feeder", self.gap, now
        )
        self.alerts.replace(old_alerts, new_alerts, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()

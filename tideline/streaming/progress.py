"""Per-batch progress metrics for streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tideline.operators.records import SKIPPED_METRIC
from tideline.streaming.event_times import MAX_EVENT_TIME_METRIC

logger = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class BatchReport:
    """Metrics for a completed micro-batch.

    ``skipped`` holds the number of malformed lines per input. For jobs with multiple event time
    columns, ``reached`` holds the maximum value of each column, in microseconds.
    """

    batch_id: int
    started_at: str
    milliseconds: int
    input_rows: int
    skipped: dict[str, int]
    reached: dict[str, int]
    state_rows: int
    late_rows: int

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> BatchReport:
        def get_metric_values(metric: str) -> dict[str, int]:
            rows = progress.observedMetrics.items()
            return {
                name: row[metric]
                for name, row in rows
                if row.asDict().get(metric) is not None
            }

        return cls(
            batch_id=progress.batchId,
            started_at=progress.timestamp,
            milliseconds=progress.batchDuration,
            input_rows=progress.numInputRows,
            skipped=get_metric_values(SKIPPED_METRIC),
            reached=get_metric_values(MAX_EVENT_TIME_METRIC),
            state_rows=sum(state.numRowsTotal for state in progress.stateOperators),
            late_rows=sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ),
        )

    def log(self) -> None:
        logger.info("%s", self)
        for name, count in self.skipped.items():
            if count:
                logger.warning(
                    "batch %d skipped %d malformed %s", self.batch_id, count, name
                )


def get_batch_reports(query: StreamingQuery, after: int = -1) -> list[BatchReport]:
    """Return reports for the query's recent batches with an ID greater than ``after``."""
    return [
        BatchReport.of(progress)
        for progress in query.recentProgress
        if progress.batchId > after and "addBatch" in progress.durationMs
    ]


def iter_batch_reports(query: StreamingQuery) -> Iterator[BatchReport]:
    """Poll the query and yield a report per completed batch, then raise if the query failed."""
    last_batch_id, is_active = -1, True
    while is_active:
        with suppress(StreamingQueryException):
            query.awaitTermination(REPORT_INTERVAL_SECONDS)
        is_active = query.isActive
        for report in get_batch_reports(query, after=last_batch_id):
            last_batch_id = report.batch_id
            yield report
    query.awaitTermination()

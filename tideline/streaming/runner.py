"""Start and monitor streaming queries."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.sinks.base import Sink
from tideline.streaming.event_times import (
    save_max_event_times,
    publish_saved_event_times,
)
from tideline.streaming.progress import BatchReport, iter_batch_reports
from tideline.streaming.settings import (
    Settings,
    applied,
    default_settings,
    watermark_settings,
)

NO_DELAY_TRIGGER = "0 seconds"
TWO_SECOND_TRIGGER = "2 seconds"

MAX_RETAINED_REPORTS = 1000
SECONDS_BETWEEN_BALANCE_CHECKS = 30


class SkewRebalancer(Protocol):
    """Rebuilds a stream's query plan when key skew exceeds what the current plan can handle."""

    def is_outgrown(self) -> bool: ...

    def rebalance(self) -> DataFrame: ...


def write_stream(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    mode: str = "append",
    interval: str | None = None,
    flush: bool = True,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start writing ``stream`` to ``sink``, resuming from ``checkpoint`` if it exists.

    ``mode`` is the output mode: ``"append"`` (each row once, when final), ``"update"`` (rows
    changed by the batch) or ``"complete"`` (the full aggregate). Spark rejects modes that the
    query does not support. ``interval`` is the processing-time trigger interval; if omitted, the
    query processes all available input and stops.

    With ``flush``, a no-data batch runs once the input is exhausted, emitting the rows finalised
    by the last watermark and evicting their state. Otherwise this is deferred to the next batch
    with input.
    """
    spark = stream.sparkSession
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = sink.attach(stream).outputMode(mode).trigger(**trigger)
    defaults = default_settings(spark, checkpoint, live=interval is not None)
    with applied(
        spark, {**defaults, **watermark_settings(stream, flush), **(settings or {})}
    ):
        return writer.start(checkpointLocation=checkpoint)


@dataclass
class StreamJob:
    """A restartable streaming job, defined by a stream, a sink and a checkpoint.

    ``every`` is the trigger interval in live mode. If set, ``balancer`` supplies the stream on
    each start. See ``write_stream`` for the other fields.
    """

    stream: DataFrame
    sink: Sink
    checkpoint: str
    mode: str = "append"
    every: str = NO_DELAY_TRIGGER
    settings: Settings = field(default_factory=dict)
    balancer: SkewRebalancer | None = None

    def start(self, live: bool = False, flush: bool = True) -> StreamingQuery:
        """Start without blocking. Run indefinitely if ``live``, else until input is exhausted."""
        if self.balancer:
            self.stream = self.balancer.rebalance()
        publish_saved_event_times(self.stream.sparkSession, self.checkpoint)
        interval = self.every if live else None
        return write_stream(
            self.stream,
            self.sink,
            self.checkpoint,
            self.mode,
            interval,
            flush,
            self.settings,
        )

    def run(self, live: bool = False, flush: bool = True) -> list[BatchReport]:
        """Start the job and await termination. Live jobs restart as needed to rebalance skew."""
        if live and self.balancer:
            return list(
                deque(self._balanced_batches(flush), maxlen=MAX_RETAINED_REPORTS)
            )
        return self.follow(self.start(live, flush))

    def follow(self, query: StreamingQuery) -> list[BatchReport]:
        """Wait for the query to terminate, logging each batch, and return the latest reports."""
        return list(deque(self._batches(query), maxlen=MAX_RETAINED_REPORTS))

    def result(self) -> DataFrame:
        """Return the output written to the sink so far."""
        return self.sink.read()

    def _batches(self, query: StreamingQuery) -> Iterator[BatchReport]:
        try:
            for report in iter_batch_reports(query):
                report.log()
                save_max_event_times(
                    self.stream.sparkSession, self.checkpoint, report.reached
                )
                yield report
        finally:
            if query.isActive:
                query.stop()

    def _balanced_batches(self, flush: bool) -> Iterator[BatchReport]:
        needs_rebalance = True
        while needs_rebalance:
            query = self.start(True, flush)
            needs_rebalance = False
            next_check = 0.0
            with closing(self._batches(query)) as reports:
                for report in reports:
                    yield report
                    if query.isActive and time.monotonic() >= next_check:
                        if (
                            needs_rebalance := self.balancer.is_outgrown()
                            and query.isActive
                        ):
                            query.stop()
                        next_check = time.monotonic() + SECONDS_BETWEEN_BALANCE_CHECKS


def run_concurrently(*jobs: StreamJob) -> None:
    """Run independent jobs concurrently until their input is exhausted. Stop all if any fails."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start())
            stack.callback(queries[-1].stop)
        for job, query in zip(jobs, queries):
            job.follow(query)

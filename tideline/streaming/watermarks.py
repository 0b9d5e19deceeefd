"""Watermark-aware sinks, which use the watermark Spark applied to each batch of their query."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, struct, unix_micros

from tideline.functions.columns import column
from tideline.functions.times import timestamp_literal, duration_to_micros
from tideline.sinks.base import BatchSink, FanOut
from tideline.sinks.batch_log import BatchLog
from tideline.storage import Location, cached

Observed = dict[str, int | None]


def read_batch_watermark(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> int | None:
    """Read a recent batch's watermark in microseconds from the offset log, or None if unset."""
    _, metadata, *_ = (
        Location(spark, f"{checkpoint}/offsets/{batch_id}").read_text().splitlines()
    )
    return 1000 * json.loads(metadata)["batchWatermarkMs"] or None


def union_with_inputs(results: DataFrame, inputs: DataFrame) -> DataFrame:
    """Union ``results`` and ``inputs`` so that a sink receives both for each batch.

    Stateful operators drop late rows silently. This lets the same job capture and store them.
    """
    results = results.select(struct(*map(column, results.columns)).alias("result"))
    inputs = inputs.select(struct(*map(column, inputs.columns)).alias("input"))
    return results.unionByName(inputs, allowMissingColumns=True)


def results_of(batch: DataFrame) -> DataFrame:
    return batch.where("result IS NOT NULL").select("result.*")


def extract_inputs(batch: DataFrame) -> DataFrame:
    return batch.where("input IS NOT NULL").select("input.*")


class SideTable(BatchSink):
    """Logs ``select(inputs, watermark)`` for each batch of a ``union_with_inputs`` stream."""

    def __init__(
        self,
        inputs: DataFrame,
        select: Callable[[DataFrame, Column], DataFrame],
        path: str,
        checkpoint: str,
    ):
        self.select = select
        self.log = BatchLog.of(select(inputs, timestamp_literal(None)), path)
        self.checkpoint = checkpoint

    def write(self, batch: DataFrame, batch_id: int) -> None:
        watermark = read_batch_watermark(batch.sparkSession, self.checkpoint, batch_id)
        self.log.write(
            self.select(extract_inputs(batch), timestamp_literal(watermark)), batch_id
        )

    def read(self) -> DataFrame:
        return self.log.read()


class BatchTotals:
    """Logs the named aggregates in ``totals``, one row per batch of ``stream``.

    ``extend(batch, watermark)`` adds the columns that the aggregates need. Put large expressions
    there, because every task serialises the ``totals`` expressions along with its result.
    """

    def __init__(
        self,
        stream: DataFrame,
        extend: Callable[[DataFrame, Column], DataFrame],
        totals: Mapping[str, Column],
        path: str,
        checkpoint: str,
    ):
        totals_df = (
            extend(stream, timestamp_literal(None)).agg(*totals.values()).toDF(*totals)
        )
        self.extend = extend
        self.totals = totals
        self.log = BatchLog.of(totals_df, path)
        self.checkpoint = checkpoint
        # Pass timestamps through Python as microseconds to avoid time zone and calendar shifts.
        self._times = {name for name, dtype in totals_df.dtypes if dtype == "timestamp"}

    def observe_write(
        self, sink: BatchSink, batch: DataFrame, batch_id: int
    ) -> Observed | None:
        """Write a batch to ``sink`` and return its totals, or None if the batch was empty.

        The sink must write the entire batch in a single Spark action.
        """
        watermark = read_batch_watermark(batch.sparkSession, self.checkpoint, batch_id)
        metric_exprs = [
            (unix_micros(agg_expr) if name in self._times else agg_expr).alias(name)
            for name, agg_expr in {"_rows": count("*"), **self.totals}.items()
        ]
        observation = Observation()
        extended_df = self.extend(batch, timestamp_literal(watermark))
        sink.write(extended_df.observe(observation, *metric_exprs), batch_id)
        metrics = observation.get
        return metrics if metrics.pop("_rows") else None

    def store(self, spark: SparkSession, metrics: Observed, batch_id: int) -> None:
        """Write the metrics returned by ``observe_write`` to the batch log."""
        metric_cols = {
            name: timestamp_literal(value) if name in self._times else lit(value)
            for name, value in metrics.items()
        }
        totals_df = spark.range(1, numPartitions=1).withColumns(metric_cols)
        self.log.write(totals_df.to(self.log.schema), batch_id)


class FanOutWithTotals(FanOut):
    """Writes each batch to ``main`` and the side tables, then logs its totals.

    Totals are observed during the write to ``main``; empty batches skip the remaining writes.
    ``side_tables`` is keyed by the name of the total that counts each table's rows. Reading this
    sink returns the totals log.
    """

    def __init__(
        self, main: BatchSink, side_tables: Mapping[str, SideTable], totals: BatchTotals
    ):
        super().__init__(main, *side_tables.values(), totals.log, skip_empty=False)
        self.main = main
        self.side_tables = side_tables
        self.totals = totals

    def _write_all(self, batch: DataFrame, batch_id: int) -> None:
        metrics = self.totals.observe_write(self.main, batch, batch_id)
        if metrics is None:
            return
        for count_metric, table in self.side_tables.items():
            # Skip the scan if the table gets no rows, but still record the batch in its log.
            table.write(batch if metrics[count_metric] else batch.limit(0), batch_id)
        self.totals.store(batch.sparkSession, metrics, batch_id)


class PeriodSummaries(BatchSink):
    """Buffers rows with the schema of ``df`` until their period closes, then logs its summary once.

    A period closes when the watermark is ``wait_micros`` past its end. This replaces a second
    streaming aggregation, which would delay Spark's dropping of late rows by one batch.
    """

    def __init__(
        self,
        df: DataFrame,
        time_col: str,
        period: str,
        summarise: Callable[[DataFrame], DataFrame],
        path: str,
        checkpoint: str,
        wait_micros: int = 0,
    ):
        self.time_col = time_col
        self.period = duration_to_micros(period)
        self.summarise = summarise
        self.checkpoint = checkpoint
        self.wait = wait_micros
        self.held = BatchLog.of(df, f"{path}/held")
        self.finished = BatchLog.of(summarise(df), f"{path}/finished")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.held.require_none_from(batch_id + 1)
        cutoff = self._finished_until(batch_id)
        if batch_id == 0 or cutoff == self._finished_until(batch_id - 1):
            self.held.store(batch, batch_id)
            return
        # A batch that closes periods reads all buffered rows and carries forward those still open.
        start_id = max(
            (i for i in self.finished.batch_ids() if i < batch_id), default=0
        )
        pending_df = batch.unionByName(
            self.held.read(range(start_id, batch_id)).drop("batch_id")
        )
        with cached(pending_df):
            pending_df.count()
            is_closed = column(self.time_col) < timestamp_literal(cutoff)
            self.held.store(pending_df.where(~is_closed), batch_id)
            self.finished.store(self.summarise(pending_df.where(is_closed)), batch_id)
        self.held.discard_own(before=start_id)

    def read(self) -> DataFrame:
        return self.finished.read().drop("batch_id")

    def _finished_until(self, batch_id: int) -> int | None:
        watermark = read_batch_watermark(self.held.spark, self.checkpoint, batch_id)
        return watermark and (watermark - self.wait) // self.period * self.period

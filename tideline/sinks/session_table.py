"""A session table in which late-arriving records can extend and merge existing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tideline.functions.times import timestamp_literal, duration_to_micros
from tideline.operators.sessions import activity_spans, merge_spans
from tideline.sinks.base import BatchSink
from tideline.sinks.keyed_table import KeyedTable
from tideline.storage import cached


class SessionTable(BatchSink):
    """Sessionizes batches with the schema of ``df`` into ``(key, first_time, last_time, records)``.

    Each batch is merged with the stored sessions for its keys that end no earlier than ``gap``
    before its first event. The merged sessions are added and the ones they replace are retracted,
    so only changed sessions are written.
    """

    def __init__(self, df: DataFrame, path: str, key: str, time_col: str, gap: str):
        self.key = key
        self.time_col = time_col
        self.gap = gap
        self.sessions = KeyedTable(
            df.sparkSession,
            path,
            self._spans(df).schema,
            keys=[key, "first_time", "last_time"],
            merge=F.sum,
            keep=col("records") > 0,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.is_unused(before_batch=batch_id):
            self.sessions.write(
                merge_spans(self._spans(batch_df), self.key, self.gap), batch_id
            )
            return
        with cached(self._spans(batch_df)) as spans_df:
            stored_df = self.sessions.read(
                before_batch=batch_id, only=spans_df.select(self.key)
            )
            cutoff_micros = spans_df.agg(
                unix_micros(F.min("first_time")) - duration_to_micros(self.gap)
            ).first()[0]
            stored_df = stored_df.where(
                col("last_time") >= timestamp_literal(cutoff_micros)
            )
            merged_df = merge_spans(spans_df.unionByName(stored_df), self.key, self.gap)
            changes_df = (
                merged_df.unionByName(stored_df.withColumn("records", -col("records")))
                .groupBy(*self.sessions.keys)
                .agg(F.sum("records").alias("records"))
                .where(col("records") != 0)
            )
            self.sessions.write(changes_df, batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _spans(self, df: DataFrame) -> DataFrame:
        return activity_spans(df, self.key, self.time_col, self.gap)

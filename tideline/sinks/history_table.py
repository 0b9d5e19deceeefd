"""An SCD Type 2 history table that supports late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tideline.operators.ordered import versions
from tideline.sinks.base import BatchSink
from tideline.sinks.derived_table import DerivedTable
from tideline.sinks.keyed_table import KeyedTable
from tideline.storage import cached


class HistoryTable(BatchSink):
    """Maintain ``(key, value, valid_from, valid_to)`` versions from batches of ``reports_df``.

    Reports are deduplicated by key and timestamp, keeping the greatest ``tie_break``, then the
    greatest value. The full report history is retained because a late report can split a version.
    Each batch recomputes the history of its keys and writes only the changed versions.
    """

    def __init__(
        self,
        reports_df: DataFrame,
        path: str,
        key: str,
        time_col: str,
        value_col: str,
        tie_break: str,
    ):
        self.key = key
        self.time_col = time_col
        self.value = value_col
        self.tie_break = tie_break
        deduped_df = self._moments(reports_df)
        self.reports = KeyedTable.of(
            deduped_df, f"{path}/reports", [key, time_col], merge=F.max
        )
        schema = self._versions(deduped_df).schema
        self.versions = DerivedTable(
            reports_df.sparkSession, f"{path}/versions", schema
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._moments(batch_df)) as deduped_df:
            self.reports.write(deduped_df, batch_id)
            keys_df = deduped_df.select(self.key)
            versions_df = self._versions(self.reports.read(batch_id + 1, only=keys_df))
            self.versions.replace(
                self.versions.read(batch_id, only=keys_df), versions_df, batch_id
            )

    def read(self) -> DataFrame:
        return self.versions.read()

    def _moments(self, reports_df: DataFrame) -> DataFrame:
        max_report = F.max(struct(self.tie_break, self.value)).alias("report")
        return reports_df.groupBy(self.key, self.time_col).agg(max_report)

    def _versions(self, deduped_df: DataFrame) -> DataFrame:
        values_df = deduped_df.select(self.key, self.time_col, "report.*")
        return versions(values_df, self.key, self.time_col, self.value)

"""A sink that exposes a running stream's result as a SQL view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.columns import quoted
from tideline.sinks.base import BatchSink
from tideline.sinks.batch_log import BatchLog
from tideline.sources.tables import Schema, empty_table


class LiveTable(BatchSink):
    """Publishes the latest batch (the full result in complete mode) as the view ``name``.

    Each batch is written to its own directory, and the view is replaced only after the write
    completes. Queries therefore need no refresh and never see partial results, provided they
    finish within ``kept`` batches. The view is session-scoped by default. With ``shared``, it is
    registered in the catalog and visible to other applications.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        name: str,
        shared: bool = False,
        kept: int = 3,
    ):
        self.spark = spark
        self.name = name
        self.shared = shared
        self.kept = kept
        self.results = BatchLog(spark, path, schema)
        if shared and not self.results.batch_ids():
            # A catalog view must reference existing files.
            self.results.write(empty_table(spark, schema), batch_id=-1)
        self._publish(self.results.batch_ids()[-1:])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.results.require_none_from(batch_id + 1)
        self.results.store(batch_df, batch_id)
        self._publish([batch_id])
        self.results.discard_own(before=batch_id - self.kept)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _publish(self, batch_ids: list[int]) -> None:
        if self.shared:
            quoted_path = quoted(self.results.folder(batch_ids[0]))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM parquet.{quoted_path}"
            )
        else:
            self.results.read(batch_ids).drop("batch_id").createOrReplaceTempView(
                self.name
            )

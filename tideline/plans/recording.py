"""Batch, streaming and replay access to a directory of recorded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tideline.functions.times import to_utc_ntz
from tideline.sources.schemas import TABLE_SCHEMAS
from tideline.sources.streams import read_stream
from tideline.sources.tables import static_table
from tideline.streaming.replay import Replay, ReplayRun

# Cap the size of backlog micro-batches so that a failure loses at most one batch of work.
MAX_BATCH_BYTES = 2**40

REPLAYED_COLUMNS = ["line_id", "delivery", "value"]


class Recording:
    """Reader for the tables in ``schemas.TABLE_SCHEMAS``.

    Each table is a Parquet file or directory under ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table and validate it against its declared schema."""
        return static_table(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a stream, in a single micro-batch by default."""
        return read_stream(self.spark, self._path(name), TABLE_SCHEMAS[name], **options)

    def backlog(self, *names: str) -> ReplayRun:
        """Stream tables in place in size-limited micro-batches.

        Use for jobs whose result does not depend on batch boundaries.
        """
        streams = [
            self.stream(name, maxBytesPerTrigger=str(MAX_BATCH_BYTES)) for name in names
        ]
        return ReplayRun(*streams)

    def one_batch(self, name: str) -> ReplayRun:
        """Stream a table in place as a single micro-batch so that no rows are late."""
        return ReplayRun(self.stream(name))

    def replay(
        self, *feeds: str, where: Column | None = None, flush_each_run: bool = False
    ) -> Replay:
        """Replay feeds one delivery per micro-batch, optionally filtered by ``where``."""
        feed_dfs = [
            self.spark.read.schema(TABLE_SCHEMAS[feed]).parquet(self._path(feed))
            for feed in feeds
        ]
        if where is not None:
            feed_dfs = [df.where(where) for df in feed_dfs]
        replay_dfs = [df.select(*REPLAYED_COLUMNS) for df in feed_dfs]
        return Replay(*replay_dfs, flush_each_run=flush_each_run)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"


def select_with_utc_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default), converting timestamps to ``timestamp_ntz`` in UTC."""
    df = df.select(*columns) if columns else df
    return df.withColumns(
        {c: to_utc_ntz(c) for c, dtype in df.dtypes if dtype == "timestamp"}
    )

"""A ``foreach`` sink that passes each row to a user-defined writer."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter

from tideline.functions.columns import column
from tideline.sinks.base import Sink


class RowWriter(Protocol):
    """A writer serialized to the executors, where each copy handles one partition of one batch."""

    def open(self, partition_id: int, batch_id: int) -> bool:
        """Prepare to write the partition, or return False to skip it."""

    def process(self, row: Row) -> None:
        """Process one row."""

    def close(self, error: Exception | None) -> None:
        """Called after every ``open``, with the error that aborted the partition, if any."""


class RowSink(Sink):
    """Passes every row to ``writer`` in Python. Prefer another sink where possible.

    By default, batch partitioning depends on the cluster size. If the writer skips completed
    partitions, set ``num_partitions`` so that a replayed partition contains the same rows.
    """

    def __init__(self, writer: RowWriter, num_partitions: int | None = None):
        self.writer = writer
        self.slices = num_partitions

    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        if self.slices:
            stream_df = stream_df.repartition(
                self.slices, *map(column, stream_df.columns)
            )
        return stream_df.writeStream.foreach(self.writer)

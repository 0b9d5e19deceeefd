"""Base classes and composable wrappers for sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tideline.storage import cached


class Sink(ABC):
    """Base class for streaming sinks."""

    @abstractmethod
    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that sends ``stream_df`` to this sink."""

    def read(self) -> DataFrame:
        """Return the current contents of the sink."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read back")


class BatchSink(Sink):
    """A sink that writes micro-batches via ``foreachBatch``, in any output mode."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. After a failure, the batch is replayed with the same ID."""

    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write)


class PerBatch(BatchSink):
    """Apply ``transform`` to each micro-batch before writing it to ``sink``.

    Any batch DataFrame operation is allowed. Set ``cache`` if the batch is read more than once.
    """

    def __init__(
        self,
        transform: Callable[[DataFrame], DataFrame],
        sink: BatchSink,
        cache: bool = False,
    ):
        self.transform = transform
        self.sink = sink
        self.cache = cache

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if self.cache else nullcontext():
            if self.cache:
                # Materialize the cache first, or concurrent readers would each compute the batch
                # and commit its state.
                batch_df.count()
            self.sink.write(self.transform(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.sink.read()


class FanOut(BatchSink):
    """Compute each batch once and write it to multiple sinks in order. Reads use the last sink.

    Writes are not atomic across sinks. If one fails, the restarted query retries all of them.
    """

    def __init__(self, *sinks: BatchSink, skip_empty: bool = True):
        self.sinks = sinks
        self.skip_empty = skip_empty

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() populates the cache in one parallel pass; isEmpty() would scan incrementally.
            if self.skip_empty and batch_df.count() == 0:
                return
            self._write_all(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.sinks[-1].read()

    def _write_all(self, batch_df: DataFrame, batch_id: int) -> None:
        for sink in self.sinks:
            sink.write(batch_df, batch_id)

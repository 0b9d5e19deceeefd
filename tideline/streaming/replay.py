"""Replay recorded input through a job, all at once or in its original arrival order.

Batch boundaries determine which rows a watermarked job drops and what each batch emits. A replay
reproduces those boundaries, for backfills and for testing a job against historical input.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tideline.sinks.batch_log import label_batches
from tideline.sources.streams import read_stream
from tideline.storage import Location, new_scratch_dir
from tideline.streaming.runner import StreamJob

# Stage enough files to use every core in each batch, while avoiding small files.
FILES_PER_CORE = 8
MIN_ROWS_PER_FILE = 16_000

POLL_SECONDS = 0.05


class ReplayRun:
    """Runs a job over ``streams`` whose input is already fully available.

    The job's ``output`` and ``checkpoint`` are new directories under ``spark.checkpoint.dir``.
    """

    def __init__(self, *streams: DataFrame):
        self.streams = streams
        self.folder = new_scratch_dir(streams[0].sparkSession)
        self.output = f"{self.folder}/output"
        self.checkpoint = f"{self.folder}/checkpoint"

    def declare(
        self, job: Callable[..., StreamJob], *tables: Any, **options: Any
    ) -> StreamJob:
        """Build a job from the streams and ``tables`` without starting it."""
        return job(*self.streams, *tables, self.output, self.checkpoint, **options)

    def run(
        self, job: Callable[..., StreamJob], *tables: Any, **options: Any
    ) -> StreamJob:
        """Build a job and replay all input through it."""
        return self.play(self.declare(job, *tables, **options))

    def play(self, job: StreamJob) -> StreamJob:
        """Run the job until all input is processed."""
        job.run()
        return job


class Replay(ReplayRun):
    """Replays input into source directories, one delivery at a time in ascending order.

    ``recordings`` are staged in a single pass, partitioned by ``delivery``, so landing a delivery
    is just a rename. Rows with the same delivery number land together, and the first delivery
    lands on construction. Use as a context manager: the staged data and checkpoint are deleted on
    exit, and the job's output is kept.

    Rows finalised by a delivery's watermark are emitted with the next delivery, which saves a
    batch. Set ``flush_each_run`` to emit them in the same run instead.
    """

    def __init__(self, *recordings: DataFrame, flush_each_run: bool = False):
        self.flush_each_run = flush_each_run
        self._spark = recordings[0].sparkSession
        self._work = Location(self._spark, new_scratch_dir(self._spark))
        self._staged, self._inbox = self._work / "staged", self._work / "inbox"
        streams = []
        for feed_id, recording in enumerate(recordings):
            source_dir = self._inbox / f"feed={feed_id}"
            source_dir.make_folder()
            streams.append(read_stream(self._spark, source_dir.path, recording.schema))
        super().__init__(*streams)
        self.checkpoint = f"{self._work.path}/checkpoint"
        self.waiting = self._stage(recordings)
        self._newest: int | None = None
        self._delivery_of_batch: dict[int, int | None] = {}
        self.land()

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._work.remove()

    def play(self, job: StreamJob) -> StreamJob:
        """Run the job once per delivery, resuming from the previous run's checkpoint."""
        self.step(job)
        return self.play_rest(job)

    def play_rest(self, job: StreamJob) -> StreamJob:
        """Land the pending deliveries one at a time, running the job after each."""
        while self.waiting:
            self.land()
            self.step(job)
        return job

    def play_live(self, job: StreamJob) -> StreamJob:
        """Run the job once on its processing-time trigger, landing a delivery after each batch."""
        query = job.start(live=True)
        try:
            for batch_id in range(len(self.waiting)):
                while query.isActive and not self._commit(batch_id).exists():
                    time.sleep(POLL_SECONDS)
                self.land()
            query.processAllAvailable()
        finally:
            query.stop()
        return job

    def land(self, num_deliveries: int = 1) -> None:
        """Move up to ``num_deliveries`` pending deliveries into the source directories."""
        deliveries, self.waiting = (
            self.waiting[:num_deliveries],
            self.waiting[num_deliveries:],
        )
        for delivery, feed_id in product(deliveries, range(len(self.streams))):
            partition_path = f"feed={feed_id}/part={delivery}"
            if (staged_dir := self._staged / partition_path).exists():
                staged_dir.move_to(self._inbox / partition_path)
        self._newest = max(deliveries, default=self._newest)

    def land_rest(self) -> None:
        """Land all pending deliveries at once, simulating a backlog after downtime."""
        self.land(len(self.waiting))

    def step(self, job: StreamJob) -> None:
        """Run the job until all input landed so far is processed."""
        flush = job.mode == "append" and (self.flush_each_run or not self.waiting)
        for report in job.run(flush=flush):
            self._delivery_of_batch[report.batch_id] = self._newest

    def repeat_last_batch(self, job: StreamJob) -> None:
        """Reprocess the last batch, simulating a crash between write and commit."""
        if self._delivery_of_batch:
            self._commit(max(self._delivery_of_batch)).remove()
            self.step(job)

    def with_delivery(self, log_df: DataFrame) -> DataFrame:
        """Add a ``delivery`` column with the latest delivery landed as of each ``batch_id``."""
        deliveries = [
            delivery for _, delivery in sorted(self._delivery_of_batch.items())
        ]
        return label_batches(log_df, "delivery", deliveries)

    def _stage(self, recordings: Sequence[DataFrame]) -> list[int]:
        feed_dfs = [
            recording.withColumns({"feed": lit(feed_id), "part": col("delivery")})
            for feed_id, recording in enumerate(recordings)
        ]
        df = reduce(DataFrame.unionByName, feed_dfs)
        target_file_count = FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        rows_per_file = max(MIN_ROWS_PER_FILE, df.count() // target_file_count)
        writer = df.write.partitionBy("feed", "part").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(self._staged.path)
        return sorted(
            {int(path.rpartition("=")[2]) for path in self._staged.find("*/part=*")}
        )

    def _commit(self, batch_id: int) -> Location:
        return Location(self._spark, f"{self.checkpoint}/commits/{batch_id}")

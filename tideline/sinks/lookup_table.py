"""A lookup table maintained by a stream of updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tideline.operators.lookups import filter_by_keys
from tideline.sinks.base import BatchSink
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.keyed_table import KeyedTable


class LookupTable(BatchSink):
    """A table seeded from ``initial``, where the latest update for a key replaces all its rows.

    Updates have the columns of ``initial`` plus the ``newest_by`` ordering columns, so a
    late-arriving update does not overwrite a newer one. Keys without updates, including duplicate
    and null keys, keep their initial rows, with nulls in the ``newest_by`` columns.
    """

    def __init__(
        self,
        initial: DataFrame,
        updates_df: DataFrame,
        path: str,
        key: str,
        newest_by: Sequence[str],
    ):
        self.key = key
        self.report_columns = [
            *newest_by,
            *(name for name in initial.columns if name != key),
        ]
        self.newest = KeyedTable.of(
            self._newest(updates_df), f"{path}/newest", key, merge=F.max
        )
        self.initial = BatchLog.of(initial, f"{path}/initial")
        if not self.initial.batch_ids():
            self.initial.write(initial, 0)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.newest.write(self._newest(batch_df), batch_id)

    def read(
        self, before_batch: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table or its state before ``before_batch``. ``only`` filters by key."""
        updated_df = self.newest.read(before_batch, only).select(self.key, "report.*")
        initial_df = self.initial.read().drop("batch_id")
        if only is not None:
            initial_df = filter_by_keys(initial_df, only.select(self.key))
        unchanged_df = initial_df.join(updated_df, self.key, "left_anti")
        return unchanged_df.unionByName(updated_df, allowMissingColumns=True)

    def _newest(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy(self.key).agg(
            F.max(struct(*self.report_columns)).alias("report")
        )

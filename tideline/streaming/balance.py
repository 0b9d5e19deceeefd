"""Streaming joins that salt hot keys as they appear, not only on the first start.

A job profiles key skew in its new input before each start, and periodically while running live.
When a key's load outgrows its salt buckets, the join is replanned with more buckets. How this is
done depends on the join state held in the old buckets, so there is one class for each case.
The salting plan is persisted in the job's checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tideline.functions.columns import Keys, column, normalize_keys
from tideline.operators.joins import (
    DUPLICATE_COL_PREFIX,
    join_streams,
    stored_time_bucket,
)
from tideline.operators.skew import (
    LEFT_LANE,
    RIGHT_LANE,
    HotKeys,
    KeyLoads,
    allocate_salts,
    lookup_by_key,
    serialize_key,
    measure_key_loads,
    tag_keys_by_input,
)
from tideline.sinks.base import BatchSink
from tideline.sources.state import has_state, read_join_state
from tideline.sources.streams import read_stream
from tideline.storage import Location
from tideline.streaming.runner import write_stream

# Re-salt a key only when its load grows by more than this factor, to keep replanning rare.
LOAD_GROWTH_FACTOR = 2

_SIDES = "left", "right"
_GENERATION = "_generation"


class KeyLoadUpdate(NamedTuple):
    """Updated loads for some keys, effective from epoch ``since``, or for all epochs if None."""

    since: int | None
    loads: KeyLoads


class AdaptiveSaltedJoin:
    """A stateless join, such as a stream-static join, whose salt buckets can change at any time.

    ``build_join`` builds the joined stream from this object's salt buckets. The result is exposed
    as ``stream``.
    """

    def __init__(
        self,
        inputs: Sequence[DataFrame],
        keys: Keys,
        checkpoint: str,
        build_join: Callable[[Self], DataFrame],
    ):
        self.inputs = inputs
        self.keys = normalize_keys(keys)
        self.checkpoint = checkpoint
        self._spark = inputs[0].sparkSession
        self._folder = Location(self._spark, f"{checkpoint}/lanes")
        self._folder.make_folder()
        self._version = len(self._folder.find("*/_lanes.json"))
        saved_updates = (
            (self._folder / f"{self._version}/_lanes.json").read_json()
            if self._version
            else []
        )
        self._widenings = [KeyLoadUpdate(*update) for update in saved_updates]
        self._profile = _HotKeyProfiler(len(inputs))
        self._steps = [build_join]
        self.stream = build_join(self)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation after the join, and reapply it whenever the join is replanned."""
        self._steps.append(transform)
        self.stream = transform(self.stream)
        return self

    def hot_keys(self, side: int = 0) -> HotKeys:
        """Return the latest salt bucket count for each of an input's hot keys."""
        return {
            key: n for key, n in allocate_salts(self._loads(), side).items() if n > 1
        }

    def lanes(self, side: int) -> SaltBucketsByEpoch:
        """Return an input's salt bucket counts for every epoch."""
        return SaltBucketsByEpoch(
            self.keys,
            [(u.since, allocate_salts(u.loads, side)) for u in self._widenings],
        )

    def is_outgrown(self) -> bool:
        """Profile the input since the last call and return whether any key needs more salt buckets."""
        keys_df = tag_keys_by_input(self.inputs, self.keys)
        write_stream(
            keys_df, self._profile, f"{self.checkpoint}/key_profile"
        ).awaitTermination()
        return bool(self._outgrown())

    def rebalance(self) -> DataFrame:
        """Return the stream, re-salted as needed for pending input. The job must not be running."""
        if self.is_outgrown():
            staging_dir = Location(
                self._spark, f"{self.checkpoint}/draft-{uuid.uuid4().hex}"
            )
            updates = self._widen(self._outgrown(), staging_dir)
            (staging_dir / "_lanes.json").write_json(updates)
            staging_dir.move_to(self._folder / str(self._version + 1))
            self._version, self._widenings = self._version + 1, updates
            self.stream = reduce(lambda acc, step: step(acc), self._steps, self)
        self._profile.peaks.clear()
        return self.stream

    def _widen(self, loads: KeyLoads, staging_dir: Location) -> list[KeyLoadUpdate]:
        return [KeyLoadUpdate(None, self._loads() | loads)]

    def _loads(self) -> KeyLoads:
        return {
            key: loads
            for update in self._widenings
            for key, loads in update.loads.items()
        }

    def _outgrown(self) -> KeyLoads:
        planned_loads, overloaded_keys = self._loads(), {}
        for key, peaks in self._profile.peaks.items():
            baseline = planned_loads.get(key, [1.0] * len(peaks))
            if any(
                peak > LOAD_GROWTH_FACTOR * load for peak, load in zip(peaks, baseline)
            ):
                overloaded_keys[key] = list(map(max, peaks, baseline))
        return overloaded_keys

    def _stored(self, side: int, keys: Sequence[str]) -> DataFrame:
        state_df = read_join_state(self._spark, self.checkpoint, _SIDES[side])
        state_df = state_df.toDF(
            *(name.removeprefix(DUPLICATE_COL_PREFIX) for name in state_df.columns)
        )
        return state_df.where(serialize_key(self.keys).isin(*keys))


class AdaptiveSaltedIntervalJoin(AdaptiveSaltedJoin):
    """An adaptively salted ``interval_join`` that uses its time buckets as epochs.

    New salt buckets take effect after the last time bucket in which the key has state, so buffered
    rows stay co-partitioned with their future matches. Keys without state release their previous
    salt buckets.
    """

    def _widen(self, loads: KeyLoads, staging_dir: Location) -> list[KeyLoadUpdate]:
        latest_epochs = self._newest_slices([*self._loads(), *loads])
        active_updates = [
            KeyLoadUpdate(since, active_loads)
            for since, previous_loads in self._widenings
            if (
                active_loads := {
                    key: load
                    for key, load in previous_loads.items()
                    if key in latest_epochs
                }
            )
        ]
        loads_by_epoch: dict[int | None, KeyLoads] = {}
        for key, load in loads.items():
            loads_by_epoch.setdefault(
                latest_epochs[key] + 1 if key in latest_epochs else None, {}
            )[key] = load
        return [*active_updates, *map(KeyLoadUpdate._make, loads_by_epoch.items())]

    def _newest_slices(self, keys: list[str]) -> dict[str, int]:
        if not has_state(self._spark, self.checkpoint):
            return {}
        columns = serialize_key(self.keys).alias("key"), stored_time_bucket().alias(
            "slice"
        )
        left_df, right_df = (
            self._stored(side, keys).select(*columns) for side in range(2)
        )
        return dict(left_df.union(right_df).groupBy("key").max("slice").collect())


class AdaptiveSaltedUnboundedJoin(AdaptiveSaltedJoin):
    """An adaptively salted ``join_streams`` with unbounded state. Epochs are salting generations.

    When a key is re-salted, its buffered rows are replayed and redistributed across the new salt
    buckets. Replayed rows have a null event time so that the watermark does not drop them, and
    matches between two replayed rows are filtered out to avoid duplicates. ``times`` names each
    input's event-time column, which must not be null, and ``prepare`` may add watermarks.
    """

    def __init__(
        self,
        inputs: Sequence[DataFrame],
        keys: Keys,
        checkpoint: str,
        times: Sequence[str],
        prepare: Callable[[Sequence[DataFrame]], Sequence[DataFrame]] = tuple,
    ):
        self._times = times
        self._prepare = prepare
        super().__init__(inputs, keys, checkpoint, AdaptiveSaltedUnboundedJoin._join)

    def _join(self) -> DataFrame:
        input_dfs = self._prepare([self._with_resent_rows(side) for side in range(2)])
        latest_generations = {
            key: since for since, loads in self._widenings for key in loads
        }
        generation = coalesce(
            _GENERATION, lookup_by_key(self.keys, latest_generations), lit(0)
        )
        input_dfs = [df.withColumn(_GENERATION, generation) for df in input_dfs]
        salt_counts = [self.lanes(side)(F.col(_GENERATION)) for side in range(2)]
        joined_df = join_streams(*input_dfs, [*self.keys, _GENERATION], *salt_counts)
        replayed_cols = [_replayed_column_name(col) for col in self._times]
        restored_times = {
            col: coalesce(column(col), column(_replayed_column_name(col)))
            for col in self._times
        }
        new_matches_df = joined_df.where(
            column(replayed_cols[0]).isNull() | column(replayed_cols[1]).isNull()
        )
        return new_matches_df.withColumns(restored_times).drop(
            _GENERATION, *replayed_cols
        )

    def _with_resent_rows(self, side: int) -> DataFrame:
        input_df = self.inputs[side]
        schema = self._as_resent(input_df, side, 0).schema.toNullable()
        replayed_df = read_stream(
            self._spark, f"{self._folder.path}/*/{_SIDES[side]}", schema
        )
        return input_df.unionByName(replayed_df, allowMissingColumns=True)

    def _as_resent(self, df: DataFrame, side: int, generation: int) -> DataFrame:
        time_col = self._times[side]
        renamed_df = df.withColumnRenamed(time_col, _replayed_column_name(time_col))
        return renamed_df.withColumn(_GENERATION, lit(generation))

    def _widen(self, loads: KeyLoads, staging_dir: Location) -> list[KeyLoadUpdate]:
        generation = self._version + 1
        if has_state(self._spark, self.checkpoint):
            for side, replica_col in enumerate([RIGHT_LANE, LEFT_LANE]):
                state_df = self._stored(side, list(loads)).where(
                    F.col(replica_col) == 0
                )
                originals_df = state_df.where(
                    column(_replayed_column_name(self._times[side])).isNull()
                )
                input_df = originals_df.select(*map(column, self.inputs[side].columns))
                replayed_df = self._as_resent(input_df, side, generation)
                replayed_df.write.parquet(f"{staging_dir.path}/{_SIDES[side]}")
        return [*self._widenings, KeyLoadUpdate(generation, loads)]


@dataclass(frozen=True)
class SaltBucketsByEpoch:
    """Maps a row's key and epoch to its salt bucket count. Falsy if every key has one bucket."""

    keys: Keys
    since_and_lanes: list[tuple[int | None, HotKeys]]

    def __bool__(self) -> bool:
        return any(
            count > 1
            for _, salt_counts in self.since_and_lanes
            for count in salt_counts.values()
        )

    def __call__(self, epoch: Column) -> Column:
        newest_first = [
            when(
                lit(True) if since is None else epoch >= since,
                lookup_by_key(self.keys, salt_counts),
            )
            for since, salt_counts in reversed(self.since_and_lanes)
        ]
        return coalesce(*newest_first, lit(1))


class _HotKeyProfiler(BatchSink):
    """Tracks each hot key's peak per-batch load on each input."""

    def __init__(self, inputs: int):
        self.inputs = inputs
        self.peaks: KeyLoads = {}

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        for key, loads in measure_key_loads(batch_df, self.inputs).items():
            self.peaks[key] = list(map(max, loads, self.peaks.get(key, loads)))


def _replayed_column_name(time_col: str) -> str:
    return f"_resent_{time_col}"

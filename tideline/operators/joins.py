"""Stream-stream joins.

Non-key column names must differ between the two sides. Time columns must be of type ``timestamp``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tideline.functions.columns import Keys, all_of, column, normalize_keys
from tideline.functions.times import floor_div, duration_to_micros, add_duration
from tideline.operators.skew import LEFT_LANE, RIGHT_LANE, HotKeys, salt_count, spread

# Default upper bound on the time from a left row to a matching right row.
MAX_RESPONSE_TIME = "1 minute"

# Time bucket length as a multiple of the join range. At 4, one in four right rows is replicated
# into two buckets.
RANGES_PER_TIME_BUCKET = 4

# Before ``settle_matches``: null for a matched pair, else (number, of), the replica ID and count.
REPLICA_COL = "_copy"

# Prefix for the right side's join columns in an interval join's state.
DUPLICATE_COL_PREFIX = "_twin_"

# Hot keys, or a function that maps a time bucket to a row's salt count in that bucket.
TimeBucketSalts = HotKeys | Callable[[Column], Column]


def join_streams(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Inner join two streams by key, with no time constraint. Use append mode.

    Both sides stay in state indefinitely. Watermarks on the inputs drop late rows but do not
    evict state; use ``interval_join`` for that.
    """
    keys = normalize_keys(on)
    left, right, salt_cols = spread(left, right, keys, hot_left, hot_right)
    return left.join(right, keys + salt_cols).drop(*salt_cols)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    left_time: str,
    right_time: str,
    lower: str = "0 seconds",
    upper: str = MAX_RESPONSE_TIME,
    how: str = "left",
    hot_left: TimeBucketSalts | None = None,
    hot_right: TimeBucketSalts | None = None,
    settle_later: bool = False,
) -> DataFrame:
    """Join rows with equal keys and ``left_time + lower <= right_time <= left_time + upper``.

    With watermarks on both sides, a row is evicted once it can no longer match. A ``"left"`` or
    ``"full"`` join then emits it null-padded if it is unmatched; Spark requires watermarks for
    these joins. Rows with null keys never match, but still advance the watermark.

    Rows are joined on time bucket and salt as well as key, to avoid scanning all buffered rows of
    a key. This replicates some rows, and each replica tracks only its own matches. A streaming
    full join, or a streaming left join with ``hot_right``, must therefore set ``settle_later``
    and pass each micro-batch through ``settle_matches``.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"how must be 'inner', 'left' or 'full', not {how!r}")
    keys = normalize_keys(on)
    join_range = _JoinRange(left_time, right_time, lower, upper)
    payload = [
        column(name) for name in left.columns + right.columns if name not in keys
    ]

    def get_salt_count(time_bucket: Column, hot: TimeBucketSalts | None) -> Column:
        return hot(time_bucket) if callable(hot) else salt_count(keys, hot)

    # Plain equality would let Spark filter out null keys before they reach the watermark. Compare
    # keys null-safely instead, and give null-key left rows odd slots, which no right row has.
    left = left.withColumn(
        "_slot", 2 * join_range.left_slice() + (~_has_non_null_key(keys)).cast("int")
    )
    right = right.withColumn("_slot", explode(join_range.right_slices()))
    right = right.withColumn("_slot", 2 * col("_slot"))
    salt_counts = [
        None if h is None else get_salt_count(stored_time_bucket(), h)
        for h in (hot_left, hot_right)
    ]
    left, right, salt_cols = spread(left, right, keys, *salt_counts)

    right_aliases = {
        name: f"{DUPLICATE_COL_PREFIX}{name}" for name in [*keys, *salt_cols, "_slot"]
    }
    keys_match = all_of(
        column(name).eqNullSafe(column(alias)) for name, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), keys_match & join_range.holds(), how
    )
    unmatched_side = when(isnull(right_aliases["_slot"]), "left").when(
        isnull("_slot"), "right"
    )
    coalesced_keys = [
        coalesce(column(name), column(alias)).alias(name)
        for name, alias in right_aliases.items()
    ]
    joined = joined.select(*coalesced_keys, *payload, unmatched_side.alias("_alone"))

    if how == "full" or (how == "left" and hot_right):
        if left.isStreaming and not settle_later:
            raise ValueError(f"this {how} join of streams needs settle_later")

        def build_replica_info(
            buckets: Column, salt_col: str, hot: TimeBucketSalts | None
        ) -> Column:
            """Return the replica ID and count: one replica per salt in each of up to two buckets."""
            replica_id = (
                stored_time_bucket()
                - buckets[0]
                + (2 * col(salt_col) if salt_col in salt_cols else 0)
            )
            replica_count = aggregate(
                buckets, lit(0), lambda acc, bucket: acc + get_salt_count(bucket, hot)
            )
            return struct(replica_id.alias("number"), replica_count.alias("of"))

        left_replica = build_replica_info(
            array(join_range.left_slice()), RIGHT_LANE, hot_right
        )
        right_replica = build_replica_info(
            join_range.right_slices(), LEFT_LANE, hot_left
        )
        side = col("_alone")
        payload.append(
            when(side == "left", left_replica)
            .when(side == "right", right_replica)
            .alias(REPLICA_COL)
        )

    joined = joined.select(*map(column, keys), *payload)
    return joined if settle_later else settle_matches(joined)


def stored_time_bucket() -> Column:
    """Return the time bucket under which ``interval_join`` stores a row."""
    return floor_div(col("_slot"), 2)


def settle_matches(batch: DataFrame) -> DataFrame:
    """Finalize an ``interval_join``: emit a row as unmatched only if none of its replicas matched.

    Replicas share an event time, so they are evicted from state in the same micro-batch. The
    batch is read more than once and should be cached.
    """
    if REPLICA_COL not in batch.columns:
        return batch
    replica_id = col(f"{REPLICA_COL}.number")
    replica_count = col(f"{REPLICA_COL}.of")
    row = struct(*map(column, batch.drop(REPLICA_COL).columns)).alias("row")
    replicas = batch.where(replica_count > 1).select(row, REPLICA_COL)
    match_status = replicas.groupBy("row").agg(
        (count_distinct(replica_id) == F.max(replica_count)).alias("alone")
    )
    unmatched = replicas.where(replica_id == 0).join(
        match_status.where("alone"), "row", "left_semi"
    )
    return (
        batch.where(replica_count.isNull() | (replica_count == 1))
        .drop(REPLICA_COL)
        .union(unmatched.select("row.*"))
    )


def join_fanout(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Count each side's rows and the resulting pairs per join key, without running the join."""
    keys = normalize_keys(on)
    tagged = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    counts = tagged.groupBy(*keys).agg(
        count_if("_left").alias("left_records"),
        count_if(~col("_left")).alias("right_records"),
    )
    pair_count = when(
        _has_non_null_key(keys), col("left_records") * col("right_records")
    ).otherwise(0)
    return counts.withColumn("pairs", pair_count)


@dataclass(frozen=True)
class _JoinRange:
    """The time range condition of an interval join, and the time buckets for each side."""

    left_time: str
    right_time: str
    lower: str
    upper: str

    def __post_init__(self) -> None:
        if duration_to_micros(self.lower) > duration_to_micros(self.upper):
            raise ValueError(f"the range from {self.lower} to {self.upper} is empty")

    def holds(self) -> Column:
        start = add_duration(self.left_time, self.lower)
        end = add_duration(self.left_time, self.upper)
        return column(self.right_time).between(start, end)

    def left_slice(self) -> Column:
        return self._slice(self.left_time, 0)

    def right_slices(self) -> Column:
        return sequence(
            self._slice(self.right_time, duration_to_micros(self.upper)),
            self._slice(self.right_time, duration_to_micros(self.lower)),
        )

    def _slice(self, time_col: str, offset_micros: int) -> Column:
        bucket_micros = RANGES_PER_TIME_BUCKET * max(
            1, duration_to_micros(self.upper) - duration_to_micros(self.lower)
        )
        return floor_div(
            coalesce(unix_micros(column(time_col)), lit(0)) - offset_micros,
            bucket_micros,
        )


def _has_non_null_key(keys: list[str]) -> Column:
    return all_of(column(key).isNotNull() for key in keys)

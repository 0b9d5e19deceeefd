"""Stream-stream join jobs.

Watermarked joins use the minimum of the two input watermarks and drop records at or behind it.
Hot keys in either input are salted as they are detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from tideline.functions.columns import Keys, normalize_keys
from tideline.functions.times import duration_to_micros, period_start, to_utc_ntz
from tideline.functions.windows import WINDOW_SIZE
from tideline.jobs.feeds import LEFT_DELAY, RIGHT_DELAY, left_records, right_records
from tideline.operators.joins import (
    MAX_RESPONSE_TIME,
    REPLICA_COL,
    interval_join,
    join_fanout,
    settle_matches,
)
from tideline.operators.lookups import enrich
from tideline.operators.messages import to_messages
from tideline.operators.ordered import asof_join
from tideline.operators.skew import RIGHT_LANE
from tideline.sinks.base import BatchSink, FanOut, PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSink
from tideline.sinks.topics import ProducerConfig, open_topic
from tideline.sources.state import has_state, read_join_state
from tideline.sources.tables import to_struct_type, empty_table
from tideline.streaming.balance import (
    AdaptiveSaltedUnboundedJoin,
    AdaptiveSaltedIntervalJoin,
)
from tideline.streaming.event_times import with_persistent_event_time
from tideline.streaming.runner import StreamJob
from tideline.streaming.watermarks import (
    PeriodSummaries,
    SideTable,
    results_of,
    union_with_inputs,
)

JoinInputs = tuple[DataFrame, DataFrame]

EVENT_TIME_COLUMNS = "timestamp1", "timestamp2"
LEFT_RECORD_SCHEMA = "left_id BIGINT, name STRING, sex STRING, timestamp1 TIMESTAMP_LTZ"


@dataclass(frozen=True)
class WatermarkDelays:
    """Allowed lateness for the left and right inputs."""

    left_delay: str = LEFT_DELAY
    right_delay: str = RIGHT_DELAY


@dataclass(frozen=True)
class JoinTiming(WatermarkDelays):
    """Watermark delays and the maximum time from a left record to a matching right record."""

    within: str = MAX_RESPONSE_TIME


def join_feeds(
    left: DataFrame, right: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Join two feeds on ``name`` and log each pair once, when its second record arrives.

    No records are dropped and state is never evicted. Use ``measure_join`` to assess the cost.
    """
    join = AdaptiveSaltedUnboundedJoin(
        _parse_join_inputs(left, right), "name", checkpoint, EVENT_TIME_COLUMNS
    )
    return StreamJob(
        join.stream, BatchLog.of(join.stream, output), checkpoint, balancer=join
    )


def join_timely_feeds(
    left: DataFrame,
    right: DataFrame,
    output: str,
    checkpoint: str,
    delays: WatermarkDelays = WatermarkDelays(),
) -> StreamJob:
    """Join two feeds on ``name`` and log the pairs, dropping records behind the watermark.

    Records that arrive on time are never evicted and match regardless of event-time distance.
    """
    apply_watermarks = partial(
        _with_watermarks, times=EVENT_TIME_COLUMNS, delays=delays, checkpoint=checkpoint
    )
    join = AdaptiveSaltedUnboundedJoin(
        _parse_join_inputs(left, right),
        "name",
        checkpoint,
        EVENT_TIME_COLUMNS,
        apply_watermarks,
    )
    return StreamJob(
        join.stream, BatchLog.of(join.stream, output), checkpoint, balancer=join
    )


def log_answers(
    left: DataFrame,
    right: DataFrame,
    output: str,
    checkpoint: str,
    how: str = "left",
    timing: JoinTiming = JoinTiming(),
) -> StreamJob:
    """Interval-join left records to subsequent right records on ``name`` and log the results.

    An inner join logs only matched pairs. A left join also logs unmatched left records once a
    match is no longer possible, and a full join adds unmatched right records.
    """
    join = _build_interval_join(
        _parse_join_inputs(left, right), how, timing, checkpoint
    )
    return StreamJob(
        join.stream,
        _reconciled_log_sink(join.stream, output),
        checkpoint,
        balancer=join,
    )


def audit_answers(
    left: DataFrame,
    right: DataFrame,
    output: str,
    checkpoint: str,
    how: str = "left",
    timing: JoinTiming = JoinTiming(),
) -> StreamJob:
    """Run ``log_answers`` with a side output for records dropped as late.

    Join results go to ``<output>/answers`` and dropped records to ``<output>/late``.
    """

    def tag_side(records: DataFrame, side: str, time_col: str) -> DataFrame:
        event_time = col(time_col).alias("event_time")
        return records.select(
            lit(side).alias("side"), "line_id", "delivery", "name", event_time
        )

    def select_late(records: DataFrame, watermark: Column) -> DataFrame:
        return records.withColumn("watermark", watermark).where(
            "event_time <= watermark"
        )

    tagged_left = tag_side(left_records(left, report=False), "left", "timestamp1")
    records = tagged_left.union(
        tag_side(right_records(right, report=False), "right", "timestamp2")
    )
    join = _build_interval_join(
        _parse_join_inputs(left, right), how, timing, checkpoint
    )
    results_sink = PerBatch(
        results_of, _reconciled_log_sink(join.stream, f"{output}/answers")
    )
    sink = FanOut(
        results_sink, SideTable(records, select_late, f"{output}/late", checkpoint)
    )
    join.then(lambda matches: union_with_inputs(matches, records))
    return StreamJob(join.stream, sink, checkpoint, balancer=join)


def publish_unanswered_alerts(
    left: DataFrame,
    right: DataFrame,
    output: str,
    checkpoint: str,
    brokers: str | None = None,
    topic: str = "unanswered_alerts",
    producer: ProducerConfig = None,
    timing: JoinTiming = JoinTiming(),
) -> StreamJob:
    """Publish name,time,count alerts for left records that expire without a match."""

    def build_alerts(matches: DataFrame) -> DataFrame:
        unmatched_counts = (
            matches.where("timestamp2 IS NULL").groupBy("name", "timestamp1").count()
        )
        truncated_time = to_utc_ntz(period_start("timestamp1", "1 second")).cast(
            "string"
        )
        formatted_time = format_string(
            "%s.%06d", truncated_time, pmod(unix_micros("timestamp1"), 10**6)
        )
        return to_messages(unmatched_counts, ["name", formatted_time, "count"])

    join = _build_interval_join(
        _parse_join_inputs(left, right), "left", timing, checkpoint
    )
    topic_sink = open_topic(left.sparkSession, brokers, topic, output, producer)
    return StreamJob(
        join.stream,
        _ReconcilingSink(PerBatch(build_alerts, topic_sink)),
        checkpoint,
        balancer=join,
    )


def list_waiting_records(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the left records that ``log_answers`` keeps in state because they may still match."""
    if not has_state(spark, checkpoint):
        return empty_table(spark, LEFT_RECORD_SCHEMA)
    first_replicas = read_join_state(spark, checkpoint, "left").where(
        col(RIGHT_LANE) == 0
    )
    return first_replicas.select(*to_struct_type(LEFT_RECORD_SCHEMA).names)


def find_age_conflicts(
    left: DataFrame,
    right: DataFrame,
    people: DataFrame,
    output: str,
    checkpoint: str,
    timing: JoinTiming = JoinTiming(),
) -> StreamJob:
    """Write matches whose reported age differs from an age in the lookup table for that name."""
    age_lookup = (
        people.select("name", col("age").alias("listed_age")).dropna().distinct()
    )
    join = _build_interval_join(
        _parse_join_inputs(left, right), "inner", timing, checkpoint
    )

    def select_conflicts(pairs: DataFrame) -> DataFrame:
        return (
            enrich(
                pairs,
                age_lookup,
                "name",
                hot_keys={**join.hot_keys(1), **join.hot_keys(0)},
            )
            .withColumnRenamed("age", "reported_age")
            .where(col("reported_age") != col("listed_age"))
            .select("left_id", "right_id", "name", "sex", "reported_age", "listed_age")
        )

    join.then(select_conflicts)
    return StreamJob(
        join.stream, FileSink.of(join.stream, output), checkpoint, balancer=join
    )


def summarise_answers(
    left: DataFrame,
    right: DataFrame,
    output: str,
    checkpoint: str,
    period: str = WINDOW_SIZE,
    timing: JoinTiming = JoinTiming(),
) -> StreamJob:
    """Write the pair count, unmatched count and mean response time for each closed period."""

    def aggregate_batch(matches: DataFrame) -> DataFrame:
        response_micros = (unix_micros("timestamp2") - unix_micros("timestamp1")).cast(
            "double"
        )
        return matches.groupBy(
            period_start("timestamp1", period).alias("window_start")
        ).agg(
            count(response_micros).alias("pairs"),
            count_if(response_micros.isNull()).alias("unanswered"),
            F.sum(response_micros).alias("wait"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start").agg(
            F.sum("pairs").alias("pairs"),
            F.sum("unanswered").alias("unanswered"),
            (try_divide(F.sum("wait"), F.sum("pairs")) / 1e6).alias(
                "mean_wait_seconds"
            ),
        )

    join = _build_interval_join(
        _parse_join_inputs(left, right), "left", timing, checkpoint
    )
    partials = aggregate_batch(join.stream)
    max_response_micros = duration_to_micros(timing.within)
    summary_sink = PeriodSummaries(
        partials,
        "window_start",
        period,
        merge_partials,
        output,
        checkpoint,
        wait_micros=max_response_micros + 1,
    )
    return StreamJob(
        join.stream,
        _ReconcilingSink(PerBatch(aggregate_batch, summary_sink)),
        checkpoint,
        balancer=join,
    )


def match_clicks_to_purchases(
    events: DataFrame,
    output: str,
    checkpoint: str,
    purchases: DataFrame | None = None,
    keys: Keys = "user_id",
    click_time: str = "ts",
    purchase_time: str = "ts",
    timing: JoinTiming = JoinTiming(within="6 hours"),
) -> StreamJob:
    """Left-join each click to the same user's subsequent purchases and log the results.

    Purchases are read from ``events`` unless a separate ``purchases`` stream is given.
    """

    def select_events(df: DataFrame, event_type: str, time_col: str) -> DataFrame:
        df = df.where((col("event_type") == event_type) & col(time_col).isNotNull())
        event_cols = col("event_id").alias(f"{event_type}_id"), col(time_col).alias(
            f"{event_type}_ts"
        )
        return df.select(*normalize_keys(keys), *event_cols)

    sides = (
        select_events(events, "click", click_time),
        select_events(
            events if purchases is None else purchases, "purchase", purchase_time
        ),
    )
    join = _build_interval_join(
        sides, "left", timing, checkpoint, keys, ("click_ts", "purchase_ts")
    )
    return StreamJob(
        join.stream,
        _reconciled_log_sink(join.stream, output),
        checkpoint,
        balancer=join,
    )


def measure_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the number of state rows and output pairs per name for an unbounded join."""
    return join_fanout(*_parse_join_inputs(left, right), "name")


def compare_answer_times(
    left: DataFrame,
    right: DataFrame,
    seconds: Sequence[int] = (0, 10, 30, 60, 120, 300, 600),
) -> DataFrame:
    """Count the left records matched within each time threshold, to help choose a join interval.

    Only the first match for each record is looked up, which avoids generating all pairs.
    """

    def negate_time(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn(time_col, timestamp_micros(-unix_micros(time_col)))

    # Negating the timestamps turns the backward as-of join into a forward one.
    left, right = map(negate_time, _parse_join_inputs(left, right), EVENT_TIME_COLUMNS)
    first_matches = asof_join(
        left, right.drop("age"), "name", *EVENT_TIME_COLUMNS, tie_break="right_id"
    )
    response_micros = unix_micros("timestamp1") - unix_micros("timestamp2")

    def count_within(threshold_seconds: int) -> Column:
        matched_count = count_if(response_micros <= threshold_seconds * 10**6)
        return struct(
            lit(threshold_seconds).alias("within_seconds"),
            matched_count.alias("answered"),
            (count("*") - matched_count).alias("unanswered"),
        )

    outcomes = first_matches.agg(array(*map(count_within, seconds)).alias("outcomes"))
    return outcomes.select(inline("outcomes"))


def attach_latest_ages(left: DataFrame, right: DataFrame) -> DataFrame:
    """As-of join each left record to the latest age for its name, with no lookback limit."""
    left, right = _parse_join_inputs(left, right)
    joined = asof_join(
        left.drop("sex"), right, "name", *EVENT_TIME_COLUMNS, tie_break="right_id"
    )
    return joined.select(
        "left_id", "name", "timestamp1", "right_id", "age", "timestamp2"
    )


def _parse_join_inputs(left: DataFrame, right: DataFrame) -> JoinInputs:
    line_id = col("line_id")
    return (
        left_records(left).select(
            line_id.alias("left_id"), "name", "sex", "timestamp1"
        ),
        right_records(right).select(
            line_id.alias("right_id"), "name", "age", "timestamp2"
        ),
    )


def _with_watermarks(
    sides: JoinInputs, times: tuple[str, str], delays: WatermarkDelays, checkpoint: str
) -> JoinInputs:
    return (
        with_persistent_event_time(sides[0], times[0], delays.left_delay, checkpoint),
        with_persistent_event_time(sides[1], times[1], delays.right_delay, checkpoint),
    )


def _build_interval_join(
    sides: JoinInputs,
    how: str,
    timing: JoinTiming,
    checkpoint: str,
    keys: Keys = "name",
    times: tuple[str, str] = EVENT_TIME_COLUMNS,
) -> AdaptiveSaltedIntervalJoin:
    """Build a salted interval join whose output may still need its replicas reconciled."""

    def build_join(balancer: AdaptiveSaltedIntervalJoin) -> DataFrame:
        return interval_join(
            *_with_watermarks(sides, times, timing, checkpoint),
            keys,
            *times,
            upper=timing.within,
            how=how,
            hot_left=balancer.lanes(0),
            hot_right=balancer.lanes(1),
            settle_later=True,
        )

    return AdaptiveSaltedIntervalJoin(sides, keys, checkpoint, build_join)


def _reconciled_log_sink(matches: DataFrame, output: str) -> BatchSink:
    return _ReconcilingSink(BatchLog.of(matches.drop(REPLICA_COL), output))


class _ReconcilingSink(BatchSink):
    """Sink that reconciles interval join replicas, which exist only while there are hot keys."""

    def __init__(self, sink: BatchSink):
        self.sink = sink

    def write(self, batch: DataFrame, batch_id: int) -> None:
        PerBatch(settle_matches, self.sink, cache=REPLICA_COL in batch.columns).write(
            batch, batch_id
        )

    def read(self) -> DataFrame:
        return self.sink.read()

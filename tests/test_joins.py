"""Tests for stream-static and stream-stream joins."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    repeat,
    timestamp_seconds,
    unix_seconds,
)

from tests.support import at, to_multiset, emitted, get_physical_plan
from tideline.jobs import joins
from tideline.jobs.feeds import left_records, right_records
from tideline.jobs.lookups import log_records_with_ages
from tideline.operators.joins import interval_join, join_fanout, join_streams
from tideline.operators.lookups import enrich, fits_broadcast
from tideline.operators.skew import (
    RIGHT_LANE,
    allocate_salts,
    find_hot_keys,
    measure_key_loads,
    spread,
    tag_keys_by_input,
)
from tideline.sinks.batch_log import BatchLog
from tideline.sources.schemas import PEOPLE_SCHEMA
from tideline.sources.tables import static_table
from tideline.streaming.runner import StreamJob, write_stream
from tideline.streaming.settings import applied

# Left and right input records for each step, as (name, minute).
STEPS = [
    ([("a", 100), ("b", 100)], []),
    ([], [("a", 100), ("a", 101), ("a", 101.5)]),
    ([("x", 200)], []),
    ([], [("y", 200)]),
    ([], [("b", 100.5)]),
    ([], [("a", 201)]),
]
EXPECTED_MATCHES = [("a", 100, 100), ("a", 100, 101)]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def sides(spark):
    """Two join inputs with a hot key, null keys, null and tied timestamps, and duplicate rows."""
    rng = random.Random(3)

    def make_input(side):
        keys = ["hot"] * 4 + ["a", "b", "", None]
        seconds = [None, *range(-900, 900, 15)]
        rows = [(n, rng.choice(keys), rng.choice(seconds)) for n in range(120)]
        rows += rows[:20] * 2
        df = spark.createDataFrame(rows, f"{side}_id INT, key STRING, {side}_time INT")
        return df.withColumn(f"{side}_time", timestamp_seconds(f"{side}_time")).cache()

    return make_input("left"), make_input("right")


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
@pytest.mark.parametrize(
    ("how", "unknown"), [("inner", []), ("left", [("cy", "f", None)])]
)
def test_lookup_join(spark, inbox, output, checkpoint, settings, how, unknown):
    people_df = static_table(
        spark, [("ana", 20), ("ana", 21), ("bo", None), (None, 5)], PEOPLE_SCHEMA
    )
    inbox.send(*["ana,f"] * 90, "bo,m", "cy,f")
    with applied(spark, settings):
        job = log_records_with_ages(inbox.stream, people_df, output, checkpoint, how)
    matched = [("ana", "f", 20), ("ana", "f", 21)] * 90 + [("bo", "m", None)]
    assert emitted(job, "name", "sex", "age") == to_multiset(matched + unknown)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_in_large_lookup_table_is_salted(spark, inbox, output, checkpoint, how):
    lookup_rows = [("", age) for age in range(200)] + [("bo", 1)] + [(None, 2)] * 200
    inbox.send("", "", "bo", "cy", None)
    names_df = inbox.stream.select(col("value").alias("name"))
    enriched_df = enrich(
        names_df,
        static_table(spark, lookup_rows, PEOPLE_SCHEMA),
        "name",
        how,
        {"": 2},
        0,
    )
    job = StreamJob(enriched_df, BatchLog.of(enriched_df, output), checkpoint, "update")
    unmatched = [("cy", None), (None, None)] if how == "left" else []
    assert RIGHT_LANE in get_physical_plan(enriched_df)
    assert emitted(job) == to_multiset(lookup_rows[:200] * 2 + [("bo", 1)] + unmatched)


def test_broadcast_decision_uses_measured_table_size(spark, tmp_path, sides):
    compressible_df = spark.range(20_000).select(
        lit("k").alias("key"), repeat(lit("x"), 5000)
    )
    compressible_df.toDF("key", "text").write.parquet(str(tmp_path / "table"))
    small_on_disk_df = spark.read.parquet(str(tmp_path / "table"))
    assert not fits_broadcast(small_on_disk_df)
    assert "Broadcast" not in get_physical_plan(
        enrich(sides[0], small_on_disk_df, "key")
    )
    assert "BroadcastHashJoin" in get_physical_plan(enrich(*sides, "key"))


@pytest.mark.parametrize(
    ("job", "expected", "state_rows"),
    [
        (
            joins.join_feeds,
            {
                1: [*EXPECTED_MATCHES, ("a", 100, 101.5)],
                4: [("b", 100, 100.5)],
                5: [("a", 100, 201)],
            },
            9,
        ),
        (
            joins.join_timely_feeds,
            {1: [*EXPECTED_MATCHES, ("a", 100, 101.5)], 5: [("a", 100, 201)]},
            8,
        ),
        # Three records remain in state; y is stored twice because it is on a time bucket boundary.
        (joins.log_answers, {1: EXPECTED_MATCHES, 3: [("b", 100, None)]}, 4),
    ],
)
def test_stream_join_incremental_output_and_state_size(
    new_inbox, output, checkpoint, job, expected, state_rows
):
    left, right = new_inbox(), new_inbox()
    job = job(left.stream, right.stream, output, checkpoint)
    for step, (left_rows, right_rows) in enumerate(STEPS):
        left.send(*(f"{name},f,{at(minute)}" for name, minute in left_rows))
        right.send(*(f"{name},30,{at(minute)}" for name, minute in right_rows))
        pairs = [
            (name, at(t1), t2 and at(t2)) for name, t1, t2 in expected.get(step, [])
        ]
        assert emitted(job, "name", "timestamp1", "timestamp2") == to_multiset(
            pairs
        ), step
    left.send()
    assert job.run()[-1].state_rows == state_rows


def test_join_interval_in_days_ignores_dst_transition(new_inbox, output, checkpoint):
    left, right = new_inbox(), new_inbox()
    left.send(
        "a,f,2024-03-01 12:00:00", "b,f,2024-03-01 12:00:00", "c,f,2024-06-01 00:00:00"
    )
    right.send(
        "a,1,2024-03-31 12:00:00", "b,1,2024-03-31 12:00:01", "d,1,2024-06-01 00:00:00"
    )
    timing = joins.JoinTiming(within="30 days")
    job = joins.log_answers(
        left.stream, right.stream, output, checkpoint, timing=timing
    )
    assert emitted(job, "name", "age") == to_multiset([("a", 1), ("b", None)])


def test_unsupported_stream_joins_are_rejected(new_inbox, output, checkpoint):
    left = left_records(new_inbox().stream.select("value"))
    right = right_records(new_inbox().stream.select("value"))
    no_watermark_df = interval_join(left, right, "name", "timestamp1", "timestamp2")
    unbounded_df = join_streams(left, right, "name")
    for joined_df, mode in [(no_watermark_df, "append"), (unbounded_df, "update")]:
        with pytest.raises(AnalysisException):
            write_stream(joined_df, BatchLog.of(joined_df, output), checkpoint, mode)
    with pytest.raises(ValueError, match="settle_later"):
        interval_join(left, right, "name", "timestamp1", "timestamp2", how="full")


@pytest.mark.parametrize(
    ("lower", "upper", "hot_right"),
    [(0, 60, {"hot": 2, "a": 4}), (-45, 30, {}), (30, 30, {"": 3})],
)
@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_time_bucketing_and_salting_preserve_interval_join_results(
    sides, how, lower, upper, hot_right
):
    left, right = sides
    interval_args = "left_time", "right_time", f"{lower} seconds", f"{upper} seconds"
    joined_df = interval_join(
        left, right, "key", *interval_args, how, {"hot": 3, "": 2}, hot_right
    )

    lag_seconds = unix_seconds("right_time") - unix_seconds("left_time")
    expected_df = left.join(
        right, (left.key == right.key) & lag_seconds.between(lower, upper), how
    )
    expected_df = expected_df.select(
        coalesce(left.key, right.key), "left_id", "right_id"
    )
    assert to_multiset(joined_df, "key", "left_id", "right_id") == to_multiset(
        expected_df
    )


def test_salting_preserves_equi_join_results_and_fanout_predicts_row_count(sides):
    left, right = sides
    salted_df = join_streams(left, right, "key", {"hot": 3}, {"hot": 2, "b": 5})
    assert to_multiset(salted_df) == to_multiset(left.join(right, "key"))
    assert (
        join_fanout(left, right, "key").agg(F.sum("pairs")).first()[0]
        == salted_df.count()
    )


def test_hot_key_is_salted_without_replicating_other_keys(spark):
    skewed_df = spark.range(30_000, numPartitions=100).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    hot_keys = find_hot_keys(skewed_df, "key")
    salted_df, replicated_df, salt_cols = spread(
        skewed_df, spark.range(10).toDF("key"), "key", hot_keys
    )
    assert list(hot_keys) == ["0"]
    assert (
        salted_df.where("key = 0").select(*salt_cols).distinct().count()
        == hot_keys["0"]
        > 4
    )
    assert to_multiset(replicated_df, "key") == Counter(
        {(key,): 1 for key in range(1, 10)} | {(0,): hot_keys["0"]}
    )


def test_hot_key_on_both_sides_splits_salts_between_inputs(spark):
    skewed_df = spark.range(10_000).selectExpr("'hot' AS key")
    assert find_hot_keys(skewed_df, "key") == {"hot": 16}
    key_loads = measure_key_loads(
        tag_keys_by_input([skewed_df, skewed_df], "key"), inputs=2
    )
    assert allocate_salts(key_loads, 0) == allocate_salts(key_loads, 1) == {"hot": 4}


def test_existing_salts_are_preserved_when_new_hot_key_appears(
    new_inbox, output, checkpoint
):
    left, right = new_inbox(), new_inbox()
    left.send(*[f"ana,f,{at(0)}"] * 80)
    joins.join_feeds(left.stream, right.stream, output, checkpoint).run()
    left.send(*[f"bo,m,{at(0)}"] * 400)
    right.send(f"ana,30,{at(0)}")
    restarted_job = joins.join_feeds(left.stream, right.stream, output, checkpoint)

    assert emitted(restarted_job, "name") == Counter({("ana",): 80})
    assert list(restarted_job.balancer.hot_keys(0)) == ["ana", "bo"]
    assert restarted_job.balancer.hot_keys(1) == {}

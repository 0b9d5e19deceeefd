"""Test skew handling for keys that become hot after a join starts, using text input without line IDs."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import at, to_multiset
from tideline.jobs import joins
from tideline.jobs.lookups import log_records_with_ages
from tideline.operators import skew
from tideline.sources.schemas import PEOPLE_SCHEMA
from tideline.sources.state import read_join_state
from tideline.sources.tables import static_table
from tideline.streaming.settings import applied


@pytest.fixture
def feeds(new_text_inbox):
    return new_text_inbox(), new_text_inbox()


@pytest.fixture
def run(feeds, output, checkpoint):
    """Send lines to both feeds, then rebuild and run the job to simulate a scheduled run."""

    def send_and_run(job_factory, left_lines=(), right_lines=(), *tables, **options):
        for feed, lines in zip(feeds, (left_lines, right_lines)):
            if lines:
                feed.send(*lines)
        job = job_factory(
            *(feed.stream for feed in feeds), *tables, output, checkpoint, **options
        )
        job.run()
        return job

    return send_and_run


def assert_state_balanced(spark, checkpoint: str) -> None:
    state_df = read_join_state(spark, checkpoint, "left")
    assert max(to_multiset(state_df, skew.LEFT_LANE).values()) < 1500
    assert (
        sum(
            row_count > 1000
            for row_count in to_multiset(state_df, "partition_id").values()
        )
        >= 3
    )


@pytest.mark.parametrize("job", [joins.join_feeds, joins.join_timely_feeds])
def test_existing_state_migrates_to_new_salt_buckets(spark, run, checkpoint, job):
    run(job)
    run(job, [f"ana,old,{at(0)}", f"x,f,{at(50)}"], [f"ana,1,{at(0)}", f"y,1,{at(50)}"])
    run(job, [f"ana,new,{at(60 + n / 1000)}" for n in range(20_000)])
    assert_state_balanced(spark, checkpoint)
    joined_df = run(job, [], [f"ana,2,{at(90)}"]).result()
    assert to_multiset(joined_df, "sex", "age") == Counter(
        {("old", 1): 1, ("old", 2): 1, ("new", 1): 20_000, ("new", 2): 20_000}
    )
    assert to_multiset(
        joined_df.where("sex = 'old'"), "timestamp1", "timestamp2"
    ) == to_multiset([(at(0), at(0)), (at(0), at(90))])


def test_join_emits_pairs_exactly_once_across_two_rebalances_and_a_crash(
    run, checkpoint
):
    def make_lines(numbers):
        return [f"ana,{n},{at(0)}" for n in numbers]

    run(joins.join_feeds, make_lines(range(2)), make_lines(range(2)))
    run(joins.join_feeds, make_lines(range(2, 100)), make_lines(range(2, 4)))
    Path(checkpoint, "commits", "1").unlink()
    job = run(joins.join_feeds, make_lines([100]), make_lines(range(4, 200)))
    assert job.balancer.hot_keys(0) and job.balancer.hot_keys(1)
    expected = [(str(left), right) for left in range(101) for right in range(200)]
    assert to_multiset(job.result(), "sex", "age") == to_multiset(expected)


def test_initially_empty_interval_join_salts_first_hot_key(spark, run, checkpoint):
    run(joins.log_answers)
    run(joins.log_answers, [f"ana,{n},{at(1)}" for n in range(20_000)])
    assert_state_balanced(spark, checkpoint)
    joined_df = run(joins.log_answers, [], [f"ana,30,{at(2)}"]).result()
    assert to_multiset(joined_df, "sex") == to_multiset(
        (str(n),) for n in range(20_000)
    )


def test_full_join_is_correct_across_time_slice_where_salt_buckets_increase(run):
    run(joins.log_answers, [f"ana,old,{at(3.5)}"], [f"bo,0,{at(3)}"], how="full")
    left_lines = [f"ana,new,{at(4.1)}"] * 100 + [
        f"ana,late,{at(3.9)}",
        f"ana,alone,{at(20)}",
    ]
    right_lines = [f"ana,{n},{at(4.2)}" for n in range(150)] + [f"ana,-1,{at(8.5)}"] * 2
    assert run(
        joins.log_answers, left_lines, right_lines, how="full"
    ).balancer.hot_keys(1)
    job = run(joins.log_answers, [f"x,f,{at(99)}"], [f"y,1,{at(99)}"], how="full")
    matched = [
        (sex, age) for sex in ["old", "late", *["new"] * 100] for age in range(150)
    ]
    unmatched = [("alone", None), (None, 0), (None, -1), (None, -1)]
    assert to_multiset(job.result(), "sex", "age") == to_multiset(matched + unmatched)


@pytest.mark.parametrize("answers", [10, 40, 400])
def test_unmatched_count_is_independent_of_key_skew(run, answers):
    left_lines = (
        [f"ana,f,{at(1)}"] * 3
        + [f"bo,m,{at(5)}"] * 2
        + [f"bo,m,{at(2)}", f"x,f,{at(99)}"]
    )
    right_lines = [f"bo,{n},{at(2.5)}" for n in range(answers)] + [f"y,1,{at(99)}"]
    job = run(joins.summarise_answers, left_lines, right_lines)
    assert to_multiset(job.result()) == to_multiset([(at(0), answers, 5, 30.0)])


def test_identical_pending_records_are_each_listed_once(spark, run, checkpoint):
    run(
        joins.log_answers,
        [f"ana,f,{at(5)}"] * 3,
        [f"ana,{n},{at(0)}" for n in range(200)],
    )
    pending_df = joins.list_waiting_records(spark, checkpoint)
    assert to_multiset(pending_df) == to_multiset([(None, "ana", "f", at(5))] * 3)


def test_alerts_count_identical_overdue_records_for_hot_key(run):
    left_lines = [f"ana,f,{at(5)}.25"] * 3 + [f"ana,f,{at(0)}", f"x,f,{at(99)}"]
    right_lines = [f"ana,{n},{at(0)}" for n in range(200)] + [f"y,1,{at(99)}"]
    job = run(joins.publish_unanswered_alerts, left_lines, right_lines)
    assert to_multiset(job.result()) == to_multiset(
        [("ana,2024-01-01 00:05:00.250000,3",)]
    )


def test_finds_age_conflicts_for_hot_key(spark, run):
    people_df = static_table(spark, [("ana", 0)], PEOPLE_SCHEMA)
    right_lines = [f"ana,{n},{at(0)}" for n in range(200)]
    job = run(joins.find_age_conflicts, [f"ana,f,{at(0)}"] * 2, right_lines, people_df)
    assert to_multiset(job.result(), "reported_age") == to_multiset(
        [(n,) for n in range(1, 200)] * 2
    )


def test_live_join_rebalances_automatically(
    spark, feeds, output, checkpoint, monkeypatch
):
    monkeypatch.setattr("tideline.streaming.runner.SECONDS_BETWEEN_BALANCE_CHECKS", 0)
    left, right = feeds
    job = joins.join_feeds(left.stream, right.stream, output, checkpoint)

    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job.run, live=True)
        try:
            right.send(f"ana,1,{at(0)}")
            wait_until(job.sink.batch_ids)
            left.send(*(f"ana,{n},{at(0)}" for n in range(500)))
            wait_until(job.balancer.hot_keys)
            right.send(f"ana,2,{at(0)}")
            wait_until(lambda: spark.streams.active and job.result().count() >= 1000)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(job.result(), "sex", "age") == to_multiset(
        (str(n), age) for n in range(500) for age in (1, 2)
    )


def test_large_lookup_join_reads_stream_once_without_shuffling_table(
    spark, new_text_inbox, output, checkpoint, capsys
):
    inbox = new_text_inbox()
    people_df = static_table(
        spark, [("bo", age) for age in range(200)] + [("ana", 7)], PEOPLE_SCHEMA
    )
    with applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job = log_records_with_ages(inbox.stream, people_df, output, checkpoint, "left")
        job.run()
        inbox.send(*(f"ana,{n}" for n in range(300)), "bo,m", "cy,f")
        query = job.start()
    (report,) = job.follow(query)
    query.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert (plan.count("Exchange"), plan.count("Sort ["), report.input_rows) == (
        1,
        1,
        302,
    )
    assert list(job.balancer.hot_keys()) == ["ana"]
    assert to_multiset(job.result(), "name") == Counter(
        {("ana",): 300, ("bo",): 200, ("cy",): 1}
    )


def test_hot_key_threshold_decreases_with_more_partitions(spark, monkeypatch):
    df = spark.range(100_000).selectExpr("if(id % 500 = 0, -1, id) AS key")
    assert skew.find_hot_keys(df, "key") == {}
    monkeypatch.setattr(skew, "_useful_partitions", lambda spark: 4000)
    assert skew.find_hot_keys(df, "key") == {"-1": 7}

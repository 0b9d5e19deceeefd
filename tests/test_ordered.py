"""Tests for rankings, running maxima, as-of joins, sessions and PageRank against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc, floor, timestamp_seconds

from tests.support import at, to_multiset
from tideline.jobs.monitoring import alert_on_silent_feeders
from tideline.jobs.names import track_sessions
from tideline.operators.graphs import page_rank
from tideline.operators.ordered import asof_join, running_max, top_per_group


def test_running_max_carries_forward_across_empty_and_null_buckets(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            position,
            rng.choice([None, position % 97]),
        )
        for position in rng.sample(range(2000), 150)
    ]
    df = spark.createDataFrame(rows, "key STRING, position INT, n INT")
    result_df = running_max(
        df, "key", df.position, floor(df.position / 50), "n", "highest"
    )

    def get_expected_max(key, position):
        values = {n for k, p, n in rows if k == key and p <= position}
        return max(values - {None}, default=None)

    assert to_multiset(result_df) == to_multiset(
        (*row, get_expected_max(*row[:2])) for row in rows
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(6)

    def make_input(side):
        keys = ["hot", "hot", "a", side, None]
        seconds = [None, *range(-600, 600, 40)]
        rows = [(rng.choice(keys), rng.choice(seconds), n) for n in range(80)]
        df = spark.createDataFrame(rows, f"key STRING, {side}_time INT, {side}_id INT")
        return rows, df.withColumn(f"{side}_time", timestamp_seconds(f"{side}_time"))

    (left_rows, left), (right_rows, right) = make_input("left"), make_input("right")

    def get_latest_right_id(key, time):
        candidates = [
            row for row in right_rows if None not in (*row, time) and row[0] == key
        ]
        return max((row for row in candidates if row[1] <= time), default=[None])[-1]

    joined_df = asof_join(
        left, right, "key", "left_time", "right_time", tie_break="right_id"
    )
    assert to_multiset(joined_df, "left_id", "right_id") == to_multiset(
        (n, get_latest_right_id(k, time)) for k, time, n in left_rows
    )


def test_top_per_group_assigns_unique_ranks(spark):
    rows = [(1, "b", 5), (1, "a", 5), (1, "c", 4), (2, "z", 1)]
    df = spark.createDataFrame(rows, "group INT, name STRING, n INT")
    ranked_df = top_per_group(df, "group", [desc("n"), asc("name")], 2)
    assert to_multiset(ranked_df, "name", "rank") == to_multiset(
        [("a", 1), ("b", 2), ("z", 1)]
    )


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [("hub", f"n{n}", n) for n in range(1, 30)] + [
        ("n1", "n2", 7),
        ("far", "off", 1),
    ]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    weighted_degree = Counter()
    for node, _, weight in directed_edges:
        weighted_degree[node] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.2 / len(weighted_degree))
        for node, neighbour, weight in directed_edges:
            scores[neighbour] += (
                0.8 * previous_scores[node] * weight / weighted_degree[node]
            )

    edges_df = spark.createDataFrame(edges, "a STRING, b STRING, weight BIGINT")
    assert dict(
        page_rank(edges_df, iterations=7, damping=0.8).collect()
    ) == pytest.approx(scores)


def test_late_record_merges_two_stored_sessions(inbox, output, checkpoint):
    job = track_sessions(inbox.stream, output, checkpoint)
    inbox.send(
        f"{at(0)},ana,f", f"{at(20)},ana,f", f"{at(30)}.000001,ana,f", f"{at(0)},bo,m"
    )
    job.run()
    assert job.result().count() == 4

    inbox.send(f"{at(10)},ana,f", f"{at(0)},bo,m")
    job.run()
    assert to_multiset(job.result(), "name", "first_time", "records") == to_multiset(
        [("ana", at(0), 3), ("ana", at(30).replace(microsecond=1), 1), ("bo", at(0), 2)]
    )


def test_inactivity_alert_is_opened_closed_and_retracted(inbox, output, checkpoint):
    job = alert_on_silent_feeders(inbox.stream, output, checkpoint)
    inbox.send(None, feeder="north", when=at(0))
    for feeder, minute, expected_alerts in [
        (None, 10, []),
        (None, 11, [("north", at(0), None)]),
        ("north", 15, [("north", at(0), at(15))]),
        ("north", 5, []),
    ]:
        inbox.send(None, feeder=feeder, when=at(minute))
        job.run()
        assert to_multiset(job.result()) == to_multiset(expected_alerts)

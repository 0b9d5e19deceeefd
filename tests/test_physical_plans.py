"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import col, desc

from tests.support import at, get_physical_plan
from tideline.catalog import named_queries
from tideline.jobs.ingest import drop_resent_records
from tideline.jobs.names import count_names
from tideline.jobs.windows import count_name_windows
from tideline.jobs.words import count_words
from tideline.operators.ordered import top_per_group

UNSCALABLE_OPERATORS = re.compile(
    "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition"
)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (count_names, "value:string"),
        (count_name_windows, "value:string"),
        (count_words, "value:string"),
        (drop_resent_records, "delivery:int,value:string"),
    ],
)
def test_streams_prune_columns_and_partially_aggregate_before_single_shuffle(
    inbox, output, checkpoint, capsys, job, columns
):
    inbox.send(f"{at(0)},ana,f")
    query = job(inbox.stream, output, checkpoint).start(flush=False)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    _, before_shuffle = plan.split("Exchange")
    assert "partial_" in before_shuffle
    assert f"ReadSchema: struct<{columns}>" in before_shuffle
    assert not UNSCALABLE_OPERATORS.search(plan)


@pytest.mark.parametrize(
    "name",
    [
        "lookup_table_audit",
        "join_key_fanout",
        "latest_age_asof_join",
        "message_order_audit",
        "feed_quality_report",
        "arrival_lag_quantiles",
    ],
)
def test_batch_reports_avoid_unscalable_operators(spark, awkward_dir, name):
    assert not UNSCALABLE_OPERATORS.search(
        get_physical_plan(named_queries()[name](spark, awkward_dir))
    )


def test_each_line_is_split_only_once(spark, awkward_dir):
    plan = get_physical_plan(
        named_queries()["arrival_lag_quantiles"](spark, awkward_dir)
    )
    assert plan.count("split(") == 1


def test_scoring_pushes_down_delivery_predicate(spark, awkward_dir):
    plan = get_physical_plan(named_queries()["late_arrival_model"](spark, awkward_dir))
    assert "EqualTo(delivery,10)" in plan


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    assert "Partial" in get_physical_plan(top_per_group(df, "group", [desc("id")], 10))

"""Test JDBC sinks against the embedded Derby database that ships with Spark."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import query_duckdb, assert_same_table, to_multiset
from tideline.jobs.words import snapshot_word_counts, upsert_word_counts
from tideline.plans.recording import Recording
from tideline.plans.words import WORD_COUNTS_UPSERT_SQL
from tideline.sinks.jdbc import Database, JdbcSnapshot, JdbcUpsert
from tideline.sources.schemas import STORED_WORDS_SCHEMA
from tideline.sources.tables import static_table

LONG_WORD = "w" * 50_000


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)


def test_file_and_jdbc_snapshots_contain_same_rows(inbox, output, checkpoint, database):
    job = snapshot_word_counts(inbox.stream, output, checkpoint, database)
    for line in (f" Tide tide {LONG_WORD}", "tide"):
        inbox.send(line)
        job.run()
    expected = to_multiset([("", 1), ("Tide", 1), ("tide", 2), (LONG_WORD, 1)])
    assert [to_multiset(sink.read()) for sink in job.sink.sinks] == [expected, expected]


def test_upsert_updates_existing_words_and_inserts_new_ones(
    spark, inbox, output, checkpoint, database
):
    existing_df = static_table(
        spark, [("tide", 2**40), ("TIDE", 2**40), ("", 9)], STORED_WORDS_SCHEMA
    )
    for line in (f" tide {LONG_WORD}", "tide ebb"):
        inbox.send(line)
        job = upsert_word_counts(
            inbox.stream, output, checkpoint, existing_df, database
        )
        job.run()
    assert to_multiset(job.result()) == to_multiset(
        [("tide", 2), ("TIDE", 2**40), ("", 1), ("ebb", 1), (LONG_WORD, 1)]
    )


def test_upsert_of_recorded_data_matches_reference_sql(spark, recorded_dir, database):
    recording = Recording(spark, recorded_dir)
    with recording.replay("text_lines") as replay:
        existing_df = recording.table("stored_words")
        job = replay.run(
            upsert_word_counts, stored_words=existing_df, database=database
        )
        replay.repeat_last_batch(job)
    assert_same_table(job.result(), query_duckdb(recorded_dir, WORD_COUNTS_UPSERT_SQL))


def test_failed_transaction_rolls_back(spark, database):
    database.write(spark.range(3), "numbers", "append")
    with pytest.raises(Py4JJavaError):
        database.execute(spark, "DELETE FROM numbers", "DELETE FROM missing")
    assert database.read(spark, "numbers").count() == 3


def test_upsert_is_idempotent_across_replays_and_task_retries(spark, database):
    sink = JdbcUpsert(spark, database, "totals", keys=["词", "order"])
    rows = [("a", 1, 5), ("a", 2, 6), (LONG_WORD, 1, 7), (LONG_WORD + "x", 1, 8)]
    df = static_table(spark, rows, "`词` STRING, order INT, count BIGINT")
    sink.write(df.union(df), 0)
    sink.write(df, 0)
    assert to_multiset(sink.read()) == to_multiset(df)


def test_upsert_uses_primary_key_of_existing_table(spark, database):
    columns_ddl = '"word" VARCHAR(40) PRIMARY KEY, "count" BIGINT'
    database.execute(
        spark, f"CREATE TABLE own ({columns_ddl})", "INSERT INTO own VALUES ('a', 1)"
    )
    sink = JdbcUpsert(spark, database, "own", "word")
    df = static_table(spark, [("a", 5), ("b", 6)], STORED_WORDS_SCHEMA)
    sink.write(df.union(df), 0)
    assert to_multiset(sink.read()) == to_multiset(df)


def test_connection_limit_preserves_upstream_parallelism(spark, database):
    df = spark.range(8, numPartitions=8).selectExpr(
        "id", "spark_partition_id() AS task"
    )
    for sink in JdbcUpsert(spark, database, "a", "id"), JdbcSnapshot(
        spark, database, "b"
    ):
        job_group_id, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        sink.write(df, 0)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        assert 8 in [
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        ]


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        (
            "jdbc:mysql://db.example/words",
            "INSERT INTO totals (`word`, `count`) SELECT s.`word`, s.`count` FROM fresh s"
            " ON DUPLICATE KEY UPDATE `count` = s.`count`",
        ),
        (
            "jdbc:postgresql://db.example/words",
            'INSERT INTO totals ("word", "count") SELECT s."word", s."count" FROM fresh s'
            ' WHERE NOT EXISTS (SELECT 1 FROM fresh t WHERE t."key_digest" = s."key_digest"'
            ' AND t."copy_id" < s."copy_id")'
            ' ON CONFLICT ("word") DO UPDATE SET "count" = EXCLUDED."count"',
        ),
    ],
)
def test_generates_dialect_specific_upsert_sql(url, expected):
    statements = Database(url).upsert_statements(
        "totals", "fresh", ["word"], ["word", "count"]
    )
    assert statements == [expected]


def test_repr_omits_connection_properties():
    # This is a dummy password used only for the test.
    assert "not-a-secret" not in repr(
        Database("jdbc:derby:x", {"password": "not-a-secret"})
    )

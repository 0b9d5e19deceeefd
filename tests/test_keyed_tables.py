"""Tests for upserts into keyed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.support import at, to_multiset, get_physical_plan
from tideline.jobs.lookups import count_current_ages, track_age_history, update_ages
from tideline.jobs.monitoring import alert_on_silent_feeders
from tideline.jobs.names import continue_name_counts, track_latest_sightings
from tideline.jobs.windows import repair_name_windows, upsert_name_windows
from tideline.jobs.words import upsert_word_counts
from tideline.sinks.batch_log import BatchLog, CheckpointMismatch
from tideline.sinks.keyed_table import KeyedTable, latest
from tideline.sources.schemas import FEED_SCHEMA, PEOPLE_SCHEMA, STORED_WORDS_SCHEMA
from tideline.sources.tables import static_table
from tideline.streaming.runner import run_concurrently


def words(spark, counts):
    return static_table(spark, counts.items(), STORED_WORDS_SCHEMA).coalesce(1)


@pytest.mark.parametrize(("merge", "expected"), [(latest, 2), (F.sum, 14), (F.max, 7)])
def test_batch_replay_is_idempotent_for_each_merge_function(
    spark, output, merge, expected
):
    table = KeyedTable(spark, output, STORED_WORDS_SCHEMA, "word", merge)
    table.load(words(spark, {"a": 5, "A": 1}))
    table.write(words(spark, {"a": 7, None: 1}), 0)
    for _ in range(2):
        table.write(words(spark, {"a": 2}), 1)
    table.load(words(spark, {"too late": 1}))
    assert to_multiset(table.read()) == to_multiset(
        [("a", expected), ("A", 1), (None, 1)]
    )
    assert to_multiset(table.read(before_batch=0)) == to_multiset([("a", 5), ("A", 1)])
    assert to_multiset(table.read(only=words(spark, {None: 0}))) == to_multiset(
        [(None, 1)]
    )


def test_compaction_preserves_data_and_limits_files_read(spark, output):
    initial_table = KeyedTable(spark, output, STORED_WORDS_SCHEMA, "word", F.sum)
    initial_table.load(words(spark, {"gone": 1}))
    table = KeyedTable(
        spark,
        output,
        STORED_WORDS_SCHEMA,
        "word",
        F.sum,
        col("count") > 0,
        fold_every=2,
    )
    table.write(words(spark, {"gone": -1}), 0)
    for batch_id in [1, 2, 2, 3, 4, 5, 6, 6]:
        table.write(words(spark, {"a": 1}), batch_id)
        assert to_multiset(table.read()) == to_multiset([("a", batch_id)])
        assert len(table.read().inputFiles()) <= 3
    assert len(table.folds.batch_ids()) == 2
    assert table.changes.batch_ids() == [0, 5000, 6000, 7000]


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    table = KeyedTable(spark, output, STORED_WORDS_SCHEMA, "word", fold_every=1)
    table.load(spark.range(20_000).selectExpr("md5(string(id)) AS word", "id AS count"))
    for batch_id in range(4):
        table.write(words(spark, {"a": batch_id}), batch_id)
    assert len(table.folds.batch_ids()) == 1
    assert table.read().count() == 20_001


def test_key_lookup_prunes_partitions_and_reads_few_files_after_many_batches(
    spark, output
):
    table = KeyedTable(spark, output, STORED_WORDS_SCHEMA, "word", F.sum)
    table.load(spark.range(50_000).selectExpr("string(id) AS word", "1L AS count"))
    single_key_df = spark.range(1, numPartitions=1).selectExpr(
        "'7' AS word", "1L AS count"
    )
    for batch_id in range(100):
        table.write(single_key_df, batch_id)
    result_df = table.read(only=single_key_df)
    assert to_multiset(result_df) == to_multiset([("7", 101)])
    assert re.search(
        r"PartitionFilters: .*key_bucket#\d+ = \d+", get_physical_plan(result_df)
    )
    assert len([file for file in result_df.inputFiles() if "/folds/" not in file]) == 5


def test_checkpoint_reset_does_not_overwrite_existing_output(spark, output):
    log = BatchLog(spark, f"{output}/log", STORED_WORDS_SCHEMA)
    log.store(words(spark, {"a": 1}), 1)
    table = KeyedTable(spark, f"{output}/table", STORED_WORDS_SCHEMA, "word")
    table.write(words(spark, {"a": 1}), 1)
    for sink in (table, BatchLog(spark, log.path, STORED_WORDS_SCHEMA)):
        with pytest.raises(CheckpointMismatch):
            sink.write(words(spark, {"b": 1}), 0)


def test_upsert_writes_only_changed_word_counts(spark, inbox, output, checkpoint):
    initial_df = words(spark, {"ebb": 100, "still": 3})
    job = upsert_word_counts(inbox.stream, output, checkpoint, initial_df)
    for line in ("ebb flow", "flow"):
        inbox.send(line)
        job.run()
    changes = job.sink.changes
    assert to_multiset(
        changes.read(changes.batch_ids()[-1:]), "word", "count"
    ) == to_multiset([("flow", 2)])
    assert to_multiset(job.result()) == to_multiset(
        [("ebb", 1), ("flow", 2), ("still", 3)]
    )


def test_repair_matches_batch_recount_and_stream_resumes(
    spark, inbox, output, checkpoint
):
    job = upsert_name_windows(inbox.stream, output, checkpoint)
    for minutes in [(60, 70), (60, 0)]:
        inbox.send(*(f"{at(minute)},ana,f" for minute in minutes))
        reports = job.run()
    assert (job.result().count(), reports[-1].state_rows) == (10, 6)

    lines_df = static_table(spark, str(inbox.folder), FEED_SCHEMA)
    corrections_df = repair_name_windows(lines_df, output)
    assert to_multiset(corrections_df, "streamed", "corrected") == to_multiset(
        [(0, 1)] * 5 + [(1, 2)] * 4
    )
    assert repair_name_windows(lines_df, output).count() == 0

    inbox.send(f"{at(70)},ana,f")
    job.run()
    assert to_multiset(job.result(), "count") == to_multiset([(1,)] * 5 + [(2,)] * 10)


def test_history_is_counted_only_once(spark, inbox, output, checkpoint):
    history_df = static_table(
        spark, [("ana,f",), ("ana,f",), ("short",)], "value STRING"
    )
    unreadable_df = history_df.where(raise_error("history was read again").isNull())
    for backfill_df, line in [(history_df, "ana,f"), (unreadable_df, "bo,m")]:
        inbox.send(line)
        job = continue_name_counts(inbox.stream, backfill_df, output, checkpoint)
        job.run()
    assert to_multiset(job.result()) == to_multiset([("ana", 2, 3), ("bo", 0, 1)])


def test_stale_update_does_not_overwrite_newer_age(spark, inbox, output, checkpoint):
    initial_rows = [("ana", 1), ("ana", 2), ("bo", 3), ("bo", 3), (None, 4)]
    job = update_ages(
        inbox.stream,
        static_table(spark, initial_rows, PEOPLE_SCHEMA),
        output,
        checkpoint,
    )
    for delivery in [
        (f"ana,30,{at(5)}", f"ana,29,{at(5)}"),
        (f"ana,99,{at(4)}", f"cy,7,{at(0)}"),
    ]:
        inbox.send(*delivery)
        job.run()
    unchanged_rows = [(*row, None) for row in initial_rows[2:]]
    assert to_multiset(job.result(), "name", "age", "as_of") == to_multiset(
        [("ana", 29, at(5)), ("cy", 7, at(0)), *unchanged_rows]
    )


@pytest.mark.parametrize("order", [[1, 3, 2], [3, 2, 1]])
def test_text_source_tie_breaking_is_independent_of_input_order(
    spark, new_text_inbox, output, checkpoint, order
):
    ages_inbox = new_text_inbox()
    sightings_inbox = new_text_inbox()
    empty_df = static_table(spark, [], PEOPLE_SCHEMA)
    ages_inbox.send(*(f"ana,{n},{at(0)}" for n in order))
    sightings_inbox.send(*(f"{at(0)},ana,{n}" for n in order))
    ages_job = update_ages(
        ages_inbox.stream, empty_df, f"{output}/a", f"{checkpoint}/a"
    )
    sightings_job = track_latest_sightings(
        sightings_inbox.stream, f"{output}/b", f"{checkpoint}/b"
    )
    run_concurrently(ages_job, sightings_job)
    assert (ages_job.result().first().age, sightings_job.result().first().sex) == (
        3,
        "3",
    )


def test_late_update_splits_and_merges_scd2_versions(inbox, output, checkpoint):
    job = track_age_history(inbox.stream, output, checkpoint)
    steps = [
        ([(30, 0), (30, 20)], [(30, at(0), None)]),
        ([(31, 10)], [(30, at(0), at(10)), (31, at(10), at(20)), (30, at(20), None)]),
        ([(30, 10)], [(30, at(0), None)]),
    ]
    for updates, expected_history in steps:
        inbox.send(*(f"ana,{age},{at(minute)}" for age, minute in updates))
        job.run()
        assert to_multiset(
            job.result(), "age", "valid_from", "valid_to"
        ) == to_multiset(expected_history)


def test_age_is_removed_when_count_reaches_zero(inbox, output, checkpoint):
    job = count_current_ages(inbox.stream, output, checkpoint)
    for delivery in [
        (f"ana,30,{at(1)}", f"bo,31,{at(1)}"),
        (f"ana,31,{at(2)}", f"bo,9,{at(0)}"),
    ]:
        inbox.send(*delivery)
        job.run()
    assert to_multiset(job.result()) == to_multiset(
        [(1, 30, 0, 1), (1, 31, 0, 1), (2, 30, 1, 0), (2, 31, 1, 2)]
    )
    assert to_multiset(job.sink.counts.read()) == to_multiset([(31, 2)])


def test_only_changed_alerts_are_written(inbox, output, checkpoint):
    job = alert_on_silent_feeders(inbox.stream, output, checkpoint)
    steps = [
        ("north", 0, []),
        ("north", 20, [("north", at(0), at(20), 1)]),
        ("south", 40, [("north", at(20), None, 1)]),
        ("north", 45, [("north", at(20), None, -1), ("north", at(20), at(45), 1)]),
        ("north", 10, [("north", at(0), at(20), -1)]),
    ]
    changes = job.sink.alerts.counts.changes
    for feeder, minute, expected in steps:
        inbox.send("line", feeder=feeder, when=at(minute))
        job.run()
        assert to_multiset(
            changes.read(changes.batch_ids()[-1:]).drop("table_version")
        ) == to_multiset(expected)
    assert to_multiset(job.result()) == to_multiset([("north", at(20), at(45))])

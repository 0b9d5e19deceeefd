"""Tests for replaying recorded feeds, scratch directories and default streaming settings."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tests.support import to_multiset
from tideline.jobs.ingest import log_person_records
from tideline.sources.tables import static_table
from tideline.storage import SHARED_FOLDER_CONFIG_KEY, materialize, new_scratch_dir
from tideline.streaming.replay import Replay
from tideline.streaming.settings import (
    JOIN_STATE_FORMAT,
    ROCKSDB_STATE_STORE_PROVIDER,
    STATE_STORE,
    applied,
    default_settings,
)

LINES_SCHEMA = "line_id BIGINT, delivery INT, value STRING"


def test_replay_runs_in_delivery_order_and_retains_only_output(spark, tmp_path):
    recording = static_table(
        spark, [(1, 10, "cy,f"), (2, -1, "ana,f"), (3, 9, "bo,m")], LINES_SCHEMA
    )
    with applied(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with applied(spark, {SHARED_FOLDER_CONFIG_KEY: str(tmp_path)}), Replay(
            recording
        ) as replay:
            log = replay.with_delivery(replay.run(log_person_records).result())
    assert to_multiset(log, "batch_id", "delivery", "name") == to_multiset(
        [(0, -1, "ana"), (1, 9, "bo"), (2, 10, "cy")]
    )
    assert list(tmp_path.glob("*/*")) == [Path(replay.output)]


def test_empty_recording_returns_empty_result(spark):
    with Replay(static_table(spark, [], LINES_SCHEMA)) as replay:
        job = replay.run(log_person_records)
        replay.repeat_last_batch(job)
        assert replay.with_delivery(job.result()).count() == 0


def test_materialize_truncates_lineage_via_shared_directory(spark):
    shared_dir = Path(new_scratch_dir(spark)).parent
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(shared_dir.name in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_directory_config(master):
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONFIG_KEY):
        new_scratch_dir(spark)


@pytest.mark.parametrize("live", [False, True])
def test_state_store_defaults_to_rocksdb(spark, checkpoint, live):
    assert (
        default_settings(spark, checkpoint, live)[STATE_STORE]
        == ROCKSDB_STATE_STORE_PROVIDER
    )


def test_defaults_do_not_override_session_state_store(spark, checkpoint):
    with applied(spark, {STATE_STORE: "com.example.Provider"}):
        defaults = default_settings(spark, checkpoint, live=True)
        assert STATE_STORE not in defaults and JOIN_STATE_FORMAT not in defaults

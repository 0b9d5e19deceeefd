"""Queries that export recorded feeds and read the exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import exports
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import (
    PERSONS_CTE,
    RIGHT_RECORDS_CTE,
    TIMED_CTE,
    WORDS_CTE,
)
from tideline.sinks.files import FileFolder


def reversed_words_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export words and their reversals to JSON, restarting after the first delivery."""
    with Recording(spark, data_dir).replay("text_lines") as replay:
        job = replay.declare(exports.export_reversed_words)
        replay.step(job)
        replay.land_rest()
        replay.step(job)
        return job.result().toDF("word", "reversed")


REVERSED_WORDS_JSON_SQL = (
    f"WITH {WORDS_CTE} SELECT word, reverse(word) AS reversed FROM words"
)


def timed_records_orc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive timed records to ORC, partitioned by event date, then rerun with no new input."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        job = replay.run(exports.archive_timed_records)
        job.run()
        return select_with_utc_timestamps(job.result())


TIMED_RECORDS_ORC_ARCHIVE_SQL = f"""
WITH {TIMED_CTE} SELECT line_id, t::DATE AS event_date, t AS timestamp, name, sex FROM timed
"""


def enriched_records_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export timed records to CSV, enriched with ages from the lookup table."""
    recording = Recording(spark, data_dir)
    job = recording.backlog("timed_lines").run(
        exports.export_records_with_ages, recording.table("people")
    )
    return select_with_utc_timestamps(job.result())


ENRICHED_RECORDS_CSV_EXPORT_SQL = f"""
WITH {TIMED_CTE}
SELECT line_id, t AS timestamp, name, sex, age FROM timed LEFT JOIN people USING (name)
"""


def sink_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export person records to JSON, compacting after the first and last deliveries."""
    with Recording(spark, data_dir).replay("person_lines") as replay:
        export_job = replay.declare(exports.export_person_records)
        replay.step(export_job)
        compaction_job = exports.compact_export(
            spark,
            replay.output,
            f"{replay.folder}/compacted",
            f"{replay.folder}/compaction",
        )
        compaction_job.run()
        replay.play_rest(export_job)
        compaction_job.run()
        return select_with_utc_timestamps(
            compaction_job.result(), "line_id", "name", "sex"
        )


SINK_FILE_COMPACTION_SQL = f"WITH {PERSONS_CTE} SELECT line_id, name, sex FROM persons"


def row_writer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row writer's output for the right feed after reprocessing the last batch."""
    with Recording(spark, data_dir).replay("right_lines") as replay:
        job = replay.run(exports.deliver_rows)
        replay.repeat_last_batch(job)
        return FileFolder(spark, replay.output, job.stream.schema, "parquet").read()


ROW_WRITER_DELIVERY_SQL = (
    f"WITH {RIGHT_RECORDS_CTE} SELECT line_id, name, age, t AS timestamp2 FROM rights"
)

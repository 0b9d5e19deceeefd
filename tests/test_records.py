"""Tests for record parsing and malformed line handling. The corrupted lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.awkward_tables import MALFORMED_AGES, MALFORMED_TIMESTAMPS
from tests.support import at, to_multiset, emitted
from tideline.jobs.ingest import (
    drop_resent_records,
    ingest_strictly,
    log_person_records,
    validate_feed,
)
from tideline.jobs.messages import collect_topic_totals
from tideline.operators.records import (
    check_lines,
    extract_malformed_line_error,
    parse_records,
)
from tideline.sources.schemas import RECORD_SCHEMAS
from tideline.streaming.settings import applied

PERSON = RECORD_SCHEMAS["person_lines"]
RIGHT = RECORD_SCHEMAS["right_lines"]


def lines(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "value STRING")


def test_fields_are_neither_trimmed_nor_unquoted(spark):
    records = parse_records(
        lines(spark, "a,m,extra", ",m", "a, m", "a,,x", '"a,b",m'), PERSON
    )
    assert records.columns == ["name", "sex"]
    assert to_multiset(records) == to_multiset(
        [("a", "m"), ("", "m"), ("a", " m"), ("a", ""), ('"a', 'b"')]
    )


def test_parses_signed_ages_and_truncates_timestamps_to_microseconds(spark):
    input_df = lines(
        spark, "a,+033,2024-02-29 23:59:59.123456999", "b,-1,2024-01-01 00:00:00.5"
    )
    assert to_multiset(parse_records(input_df, RIGHT)) == to_multiset(
        [
            ("a", 33, datetime(2024, 2, 29, 23, 59, 59, 123456)),
            ("b", -1, datetime(2024, 1, 1, 0, 0, 0, 500000)),
        ]
    )


def test_check_lines_reports_first_fault_per_line(spark):
    faults = {
        None: "null_line",
        **dict.fromkeys(["", "a", "a,x", "a,1,", "a,1,,,", ",,"], "missing_field"),
        **{f"a,{age},noon": "bad_age" for age in MALFORMED_AGES},
        **{f"a,1,{time}": "bad_time" for time in [*MALFORMED_TIMESTAMPS, ",x"]},
        f"a,1,{at(0)}": None,
    }
    assert to_multiset(
        check_lines(lines(spark, *faults), RIGHT), "value", "fault"
    ) == to_multiset(faults.items())


@pytest.mark.parametrize("layout", [RIGHT, "name STRING, age INT, time TIMESTAMP"])
def test_timestamp_parsing_stays_strict_when_session_defaults_to_ntz(spark, layout):
    input_df = lines(
        spark, f"a,1,{at(0)}", *(f"a,1,{time}" for time in MALFORMED_TIMESTAMPS)
    )
    with applied(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        assert to_multiset(
            parse_records(input_df, layout, on_error="drop")
        ) == to_multiset([("a", 1, at(0))])


def test_supports_custom_separators_types_and_field_names(spark):
    input_df = lines(spark, "1.5|true|9000000000", "x|true|1", "1|true|")
    records = parse_records(
        input_df, "value DOUBLE, `b.c` BOOLEAN, d BIGINT", "|", on_error="drop"
    )
    assert to_multiset(records) == to_multiset([(1.5, True, 9_000_000_000)])


def test_parsing_fails_by_default_even_if_malformed_field_is_unused(spark):
    with pytest.raises(PySparkException, match=r"bad_age.*a,x,noon"):
        parse_records(lines(spark, "a,x,noon"), RIGHT).select("name").count()


def test_rejects_unknown_error_policy(spark):
    with pytest.raises(ValueError, match="on_error"):
        parse_records(lines(spark), PERSON, on_error="ignore")


def test_skipped_lines_are_reported(inbox, output, checkpoint, caplog):
    inbox.send("ana,f", "ana", None, "")
    [report] = log_person_records(inbox.stream, output, checkpoint).run()
    assert (report.input_rows, report.skipped) == (4, {"person_lines": 3})
    assert "skipped 3 malformed person_lines" in caplog.text


def test_skipped_messages_are_reported_and_totals_never_decrease(
    inbox, output, checkpoint
):
    job = collect_topic_totals(inbox.stream, output, checkpoint)
    inbox.send("tide,10", "tide,9", "tide", None)
    assert job.run()[0].skipped == {"messages": 2}
    inbox.send("tide,3", "ebb,1")
    job.run()
    assert to_multiset(job.result()) == to_multiset([("tide", 10), ("ebb", 1)])


def test_strict_ingest_commits_no_rows_from_failed_batch(inbox, output, checkpoint):
    job = ingest_strictly(inbox.stream, output, checkpoint)
    inbox.send(f"ana,30,{at(0)}")
    job.run()
    inbox.send(f"bo,40,{at(1)}")
    inbox.send("cy,50,noon")
    with pytest.raises(StreamingQueryException) as exc_info:
        job.run()
    assert extract_malformed_line_error(exc_info.value) == (
        'Malformed line (bad_time): {"delivery":3,"line_id":3,"value":"cy,50,noon"}'
    )
    assert to_multiset(job.result(), "name") == to_multiset([("ana",)])


def test_unrelated_failure_is_not_reported_as_malformed_line(inbox, output, checkpoint):
    (inbox.folder / "torn.parquet").write_text("no Parquet at all")
    with pytest.raises(StreamingQueryException) as exc_info:
        ingest_strictly(inbox.stream, output, checkpoint).run()
    assert extract_malformed_line_error(exc_info.value) is None


def test_validation_routes_each_line_to_exactly_one_table(
    spark, inbox, output, checkpoint
):
    job = validate_feed(inbox.stream, output, checkpoint, feed="person_lines")
    for delivery in [("ana,f", "bo"), (None, "cy,m")]:
        inbox.send(*delivery)
        job.run()
    valid_df = spark.read.parquet(f"{output}/person_lines")
    assert to_multiset(valid_df) == to_multiset([(1, "ana", "f"), (4, "cy", "m")])
    assert to_multiset(spark.read.parquet(f"{output}/quarantine")) == to_multiset(
        [
            (2, "bo", "missing_field", "person_lines"),
            (3, None, "null_line", "person_lines"),
        ]
    )


def test_deduplicates_resent_records_and_evicts_expired_state(
    inbox, output, checkpoint
):
    job = drop_resent_records(inbox.stream, output, checkpoint)
    inbox.send(f"{at(10)},ana,f", f"{at(10)}.000,ana,f,extra")
    assert emitted(job) == to_multiset([(at(10), "ana", "f", 1)])
    inbox.send(f"{at(10)},ana,f", f"{at(9)},ana,f", f"{at(8)},ana,f")
    assert emitted(job) == to_multiset([(at(9), "ana", "f", 2)])
    inbox.send(f"{at(60)},bo,m")
    assert job.run()[-1].state_rows == 1

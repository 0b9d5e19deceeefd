"""Test that jobs that drop late records produce the same rows regardless of run schedule."""

import pytest

from tests.support import at, to_multiset
from tideline.jobs import ingest, joins, lateness, windows

# Deliveries of (name, minute) records. The second has a record that is already late after the first batch.
DELIVERIES = [[("a", 1), ("b", 30)], [("a", 2), ("b", 31)], [("c", 200)]]
TIMED = "{1},{0},f"
LEFT = "{0},f,{1}"
RIGHT = "{0},7,{1}"


def lines(delivery, template: str) -> list[str]:
    return [template.format(name, at(minute)) for name, minute in delivery]


@pytest.fixture
def play(new_text_inbox, tmp_path):
    def replay_deliveries(job, layouts, restarts: bool, **options):
        inboxes = [new_text_inbox(maxFilesPerTrigger="1") for _ in layouts]
        run_dir = tmp_path / str(restarts)
        paths = str(run_dir / "output"), str(run_dir / "checkpoint")
        stream_job = job(*(inbox.stream for inbox in inboxes), *paths, **options)
        for delivery in DELIVERIES:
            for inbox, template in zip(inboxes, layouts):
                inbox.send(*lines(delivery, template))
            if restarts or delivery is DELIVERIES[-1]:
                stream_job.run()
        return stream_job

    return replay_deliveries


@pytest.mark.parametrize(
    ("job", "layouts", "options"),
    [
        (windows.count_name_windows, [TIMED], {}),
        (windows.upsert_name_windows, [TIMED], {}),
        (windows.rank_names_per_window, [TIMED], {}),
        (windows.publish_burst_alerts, [TIMED], {"threshold": 2}),
        (ingest.drop_resent_records, [TIMED], {}),
        (windows.count_merged_feeds, [LEFT, RIGHT], {}),
        (joins.join_timely_feeds, [LEFT, RIGHT], {}),
    ],
)
def test_single_backlog_run_matches_incremental_runs(play, job, layouts, options):
    backlog_job, incremental_job = (
        play(job, layouts, restarts, **options) for restarts in (False, True)
    )
    assert (
        to_multiset(backlog_job.result())
        == to_multiset(incremental_job.result())
        != to_multiset([])
    )


@pytest.mark.parametrize("restarts", [False, True])
class TestEitherSchedule:
    def test_hourly_rollup_excludes_late_record(self, play, restarts):
        hourly_df = play(windows.roll_up_name_windows, [TIMED], restarts).result()
        assert to_multiset(hourly_df) == to_multiset(
            [(at(0), "a", 1, 1, 1), (at(0), "b", 2, 2, 1)]
        )

    def test_join_summary_excludes_late_pair(self, play, restarts):
        summary_df = play(joins.summarise_answers, [LEFT, RIGHT], restarts).result()
        assert to_multiset(summary_df) == to_multiset(
            [(at(0), 1, 0, 0.0), (at(30), 3, 0, 20.0)]
        )

    def test_late_records_table_matches_rows_dropped_by_aggregation(
        self, play, restarts
    ):
        counts_sink, _, late_sink, progress_sink = play(
            lateness.audit_name_windows, [TIMED], restarts
        ).sink.sinks
        assert to_multiset(
            counts_sink.read().groupBy("name").sum("count")
        ) == to_multiset([("a", 5), ("b", 10)])
        assert to_multiset(
            late_sink.read(), "name", "timestamp", "missed_windows"
        ) == to_multiset([("a", at(2), 5)])
        assert to_multiset(
            progress_sink.read().where("records > 0"), "watermark", "dropped_records"
        ) == to_multiset([(None, 0), (at(28), 1), (at(29), 0)])

    def test_late_records_table_matches_rows_dropped_by_join(self, play, restarts):
        answers_sink, late_sink = play(
            joins.audit_answers, [LEFT, RIGHT], restarts
        ).sink.sinks
        assert to_multiset(answers_sink.read(), "name") == to_multiset(zip("abbbc"))
        assert to_multiset(
            late_sink.read(), "side", "event_time", "watermark"
        ) == to_multiset([("left", at(2), at(28)), ("right", at(2), at(28))])

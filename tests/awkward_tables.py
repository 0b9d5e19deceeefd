"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including the malformed lines. Timestamps lie on a coarse grid with up to
a millisecond of jitter, so many fall on or next to a window boundary, a watermark or a join's
time bound. They span the start of daylight saving time in the session time zone.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_table
from tideline.sources.schemas import TABLE_SCHEMAS

FIRST_TIME = datetime(2024, 3, 10, 1, 30)
TIME_OFFSETS = [0, 0, 0, 0, 1, -1, 999, 1000, -1000]

# Minute offsets covered by each delivery. The ids have gaps and sort differently as strings.
DELIVERY_MINUTES = {
    -2: range(27),
    0: range(15, 43),
    2: range(30, 55),
    3: range(30, 55),
    10: [*range(35, 70), *range(90, 105)],
}
# The delivery whose payloads are all null.
MISSING_DELIVERY = 3

NAMES = ["hot"] * 7 + [
    "",
    "null",
    "Hot",
    "hot ",
    ' "q"',
    "b\\",
    "\u00e9",
    "e\u0301",
    "a\nb",
]
NAMES += ["\U0001f600", "\uff5e", "x" * 300]
SEXES = ["f", "m", "M", " ", ""]
AGES = ["30", "31", "+30", "031", "-1", "2147483647"]
FEEDERS = ["busy"] * 6 + ["quiet", "Quiet", "", None]
WORDS = [
    "the",
    "the",
    "The",
    "null",
    "a_1",
    "7",
    "café",
    "你好",
    "w" * 560,
    "up",
    "down",
]
WORD_SEPARATORS = [" ", " ", " ", "  ", ", ", "\t", "\u00a0", "...", "\r\n"]

MALFORMED_LINES = [
    None,
    "",
    " ",
    ",",
    ",,,",
    "a",
    "a,",
    "a;b;c",
    "a,b,",
    "name,age,time",
]
MALFORMED_TIMESTAMPS = [
    "2024-03-10",
    "2024-03-10T02:00:00",
    "2024-02-30 02:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 02:00:60",
    "2024-03-10 02:00:00Z",
    "2024-03-10 02:00:00.",
    "2024-03-10 02:00:00.1234567890",
    " 2024-03-10 02:00:00",
    "2024-03-10 02:00:00\n",
    "2024-3-10 02:00:00",
]
MALFORMED_AGES = [" 20", "20\n", "31.5", "2147483648", "", "٣", "1e1", "+"]
MALFORMED_MESSAGES = [None, "", "12", "a,", "a,-1", "a, 1", "a,1\n", "a," + "9" * 19]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write every table of a recording to ``output_dir``, each as three Parquet part files."""
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet/{part}.parquet",
                TABLE_SCHEMAS[name],
                rows[part::3],
            )
    return str(output_dir)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        pick = self.pick
        line = self.line
        time_text = self.time_text
        lookup_names = [*NAMES[4:-3], None, "unseen"]
        tables = {
            "person_lines": self.feed(
                lambda _: line(pick(NAMES), pick(SEXES)), without=2
            ),
            "timed_lines": self.feed(
                lambda n: line(time_text(n), pick(NAMES), pick(SEXES)), without=2
            ),
            "left_lines": self.feed(
                lambda n: line(pick(NAMES), pick(SEXES), time_text(n)), without=3
            ),
            "right_lines": self.feed(
                lambda n: line(pick(NAMES), self.age(), time_text(n)), without=-2
            ),
            "text_lines": self.feed(lambda _: self.text(), without=2),
            "people": [(pick(lookup_names), pick([30, 31, None])) for _ in range(25)],
            "stored_words": [("", 5), ("the", 2**40), ("THE", 1), ("stored", 2)],
            "topic_messages": self.messages(),
            "events": self.events(),
            "customer": [(1, "RETAIL"), (2, "retail"), (3, None), (9, "UNSEEN")],
            "documents": [(doc_id, self.text()) for doc_id in range(40)],
        }
        # After this future-dated record (clock skew), the right stream alone drives the global watermark.
        tables["left_lines"].append(
            (10**6, 0, FIRST_TIME, None, "early,f,2024-03-11 00:00:00")
        )
        return tables

    def feed(
        self, make_payload: Callable[[int], str | None], without: int
    ) -> list[tuple]:
        """Generate shuffled rows for every delivery except ``without``."""
        lines = [
            (
                n,
                self.time(n),
                self.pick(FEEDERS),
                None if n == MISSING_DELIVERY else make_payload(n),
            )
            for n in sorted(DELIVERY_MINUTES.keys() - {without})
            for _ in range(5 if n == MISSING_DELIVERY else 250)
        ]
        self.random.shuffle(lines)
        return [(line_id, *line) for line_id, line in enumerate(lines, start=-50)]

    def line(self, *fields: str) -> str | None:
        if self.random.random() < 0.05:
            return self.pick(MALFORMED_LINES)
        return ",".join(fields) + self.pick(["", "", "", ",", ",extra", ",,x,"])

    def time(self, delivery_id: int) -> datetime:
        minutes = self.pick(DELIVERY_MINUTES[delivery_id])
        return FIRST_TIME + timedelta(
            minutes=minutes, microseconds=self.pick(TIME_OFFSETS)
        )

    def time_text(self, delivery_id: int) -> str:
        if self.random.random() < 0.08:
            return self.pick([*MALFORMED_TIMESTAMPS, "2000-01-01 00:00:00"])
        timestamp = self.time(delivery_id)
        return str(timestamp) + self.pick(
            ["", "999"] if timestamp.microsecond else ["", ".0"]
        )

    def age(self) -> str:
        return self.pick(MALFORMED_AGES if self.random.random() < 0.08 else AGES)

    def text(self) -> str | None:
        if self.random.random() < 0.15:
            return self.pick([None, "", " ", "?!", "null", "a,1"])
        words = [
            self.pick(WORDS) + self.pick(WORD_SEPARATORS)
            for _ in range(self.random.randrange(5))
        ]
        return self.pick(["", "", " ", "("]) + "".join(words) + self.pick(["", *WORDS])

    def messages(self) -> list[tuple]:
        keys = ["hot"] * 4 + ["Hot", "", "a,b", "a,", " x", "two\nlines"]
        counts = ["0", "7", "007", "8", "10", "9" * 18]
        values = [
            f"{self.pick(keys)},{self.pick(counts)}" for _ in range(80)
        ] + MALFORMED_MESSAGES
        ids = self.random.sample(range(-50_000, 100_000), len(values))
        messages = [
            (message_id, message_id % 8, value)
            for message_id, value in zip(ids, values)
        ]
        return messages + messages[::7]

    def events(self) -> list[tuple]:
        user_ids = [1, 1, 1, 2, 3, 4, None]
        event_types = ["click", "click", "purchase", "Click", None]

        def random_timestamp() -> datetime | None:
            offset = timedelta(
                hours=self.random.randrange(60), microseconds=self.pick(TIME_OFFSETS)
            )
            return FIRST_TIME + offset if self.random.random() < 0.95 else None

        events = [
            (i, random_timestamp(), self.pick(user_ids), self.pick(event_types))
            for i in range(200)
        ]
        # The latest click and purchase have a null user id but still determine the watermark.
        max_event_time = FIRST_TIME + timedelta(hours=63)
        return (
            events
            + events[::9]
            + [
                (200, max_event_time, None, "click"),
                (201, max_event_time, None, "purchase"),
            ]
        )

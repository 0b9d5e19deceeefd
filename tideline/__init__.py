"""Analytics on event and text streams, built on Spark Structured Streaming.

This package exports the building blocks for jobs. See ``tideline.jobs`` for complete jobs.
"""

from tideline.functions.windows import Windows
from tideline.operators.counts import count_by, window_count, with_event_time
from tideline.operators.joins import interval_join, join_streams
from tideline.operators.lookups import enrich
from tideline.operators.messages import from_messages, to_messages
from tideline.operators.ordered import asof_join
from tideline.operators.records import check_lines, parse_records
from tideline.operators.skew import find_hot_keys
from tideline.operators.views import stream_sql
from tideline.operators.words import reverse_words, tokenize, word_count
from tideline.session import build_session
from tideline.sinks.base import FanOut, PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSink, FileSnapshot
from tideline.sinks.jdbc import Database, JdbcSnapshot, JdbcUpsert
from tideline.sinks.keyed_table import KeyedTable
from tideline.sinks.live_table import LiveTable
from tideline.sinks.rows import RowSink
from tideline.sinks.topics import KafkaTopic
from tideline.sources.streams import as_feed, read_feed, read_lines, read_stream
from tideline.sources.tables import static_table
from tideline.streaming.replay import Replay
from tideline.streaming.runner import StreamJob, write_stream

__all__ = [
    "BatchLog",
    "Database",
    "FanOut",
    "FileSink",
    "FileSnapshot",
    "JdbcSnapshot",
    "JdbcUpsert",
    "KafkaTopic",
    "KeyedTable",
    "LiveTable",
    "PerBatch",
    "Replay",
    "RowSink",
    "StreamJob",
    "Windows",
    "as_feed",
    "asof_join",
    "build_session",
    "check_lines",
    "count_by",
    "enrich",
    "find_hot_keys",
    "from_messages",
    "interval_join",
    "join_streams",
    "parse_records",
    "read_feed",
    "read_lines",
    "read_stream",
    "reverse_words",
    "static_table",
    "stream_sql",
    "to_messages",
    "tokenize",
    "window_count",
    "with_event_time",
    "word_count",
    "write_stream",
]

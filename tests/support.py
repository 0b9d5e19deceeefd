"""Test helpers for writing streaming input and comparing results."""

from __future__ import annotations

import io
import itertools
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tideline.plans.recording import select_with_utc_timestamps
from tideline.session import build_session
from tideline.sources.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from tideline.sources.streams import read_feed
from tideline.streaming.runner import StreamJob

START = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def start_test_session(base_dir: Path) -> SparkSession:
    """Start a small local session. Its time zone observes DST, which must not affect any result."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
    }
    spark = build_session("tests", "local[4]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return spark


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def write_table(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


class Inbox:
    """A streaming source directory where each ``send`` writes its lines as one Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = read_feed(spark, str(folder))
        self._line_ids = itertools.count(1)
        self._deliveries = itertools.count(1)

    def send(
        self, *values: str | None, feeder: str | None = None, when: datetime = START
    ) -> None:
        delivery_id = next(self._deliveries)
        rows = [
            (next(self._line_ids), delivery_id, when, feeder, value) for value in values
        ]
        staging_path = self.folder / "_draft"
        write_table(staging_path, FEED_SCHEMA, rows)
        staging_path.rename(self.folder / f"{delivery_id}.parquet")


class TextInbox:
    """A streaming source directory of text files whose modification times follow the send order."""

    def __init__(self, spark: SparkSession, folder: Path, **options: str):
        folder.mkdir()
        self.folder = folder
        self.stream = read_feed(spark, str(folder), "text", **options)
        self._deliveries = itertools.count(1)

    def send(self, *values: str) -> None:
        delivery_id = next(self._deliveries)
        staging_path = self.folder / "_draft"
        staging_path.write_text("".join(f"{value}\n" for value in values))
        os.utime(staging_path, (delivery_id, delivery_id))
        staging_path.rename(self.folder / f"{delivery_id}.txt")


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset of tuples. For a DataFrame, select ``columns`` if given and use UTC."""
    if isinstance(rows, DataFrame):
        rows = select_with_utc_timestamps(
            rows.drop("batch_id") if not columns else rows, *columns
        ).collect()
    return Counter(map(tuple, rows))


def emitted(job: StreamJob, *columns: str) -> Counter:
    """Run a job with a log sink on its new input and return only the rows emitted by that run."""
    batch_ids = [report.batch_id for report in job.run()]
    log_df = job.result()
    return to_multiset(log_df.where(log_df.batch_id.isin(batch_ids)), *columns)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the recorded Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for ours, theirs in zip(
        to_tuples(actual.sort_by(sort_keys)), to_tuples(expected.sort_by(sort_keys))
    ):
        assert ours == theirs or all(map(_is_close, ours, theirs)), (ours, theirs)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return ours == theirs

"""JSON, CSV, ORC and Parquet file sinks with lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tideline.functions.columns import column
from tideline.sinks.base import BatchSink, Sink
from tideline.sources.tables import Schema, to_struct_type, empty_table
from tideline.storage import Location

# By default, text formats truncate timestamps to milliseconds and CSV trims whitespace.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_LOSSLESS_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class FileFolder:
    """A directory of files with a single format and an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, format: str):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.format = format

    def read(self) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.options(**self._read_options())
        df = reader.load(self.path, self.format, self._stored_schema())
        return self._as_declared(df)

    def _exact_times(self) -> dict[str, str]:
        """Map timestamp columns to their epoch microsecond columns (ORC only).

        ORC shifts some pre-1970 timestamps, so both representations are stored.
        """
        timestamp_cols = [
            field.name for field in self.schema if field.dataType == TimestampType()
        ]
        return {
            name: f"{name}_micros" for name in timestamp_cols if self.format == "orc"
        }

    def _stored_schema(self) -> StructType:
        micros_fields = [
            StructField(name, LongType()) for name in self._exact_times().values()
        ]
        return StructType([*self.schema, *micros_fields])

    def _as_stored(self, df: DataFrame) -> DataFrame:
        col_pairs = self._exact_times().items()
        return df.withColumns(
            {micros_col: unix_micros(column(name)) for name, micros_col in col_pairs}
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        for name, micros_col in self._exact_times().items():
            timestamp = coalesce(timestamp_micros(column(micros_col)), column(name))
            df = df.withColumn(name, timestamp)
        return df.select(*map(column, self.schema.names))

    def _write_options(self) -> dict[str, str]:
        return _LOSSLESS_OPTIONS.get(self.format, {})

    def _read_options(self) -> dict[str, str]:
        if self.format != "csv":
            return self._write_options()
        # Nulls are written as empty fields and empty strings as "". The reader distinguishes them
        # only if nullValue is a sentinel that never appears in the data.
        return {**self._write_options(), "nullValue": uuid.uuid4().hex}


class FileSink(FileFolder, Sink):
    """A file sink with exactly-once semantics. Supports append mode only.

    Spark records each batch's files in the directory's metadata log, and readers see only those.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        format: str = "json",
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, format)
        self.partition_by = list(partition_by)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        path: str,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> FileSink:
        """Create a sink using the session and schema of ``df``."""
        return cls(df.sparkSession, path, df.schema, format, partition_by)

    def attach(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self._as_stored(stream_df).writeStream.partitionBy(*self.partition_by)
        return writer.format(self.format).options(
            path=self.path, **self._write_options()
        )

    def read_stream(self) -> DataFrame:
        """Read the committed files as a streaming DataFrame."""
        Location(self.spark, self.path).make_folder()
        reader = self.spark.readStream.options(**self._read_options())
        return self._as_declared(
            reader.load(self.path, self.format, self._stored_schema())
        )


class FileSnapshot(FileFolder, BatchSink):
    """A sink that overwrites ``<path>/current`` with the latest batch.

    In complete mode, that batch is the full result. Unlike with ``LiveTable``, a read can fail
    during a concurrent write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, format: str = "json"
    ):
        super().__init__(spark, f"{path}/current", schema, format)

    @classmethod
    def of(cls, df: DataFrame, path: str, format: str = "parquet") -> FileSnapshot:
        """Create a snapshot sink using the session and schema of ``df``."""
        return cls(df.sparkSession, path, df.schema, format)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = self._as_stored(batch_df).write.options(**self._write_options())
        writer.save(self.path, self.format, "overwrite")

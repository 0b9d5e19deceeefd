"""Streaming sources that monitor directories for new files.

Executors read the files in parallel and the checkpoint tracks which have been processed, so every
line is processed once, even across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from tideline.functions.times import to_utc_ntz
from tideline.sources import schemas
from tideline.sources.tables import Schema, to_struct_type
from tideline.storage import Location, escape_glob

# By default, Spark ignores files more than a week older than the newest file it has seen.
_FILE_SOURCE_DEFAULTS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a single file, or all files under a directory recursively.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, separator, filename = escape_glob(path).rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    options = {**_FILE_SOURCE_DEFAULTS, **options}
    return spark.readStream.load(path, format, schema, **options)


def read_lines(
    spark: SparkSession, path: str, format: str = "text", **options: str
) -> DataFrame:
    """Stream lines into a single ``value`` column."""
    return read_stream(spark, path, "value STRING", format, **options)


def read_feed(
    spark: SparkSession, path: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Stream lines with their ingestion metadata, using ``schemas.FEED_SCHEMA``.

    For plain text files, ``line_id`` and ``feeder`` are null, ``received_at`` is the file
    modification time, and ``delivery`` is parsed from a ``delivery=N`` directory, if present.
    """
    if format != "text":
        return read_stream(spark, path, schemas.FEED_SCHEMA, format, **options)
    delivery = regexp_extract("_metadata.file_path", r".*/delivery=(-?\d+)/", 1)
    lines_df = read_lines(spark, path, **options).select(
        delivery.try_cast("int").alias("delivery"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("received_at"),
        "value",
    )
    return as_feed(lines_df)


def as_feed(df: DataFrame) -> DataFrame:
    """Cast lines from any source, such as Kafka, to the feed schema. Missing columns are null."""
    feed_schema = to_struct_type(schemas.FEED_SCHEMA)
    df = df.withColumns(
        {c: lit(None) for c in feed_schema.names if c not in df.columns}
    )
    return df.select(*(col(field.name).cast(field.dataType) for field in feed_schema))

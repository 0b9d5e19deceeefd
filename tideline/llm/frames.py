"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tideline.functions.columns import column
from tideline.llm.texts import TextBatch, iter_text_chunks
from tideline.sources.tables import Schema, to_struct_type
from tideline.storage import Location, new_scratch_dir
from tideline.streaming.settings import applied

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single task processes this many rows quickly, regardless of key skew.
SMALL_TABLE_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already has a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def arrow_schema(schema: Schema) -> pa.Schema:
    return to_arrow_schema(to_struct_type(schema))


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables that exceed ``target_bytes`` by at most one batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add the named struct fields as columns, replacing any existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[TextBatch], Columns],
    schema: Schema,
    text_col: Column | str,
) -> Column:
    """Apply ``func`` to ``text_col`` in chunks and return the results as a struct column."""
    limit_arrow_batch_size(spark)
    pa_schema = arrow_schema(schema)

    def process_chunks(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(chunk), schema=pa_schema)
            for _, chunk in iter_text_chunks(texts)
        ]
        return (
            pa.Table.from_batches(batches, pa_schema).to_struct_array().combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    text_udf = arrow_udf(process_chunks, to_struct_type(schema)).asNondeterministic()
    return text_udf(column(text_col).cast("binary"))


def with_text_columns(
    docs: DataFrame,
    func: Callable[[TextBatch], Columns],
    schema: Schema,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns that ``func`` derives from each text, without a shuffle."""
    result_struct = apply_text_udf(docs.sparkSession, func, schema, text_col)
    return with_struct_fields(docs, result_struct, to_struct_type(schema).names)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by hash regardless of partitioning."""
    row_hash = xxhash64(*map(column, df.columns))
    # Pre-filter so that each partition does not send a full sample of its own.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(max_rows)
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left_df`` to spread them across tasks.

    A key gets one salt for each average-sized shuffle partition it would fill. There are fewer hot
    keys than partitions, which bounds their broadcast. Key frequencies are measured first, so
    ``left_df`` should be materialized, or ``keys_from`` a materialized table with the same keys.
    """
    keys_df = (left_df if keys_from is None else keys_from).select(join_key)
    num_partitions = shuffle_partitions(left_df.sparkSession)
    total_rows = keys_df.count()
    if total_rows <= SMALL_TABLE_ROWS:
        return left_df.join(right_df, join_key, how)
    # Sampling 100 rows per partition is enough to detect hot keys.
    fraction = min(1.0, 100 * num_partitions / total_rows)
    threshold = max(fraction * total_rows / num_partitions, 100)
    num_salts_col = unique_column_name(left_df, "lanes")
    salt_col = unique_column_name(left_df, "lane")
    counts_df = keys_df.sample(fraction, seed=0).groupBy(join_key).count()
    hot_keys_df = counts_df.where(col("count") > threshold).select(
        join_key, ceil(col("count") / threshold).alias(num_salts_col)
    )
    hot_rows = hot_keys_df.collect()
    if not hot_rows:
        return left_df.join(right_df, join_key, how)
    hot_keys_table = pa.Table.from_pylist(
        [row.asDict() for row in hot_rows], arrow_schema(hot_keys_df.schema)
    )
    hot_keys_df = broadcast(left_df.sparkSession.createDataFrame(hot_keys_table))
    num_salts = coalesce(col(num_salts_col), lit(1))
    row_salt = pmod(xxhash64(*map(column, left_df.columns)), num_salts)
    left_df = (
        left_df.join(hot_keys_df, join_key, "left")
        .withColumn(salt_col, row_salt)
        .drop(num_salts_col)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    right_df = (
        right_df.join(hot_keys_df, join_key, "left")
        .withColumn(salt_col, all_salts)
        .drop(num_salts_col)
    )
    return left_df.join(right_df, [join_key, salt_col], how).drop(salt_col)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage, so that it survives executor loss.

    Upstream shuffle files are released immediately instead of at Spark's next garbage collection.
    """
    spark = df.sparkSession
    path = path or new_scratch_dir(spark)
    with applied(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A shared scratch directory for intermediate tables, removed when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = Location(spark, new_scratch_dir(spark))
        self._tables = 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        return store(df, f"{self._folder.path}/{self._tables}")

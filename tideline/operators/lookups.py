"""Stream-static joins against lookup tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tideline.functions.columns import Keys, all_of, column, normalize_keys
from tideline.operators.skew import HotKeys, find_hot_keys, salt_count, spread
from tideline.storage import materialize_bucketed

BROADCAST_LIMIT_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16


def enrich(
    stream: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "inner",
    hot_keys: HotKeys | Callable[[], HotKeys] | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``stream`` with the static table ``lookup``, producing one row per match.

    Unmatched rows are dropped (``"inner"``) or emitted immediately with nulls (``"left"``). The
    join is stateless. A table whose measured size fits ``broadcast_limit`` is broadcast. A larger
    one is materialized once in sorted buckets, so each micro-batch shuffles only its own rows,
    and both the table's hot keys and the stream's ``hot_keys`` are salted. ``hot_keys`` may be a
    callable, which is evaluated only if the table is not broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = normalize_keys(on)
    if fits_broadcast(lookup, broadcast_limit):
        return stream.join(broadcast(lookup), keys, how)
    stream_hot_keys = hot_keys() if callable(hot_keys) else hot_keys
    lookup = lookup.where(all_of(column(key).isNotNull() for key in keys))
    lookup_hot_keys = find_hot_keys(lookup, keys)
    lookup = lookup.withColumn("_found", lit(True))
    left, right, salt_cols = spread(
        stream, lookup, keys, stream_hot_keys or None, lookup_hot_keys or None
    )
    if stream.isStreaming:
        right = materialize_bucketed(right, keys + salt_cols, sort=True)
    joined = left.join(right.hint("merge"), keys + salt_cols, how)
    # A row is replicated only if its key is in the lookup table, so drop unmatched replicas.
    joined = joined.where(
        col("_found").isNotNull() | (salt_count(keys, lookup_hot_keys) == 1)
    )
    return joined.drop(*salt_cols, "_found")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` null-safely, broadcasting small key sets to avoid a shuffle."""
    keys = keys.distinct().toDF(*(f"_wanted_{name}" for name in keys.columns))
    keys_match = all_of(
        column(n.removeprefix("_wanted_")).eqNullSafe(column(n)) for n in keys.columns
    )
    return df.join(
        broadcast(keys) if fits_broadcast(keys) else keys, keys_match, "left_semi"
    )


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the session allows broadcast joins and ``df`` fits within ``max_bytes``.

    Size is measured from the rows, since compressed file size is a poor estimate.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = sum(_field_bytes(field) for field in df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def audit_lookup(lookup: DataFrame, key: str, value_col: str) -> DataFrame:
    """Find lookup table keys that are null, are duplicated or have a null value.

    Returns ``(key, row_count, distinct_values, null_values)``.
    """
    key_stats = lookup.groupBy(key).agg(
        count("*").alias("row_count"),
        count_distinct(value_col).alias("distinct_values"),
        count_if(column(value_col).isNull()).alias("null_values"),
    )
    has_issue = column(key).isNull() | (col("row_count") > 1) | (col("null_values") > 0)
    return key_stats.where(has_issue)


def _field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(BYTES_PER_FIELD)
    return coalesce(octet_length(value), lit(0)).cast("bigint") + BYTES_PER_FIELD

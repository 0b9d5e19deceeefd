"""Key salting for skewed joins.

Adaptive query execution handles skew in batch joins, but is disabled for stateful streams.
Hot keys are salted instead: each row on the skewed side is assigned one salt value, and each row
on the other side is replicated across all of them. Other keys have one salt and add no overhead.
The result never depends on which keys are treated as hot.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
)

from tideline.functions.columns import Keys, all_of, column, normalize_keys
from tideline.operators.sketches import HeavyHitters
from tideline.storage import is_local_mode

# Salt count per key. Keys are serialized as strings; see ``serialize_key``.
HotKeys = Mapping[str, int]
# Per key, the number of salt buckets its rows would fill in each input (at least 1).
KeyLoads = dict[str, list[float]]

# A salt bucket (lane) holds a quarter of the rows of an evenly sized partition. The minimum size
# prevents keys with only a few rows from being treated as hot.
LANES_PER_PARTITION = 4
MIN_ROWS_PER_LANE = 32

# Salt columns that ``spread`` adds for left-side and right-side hot keys.
LEFT_LANE = "_left_lane"
RIGHT_LANE = "_right_lane"


def find_hot_keys(df: DataFrame, keys: Keys) -> HotKeys:
    """Find the keys of a static table that would skew a shuffle, in one pass with a bounded sketch."""
    return allocate_salts(measure_key_loads(tag_keys_by_input([df], keys), inputs=1), 0)


def tag_keys_by_input(inputs: Sequence[DataFrame], keys: Keys) -> DataFrame:
    """Return ``(input, key)`` for every row of ``inputs``, where ``input`` is the 0-based index."""
    tagged = [
        df.select(lit(input_index).alias("input"), serialize_key(keys).alias("key"))
        for input_index, df in enumerate(inputs)
    ]
    return reduce(DataFrame.union, tagged)


def measure_key_loads(tagged: DataFrame, inputs: int) -> KeyLoads:
    """Return the loads of keys that exceed one salt bucket, given ``tag_keys_by_input`` output.

    Each input has fewer such keys than there are salt buckets.
    """
    total_salts = LANES_PER_PARTITION * _useful_partitions(tagged.sparkSession)
    sketch = HeavyHitters(share=1 / total_salts)
    loads = defaultdict(lambda: [1.0] * inputs)
    heavy_hitters = sketch.report(sketch.summarise(tagged, "key", "input"), "input")
    for input_index, key, count, total in heavy_hitters.collect():
        if (load := count / max(MIN_ROWS_PER_LANE, total / total_salts)) > 1:
            loads[key][input_index] = load
    return dict(loads)


def allocate_salts(loads: KeyLoads, side: int) -> HotKeys:
    """Return the salt count of each key for the input at index ``side``.

    The salts of a key that is hot on both sides form a grid. Both counts are scaled down until the
    grid has as many cells as the more skewed side needs, which limits the replication factor to
    about the square root of that number.
    """
    return {
        key: math.ceil(load[side] / math.sqrt(math.prod(load) / max(load)))
        for key, load in loads.items()
    }


def spread(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    hot_left: HotKeys | Column | None,
    hot_right: HotKeys | Column | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join and return them with the salt column names.

    Each matching pair joins on exactly one salt combination. Hot keys on one side replicate rows
    on the other, so an outer join would null-pad each unmatched replica. ``hot_left`` and
    ``hot_right`` also accept a column with each row's salt count.
    """
    # Assign a row's own salt before replicating it, so that all of its replicas share that salt.
    if hot_left is not None:
        left = add_salt(left, keys, hot_left, LEFT_LANE)
    if hot_right is not None:
        right = add_salt(right, keys, hot_right, RIGHT_LANE)
        left = replicate_across_salts(left, keys, hot_right, RIGHT_LANE)
    if hot_left is not None:
        right = replicate_across_salts(right, keys, hot_left, LEFT_LANE)
    return (
        left,
        right,
        [salt_col for salt_col in (LEFT_LANE, RIGHT_LANE) if salt_col in left.columns],
    )


def add_salt(
    df: DataFrame, keys: Keys, hot: HotKeys | Column, salt_col: str
) -> DataFrame:
    """Assign each row one of its key's salts, using a hash so that task retries are deterministic.

    The hash includes the partition ID, so even large numbers of identical rows are distributed.
    """
    hashable_cols = [
        column(c)
        for c, dtype in df.dtypes
        if "map<" not in dtype and dtype != "variant"
    ]
    row_hash = F.hash(spark_partition_id(), *hashable_cols)
    # A stateful join's keys must not become nullable when the salt counts change.
    return df.withColumn(
        salt_col, coalesce(pmod(row_hash, salt_count(keys, hot)), lit(0))
    )


def replicate_across_salts(
    df: DataFrame, keys: Keys, hot: HotKeys | Column, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return df.withColumn(salt_col, explode(sequence(lit(0), salt_count(keys, hot) - 1)))


def salt_count(keys: Keys, hot: HotKeys | Column | None) -> Column:
    """Return the number of salt values for a row's key."""
    return hot if isinstance(hot, Column) else lookup_by_key(keys, hot or {}, lit(1))


def lookup_by_key(
    keys: Keys, mapping: Mapping[str, int], default: Column | None = None
) -> Column:
    """Look up a row's key in ``mapping``. Missing keys get ``default`` after one hash set lookup."""
    if not mapping:
        return lit(default)
    serialized_key = serialize_key(keys)
    keys_by_value = defaultdict(list)
    for key, value in mapping.items():
        keys_by_value[value].append(key)
    cases = [
        when(serialized_key.isin(key_group), value)
        for value, key_group in keys_by_value.items()
    ]
    return coalesce(when(serialized_key.isin(*mapping), coalesce(*cases)), lit(default))


def serialize_key(keys: Keys) -> Column:
    """Serialize a key as a string (a JSON array if composite), or null if any part is null."""
    parts = [column(key).cast("string") for key in normalize_keys(keys)]
    if len(parts) == 1:
        return parts[0]
    return when(all_of(part.isNotNull() for part in parts), to_json(array(*parts)))


def _useful_partitions(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    # Cap at the core count only in local mode, since a cluster may scale up later.
    return min(partitions, cores) if is_local_mode(spark) else partitions

"""Approximate counts whose state does not grow with the number of distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    count,
    explode,
    hll_sketch_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    xxhash64,
)

from tideline.functions.columns import column

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.1%.
KLL_SIZE = 4096

# A frequent-items sketch that tracks m items overcounts by at most 3.5 / m of its input.
FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(col: str) -> Column:
    """Aggregate ``col`` into a mergeable HyperLogLog sketch of its distinct values."""
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column(col)), HLL_PRECISION)


def approx_quantiles(col: Column, quantiles: Sequence[float]) -> Column:
    """Aggregate a bigint column into an array of approximate quantiles, each an input value."""
    sketch = kll_sketch_agg_bigint(col, KLL_SIZE)
    return kll_sketch_get_quantile_bigint(sketch, array(*map(lit, quantiles)))


@dataclass(frozen=True)
class HeavyHitters:
    """Finds every value that makes up at least ``share`` of the rows.

    Estimates never undercount, and overcount by less than half of that share. Values are hashed
    into ``shards`` sketches, so that no single task merges all partial results.
    """

    share: float = 0.001
    shards: int = 8

    def summarise(self, df: DataFrame, col: str, *group_cols: str) -> DataFrame:
        """Return ``(*group_cols, shard, total, frequent)``. Use complete mode for streams."""
        max_items_tracked = math.ceil(2 * FREQUENT_ITEMS_ERROR / self.share)
        top_k = math.ceil(2 / self.share)
        frequent = call_function(
            "approx_top_k", column(col), lit(top_k), lit(max_items_tracked)
        )
        shard = pmod(F.hash(column(col)), lit(self.shards)).alias("shard")
        total = count("*").alias("total")
        return df.groupBy(*group_cols, shard).agg(total, frequent.alias("frequent"))

    def report(self, summary: DataFrame, *group_cols: str) -> DataFrame:
        """Return ``(*group_cols, value, estimate, total)`` for the heavy hitters in each group."""
        total = F.sum("total").over(Window.partitionBy(*group_cols))
        items = summary.withColumn("total", total).select(
            *group_cols, inline("frequent"), "total"
        )
        estimates = items.toDF(*group_cols, "value", "estimate", "total")
        return estimates.where(F.col("estimate") / F.col("total") >= self.share)


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch stored as a table of at most ``depth * width`` counters.

    Estimates never undercount. With the defaults, fewer than one value in a thousand is
    overcounted by more than 0.01% of the total row count.
    """

    depth: int = 4
    width: int = 2**16

    def summarise(self, df: DataFrame, col: str) -> DataFrame:
        """Return ``(cell, count)`` for the non-zero counters. Use complete mode for streams."""
        return df.select(self._cells(col)).groupBy("cell").count()

    def estimate(self, summary: DataFrame, values: DataFrame, col: str) -> DataFrame:
        """Return ``(col, estimate)`` for each distinct value in the static table ``values``."""
        distinct = values.select(column(col)).distinct()
        cells = distinct.select(column(col), self._cells(col)).join(
            summary, "cell", "left"
        )
        min_count = F.min(coalesce("count", lit(0)))
        return cells.groupBy(column(col)).agg(min_count.alias("estimate"))

    def _cells(self, col: str) -> Column:
        cells = [
            row * self.width + pmod(xxhash64(lit(row), column(col)), lit(self.width))
            for row in range(self.depth)
        ]
        return explode(array(*cells)).alias("cell")

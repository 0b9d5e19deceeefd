"""Mix the sources of a corpus to target weights using Efraimidis-Spirakis sampling.

Each source is first repeated for as many full epochs as fit in its target word count. To fill the
remainder, each document gets an exponentially distributed key divided by its quality weight, and
documents are selected in ascending key order until the target is reached. This is weighted
sampling without replacement.

To avoid sorting a whole source in one task, keys are bucketed into ordered *bands*. A key's prefix
sum is the total of the preceding bands plus the running sum within its own band. This gives each
source a *cutoff*, the key at which its target is reached. Documents are then compared with the
cutoff without being sorted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    nanvl,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tideline.functions.columns import column
from tideline.llm import arrays
from tideline.llm.frames import Workspace, store, apply_text_udf
from tideline.llm.texts import TextBatch

_ADDED_COLUMNS = ["size", "source_size", "target", "copies", "taken"]
_LEAST_QUALITY, _MOST_QUALITY = 1e-3, 1e3
# Broadcast the cutoffs up to this size, estimated from each source's name and numeric fields.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_CUTOFF = 128


@dataclass(frozen=True)
class SourceMixer:
    """Resample documents with ``doc_id``, ``text`` and ``source`` columns to target weights.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source, and
    sources without a positive weight are excluded. The total budget is ``share`` times the corpus
    word count. Each source is capped at ``most_epochs`` times its own word count, and the excess
    is redistributed to the other sources by weight.

    ``quality`` names a column of sampling weights, which are clipped to [0.001, 1000]. Null and NaN
    get the minimum weight. By default a text is weighted by its fraction of lowercase letters.
    """

    weights: DataFrame
    share: float = 1.0
    most_epochs: int = 3
    quality: str | None = None
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

        ``taken`` is ``copies`` times ``size``, in words. Its sum per source is within half a
        document of ``target``. Each input row yields one output row, including duplicates and rows
        with a null id. A null text has size 0. The result depends on the rows and the seed, but
        not on row order.
        """
        input_cols = docs.drop(*_ADDED_COLUMNS).columns
        return (
            self._decide(docs, input_cols)
            .select(*_temporary_aliases(input_cols), *_ADDED_COLUMNS)
            .toDF(*input_cols, *_ADDED_COLUMNS)
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row emitted unchanged once per sampled copy."""
        exploded_copies = explode(array_repeat(lit(0), col("copies")))
        repeated = self._decide(docs, docs.columns).withColumn("copy", exploded_copies)
        return repeated.select(*_temporary_aliases(docs.columns)).toDF(*docs.columns)

    def _decide(self, docs: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        keyed = self._with_keys(docs, passthrough_cols)
        with Workspace(docs.sparkSession) as workspace:
            keys = workspace.store(keyed.select("source", "size", "key"))
            band = _key_band(keys.count()).alias("band")
            bands = workspace.store(
                keys.groupBy("source", band).agg(F.sum("size").alias("size"))
            )
            sources = bands.groupBy("source").agg(F.sum("size").alias("source_size"))
            cutoffs = store(
                _compute_cutoffs(
                    keys.select("*", band), bands, self._targets(sources, workspace)
                )
            )
            size_bytes, splits_ties = _summarise_cutoffs(cutoffs)
            if size_bytes <= MAX_BROADCAST_BYTES:
                joined = keyed.join(broadcast(cutoffs), "source")
            else:
                # Include the band in the join key to spread a large source over many tasks.
                cutoffs_by_band = store(
                    bands.select("source", "band").join(cutoffs, "source")
                )
                joined = keyed.select("*", band).join(
                    cutoffs_by_band, ["source", "band"]
                )

        joined = (
            _with_tie_numbers(joined)
            if splits_ties
            else joined.withColumn("number", lit(0))
        )
        is_selected_tie = (col("key") == col("cut")) & (
            col("number") < col("ties_taken")
        )
        extra_copy = when((col("key") < col("cut")) | is_selected_tie, 1).otherwise(0)
        joined = joined.withColumn("copies", (col("epochs") + extra_copy).cast("int"))
        return joined.withColumn("taken", col("copies") * col("size"))

    def _with_keys(self, docs: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        text_stats = apply_text_udf(
            docs.sparkSession, _compute_text_stats, "size long, letters double", "text"
        )
        hash_bits = shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "text"), 12)
        with_stats = docs.select(
            *(
                column(name).alias(alias)
                for name, alias in zip(
                    passthrough_cols, _temporary_aliases(passthrough_cols)
                )
            ),
            (column(self.quality) if self.quality else lit(None)).alias("quality"),
            _source_key().alias("source"),
            ((hash_bits + 0.5) / 2.0**52).alias("uniform"),
            text_stats.alias("measures"),
        )
        raw_quality = col("quality" if self.quality else "measures.letters")
        lower_bounded = greatest(
            nanvl(raw_quality.cast("double"), lit(0.0)), lit(_LEAST_QUALITY)
        )
        quality = least(lower_bounded, lit(_MOST_QUALITY))
        key = (-log("uniform") / quality).alias("key")
        return with_stats.select(
            *_temporary_aliases(passthrough_cols), "source", "measures.size", key
        )

    def _targets(self, sources: DataFrame, workspace: Workspace) -> DataFrame:
        """Compute target word counts, iterating until uncapped sources absorb the excess budget."""
        weights = self.weights.where("weight > 0").groupBy(
            _source_key().alias("source")
        )
        weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
        sources = workspace.store(
            sources.join(weights, "source", "left").fillna({"weight": 0.0})
        )
        weight = col("weight")
        cap = self.most_epochs * col("source_size")
        words_per_weight = 0.0
        while True:
            is_capped = weight * words_per_weight >= cap
            total_words, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            next_estimate = (
                (self.share * total_words - capped_words) / uncapped_weight
                if uncapped_weight
                else words_per_weight
            )
            if next_estimate <= words_per_weight:
                target = least(weight * words_per_weight, cap).alias("target")
                return sources.select("source", "source_size", target)
            words_per_weight = next_estimate


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    by_name = asc_nulls_last("source")
    numbered = _with_row_numbers(
        docs.select("source").distinct().orderBy(by_name), [], by_name
    )
    cycle_index = (col("number") % len(cycle)).cast("int")
    return numbered.select("source", lit(list(cycle))[cycle_index].alias("weight"))


def _compute_cutoffs(
    keys: DataFrame, bands: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each source's full ``epochs`` and the cutoff key ``cut`` that fills the remainder.

    ``ties`` counts the rows whose key equals the cutoff, of which ``ties_taken`` are selected. The
    cutoff is null if the full epochs meet the target. Only the band containing it is sorted.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("epochs", epochs)
    remaining_words = (col("target") - col("epochs") * col("source_size")).alias(
        "wanted"
    )
    cutoff_bands = _find_cutoff_rows(
        bands.join(targets.select("source", remaining_words), "source"), "band"
    )
    band_keys = keys.join(cutoff_bands.drop("size"), ["source", "band"])
    agg_exprs = F.sum("size").alias("size"), count("*").alias("ties")
    cutoff_rows = _find_cutoff_rows(
        band_keys.groupBy("source", "wanted", "key").agg(*agg_exprs), "key"
    )

    # Select a document if more than half of it fits in the remaining budget.
    n_fitting = ceil(try_divide(col("wanted") * col("ties"), "size") - 0.5)
    ties_taken = least("ties", n_fitting).alias("ties_taken")
    cutoffs = cutoff_rows.select("source", col("key").alias("cut"), "ties", ties_taken)
    return targets.join(cutoffs, "source", "left")


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's last row that starts within budget, with the remainder in ``wanted``."""
    remaining_words = col("wanted") - _preceding_size_sum(
        Window.partitionBy("source").orderBy(order_col)
    )
    within_budget = df.withColumn("wanted", remaining_words).where("wanted > 0")
    last_row = max_by(struct(*df.drop("source").columns), order_col).alias("last")
    return within_budget.groupBy("source").agg(last_row).select("source", "last.*")


def _cutoff_splits_ties() -> Column:
    return col("ties_taken").between(1, col("ties") - 1)


def _summarise_cutoffs(cutoffs: DataFrame) -> tuple[int, bool]:
    """Return the estimated byte size, and whether any cutoff splits rows with equal id and text."""
    source_name = coalesce(col("source.name").cast("string"), lit(""))
    agg_exprs = F.sum(octet_length(source_name) + _BYTES_PER_CUTOFF), bool_or(
        _cutoff_splits_ties()
    )
    size_bytes, splits_ties = cutoffs.agg(*agg_exprs).first()
    return size_bytes or 0, bool(splits_ties)


def _with_tie_numbers(df: DataFrame) -> DataFrame:
    """Add a tie-breaking ``number`` to tied rows that a cutoff splits. All other rows get 0."""
    is_tie = (_cutoff_splits_ties() & (col("key") == col("cut"))).eqNullSafe(True)
    ties = _with_row_numbers(df.where(is_tie), ["source"], col("key"))
    return df.where(~is_tie).withColumn("number", lit(0)).unionByName(ties)


def _with_row_numbers(
    df: DataFrame, group_cols: list[str], order_col: Column
) -> DataFrame:
    """Add a zero-based row ``number`` per group, ordered by partition id, then ``order_col``."""
    df = store(df.withColumn("range", spark_partition_id()))
    keys = [*group_cols, "range"]
    sizes = df.groupBy(*keys).agg(count("*").alias("size"))
    offset = _preceding_size_sum(
        Window.partitionBy(*group_cols).orderBy("range")
    ).alias("earlier")
    row_number = (
        col("earlier")
        + F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
        - 1
    )
    with_offsets = df.join(sizes.select(*keys, offset), keys)
    return with_offsets.withColumn("number", row_number).drop("range", "earlier")


def _temporary_aliases(names: list[str]) -> list[str]:
    """Return aliases for input columns that avoid name collisions and allow column pruning."""
    return [f"carried_{i}" for i in range(len(names))]


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").alias("name"))


def _preceding_size_sum(window) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _key_band(n_docs: int) -> Column:
    """Bucket the key into ordered bands of roughly ``sqrt(n_docs)`` rows.

    Bands have equal width on a log scale, where the spread of keys is similar for any weights.
    """
    return floor(log("key") * math.isqrt(n_docs) / 10)


def _compute_text_stats(texts: TextBatch) -> dict:
    is_non_blank = ~texts.blanks()
    is_letter = texts.between("a", "z") | (texts.data >= 0x80)
    char_counts = np.add.reduceat(is_non_blank, texts.starts, dtype=np.int32)
    letter_counts = np.add.reduceat(is_letter, texts.starts, dtype=np.int32)
    return {
        "size": arrays.counts(is_non_blank & ~np.roll(is_non_blank, 1), texts.bounds),
        "letters": letter_counts / np.maximum(char_counts, 1),
    }

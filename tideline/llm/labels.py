"""Bounded training samples from a corpus and its label table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tideline.llm.frames import bounded_sample


def is_held_out(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Flag one in ``num_folds`` ids by the CRC-32 of the id string. Null ids are never held out."""
    return (crc32(col(id_col).cast("string").cast("binary")) % num_folds).eqNullSafe(0)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return ``(doc_id, text, quality)`` for up to ``max_labels`` labels, bounding the broadcast.

    Labels with a null id or a value other than 0 or 1 are ignored.
    """
    valid_df = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    sampled_df = bounded_sample(
        valid_df.select("doc_id", col("quality").cast("int")), max_labels
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")


def deterministic_limit(df: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows in a deterministic order, even with duplicate ids."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)

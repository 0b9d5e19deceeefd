"""Find candidate duplicate hashes in a corpus, shuffling only four bytes per hash.

Most of a corpus is unique. This prefilter rules that part out cheaply, so the expensive exact
deduplication steps process only the remaining candidates. There are no false negatives, and the
false positive rate is about 1 in 2,000.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tideline.llm import arrays
from tideline.llm.blocks import Blocks, deserialize_table
from tideline.llm.texts import TextBatch, iter_text_chunks

HASHES_PER_BUCKET = 1 << 19
_MIN_BUCKET_BITS = 8
_FINGERPRINT_BITS = 31


class DuplicateHashFilter:
    """Truncates hashes to a bucket and a 31-bit fingerprint. Bucket count grows with hash count."""

    def __init__(self, expected_hashes: int):
        bucket_bits = max(
            _MIN_BUCKET_BITS, (expected_hashes // HASHES_PER_BUCKET).bit_length()
        )
        self._unused_bits = np.uint64(64 - _FINGERPRINT_BITS - bucket_bits)

    def repeats(
        self, blocks: Blocks, hash_texts: Callable[[TextBatch], np.ndarray]
    ) -> DataFrame:
        """Return each block's duplicate fingerprints, for use with ``lookup``.

        Hashes are deduplicated within each block before the shuffle, so even a hash that occurs in
        every document adds only four bytes per block to its bucket.
        """

        def fingerprint_block(inputs: bytes) -> dict:
            hashes = [
                hash_texts(texts)
                for _, texts in iter_text_chunks(deserialize_table(inputs)["text"])
            ]
            keys, counts = np.unique(
                self._keys(np.concatenate(hashes)), return_counts=True
            )
            buckets = keys >> _FINGERPRINT_BITS
            bounds = arrays.equal_run_bounds(buckets)
            fingerprints = (keys << 1 | (counts > 1)).astype(np.uint32)
            return {
                "bucket": buckets[bounds[:-1]],
                "prints": arrays.to_binary(fingerprints, bounds),
            }

        fingerprints_df = blocks.map(
            "inputs", fingerprint_block, "bucket long, prints binary"
        )
        return fingerprints_df.groupBy("bucket").applyInArrow(
            _filter_duplicate_fingerprints, fingerprints_df.schema
        )

    def lookup(self, duplicates: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Build a predicate that flags candidate duplicates from one block's ``repeats`` rows."""
        fingerprints, bounds = arrays.from_binary(duplicates["prints"], np.uint32)
        buckets = np.repeat(duplicates["bucket"].to_numpy(), np.diff(bounds))
        duplicate_keys = np.append(
            np.sort(buckets << _FINGERPRINT_BITS | fingerprints), np.iinfo(np.int64).max
        )

        def is_duplicate(hashes: np.ndarray) -> np.ndarray:
            keys = self._keys(hashes)
            return duplicate_keys[np.searchsorted(duplicate_keys, keys)] == keys

        return is_duplicate

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._unused_bits).view(np.int64)


def _filter_duplicate_fingerprints(bucket: pa.Table) -> pa.Table:
    packed, bounds = arrays.from_binary(bucket["prints"], np.uint32)
    fingerprints = packed >> 1
    is_local_duplicate = packed & 1 == 1
    ordered = np.sort(fingerprints)
    cross_block_duplicates = pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    is_duplicate = is_local_duplicate | pc.is_in(
        fingerprints, cross_block_duplicates
    ).to_numpy(zero_copy_only=False)
    duplicate_counts = arrays.counts(is_duplicate, bounds)
    duplicates = arrays.to_binary(
        fingerprints[is_duplicate], arrays.lengths_to_bounds(duplicate_counts)
    )
    return bucket.set_column(1, "prints", duplicates).filter(duplicate_counts > 0)

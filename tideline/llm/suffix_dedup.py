"""Remove long duplicate byte strings from a corpus, using a sharded suffix array.

Two suffixes match only if they share a *window*, their first ``length`` bytes. Matching suffixes
have the same *minimizer*, the smallest hash of the short substrings in that window. The suffix
array is therefore partitioned by minimizer, and each shard is sorted independently:

1. A duplicate hash filter prunes windows that contain a short substring unique in the corpus.
2. Consecutive suffixes with the same minimizer are grouped into a *fragment* (the ``piece``
   column). Identical fragments are deduplicated and shuffled once with their occurrence count.
3. Each shard is sorted by the difference-cover algorithm, and the prefixes of adjacent suffixes
   are compared byte by byte.
4. The repeated windows are joined back to the documents and removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tideline.functions.columns import column
from tideline.llm import arrays
from tideline.llm.blocks import SPANS_SCHEMA, Blocks, Spans, deserialize_table
from tideline.llm.frames import Workspace, salted_join, store
from tideline.llm.sieve import DuplicateHashFilter
from tideline.llm.suffix_array import suffix_array
from tideline.llm.texts import TextBatch, iter_text_chunks, text_sizes
from tideline.sources.tables import to_struct_type

SHARD_BYTES = 1 << 16
_PROBE_BYTES, _PROBE_SPACING = 48, 16
_MINIMIZER_BYTES = 32

_RESULT_SCHEMA = f"kept binary, removed {SPANS_SCHEMA}, n_bytes long, n_removed long"
_FRAGMENT_SCHEMA = "row int, start long, minimizer long, piece binary, digest binary"
_REPEAT_SCHEMA = "digest binary, first long, last long"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    text: str = "text",
    pieces_per_minimizer: int = 2048,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are found in the original input and never cross document boundaries. The text column is
    replaced by ``kept`` (the remaining UTF-8 bytes, as binary because a removal may split a
    character), ``removed`` (the maximal byte spans, end exclusive), ``n_bytes`` and ``n_removed``.
    Existing columns with those names are overwritten.

    Returns one row per input row, treating null text as empty. Ids are ignored, so duplicate rows
    count as duplicate text. A minimizer with more than ``pieces_per_minimizer`` distinct fragments
    is repartitioned by full window, which bounds task memory without affecting the result.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    inputs = {"text": column(text).cast("binary")}
    blocks = Blocks.store(
        docs, inputs, dropped=[text, *to_struct_type(_RESULT_SCHEMA).names]
    )
    hash_filter = DuplicateHashFilter(blocks.total_size() // _PROBE_SPACING)
    repeated_probes = hash_filter.repeats(
        blocks, lambda texts: _select_probes(texts, length)[2]
    )

    with Workspace(docs.sparkSession) as workspace:
        split_block = partial(_split_into_fragments, sieve=hash_filter, length=length)
        occurrences = workspace.store(
            blocks.visit(repeated_probes, split_block, _FRAGMENT_SCHEMA)
        )
        fragments = workspace.store(
            occurrences.groupBy("minimizer", "piece").agg(count("*").alias("copies"))
        )
        repeats = _find_repeats(fragments, length, pieces_per_minimizer, workspace)
        matches = salted_join(
            occurrences.select("digest", "block", "row", "start"), repeats, "digest"
        )
        start = col("start") + col("first")
        end = col("start") + col("last") + length
        spans = store(
            matches.select("block", "row", start.alias("start"), end.alias("end"))
        )
    return blocks.restore(spans, _remove_spans, _RESULT_SCHEMA)


def _select_probes(
    texts: TextBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and hashes of a sample of short substrings.

    Sampling is content-defined, so all copies of a passage produce the same probes.
    """
    sampling_hashes = arrays.sliding_integers(texts.data, 4)[:-1] * np.uint32(
        arrays.GOLDEN_GAMMA >> np.uint64(32)
    )
    starts = np.flatnonzero(sampling_hashes < (1 << 32) // _PROBE_SPACING)
    size = min(_PROBE_BYTES, length // 2)
    starts = starts[starts + size <= texts.ends[texts.text_at(starts)]]
    return starts, starts + size, arrays.span_hashes(texts.data, starts, starts + size)


def _find_candidate_regions(
    texts: TextBatch, is_repeated: Callable, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of maximal regions with no unique probe or text boundary."""
    starts, ends, hashes = _select_probes(texts, length)
    is_unique = ~is_repeated(hashes)
    boundary_starts = np.sort(np.concatenate([[-1], starts[is_unique], texts.ends]))
    boundary_ends = np.sort(np.concatenate([[0], ends[is_unique], texts.ends + 1]))
    starts = boundary_starts[:-1] + 1
    sizes = boundary_ends[1:] - 1 - starts
    return starts[sizes >= length], sizes[sizes >= length]


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimizer of each complete window of ``length`` bytes."""
    hashes = arrays.mix64(arrays.sliding_integers(data)[: len(data) - 7])
    ngram_size = 8
    while 2 * ngram_size <= min(_MINIMIZER_BYTES, length):
        hashes = arrays.mix64(hashes[:-ngram_size]) + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    ngrams_per_window = length - ngram_size + 1
    n_covered = 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes.view(np.int64)


def _split_into_fragments(
    block: dict, repeats: pa.Table, sieve: DuplicateHashFilter, length: int
) -> Iterator[dict]:
    is_repeated = sieve.lookup(repeats)
    for first_row, texts in iter_text_chunks(
        deserialize_table(block["inputs"])["text"]
    ):
        region_starts, sizes = _find_candidate_regions(texts, is_repeated, length)
        if not len(sizes):
            continue
        source_offsets = arrays.concat_ranges(region_starts, sizes)
        bounds = arrays.lengths_to_bounds(sizes)
        data = texts.data[source_offsets]
        minimizers = _minimizers(data, length)
        is_window = arrays.spans_to_mask(
            bounds[:-1], bounds[1:] - length + 1, len(minimizers)
        )
        run_starts, run_ends = arrays.true_runs(
            is_window, minimizers != np.roll(minimizers, 1)
        )

        # Periodic text can keep one minimizer indefinitely, so split runs every ``length`` windows.
        fragment_counts = -((run_starts - run_ends) // length)
        starts = np.repeat(run_starts, fragment_counts) + length * arrays.concat_ranges(
            0, fragment_counts
        )
        ends = (
            np.minimum(starts + length, np.repeat(run_ends, fragment_counts))
            + length
            - 1
        )
        fragments = arrays.slices(data, starts, ends)
        rows = texts.text_at(source_offsets[starts])
        yield {
            "row": first_row + rows,
            "start": source_offsets[starts] - texts.starts[rows],
            "minimizer": minimizers[starts],
            "piece": fragments,
            "digest": arrays.digests(fragments),
        }


def _find_repeats(
    fragments: DataFrame, length: int, max_fragments: int, workspace: Workspace
) -> DataFrame:
    """Return the offsets of the first and last repeated window in each fragment.

    The two windows overlap, so together they cover every window between them.
    """
    fragment_counts = fragments.groupBy("minimizer").count()
    skewed_keys = workspace.store(
        fragment_counts.where(col("count") > max_fragments).select("minimizer")
    )
    shards = fragments.join(skewed_keys, "minimizer", "left_anti").repartition(
        "minimizer"
    )
    sort_shards = partial(_sort_shards, length=length)
    repeats = shards.sortWithinPartitions("minimizer").mapInArrow(
        sort_shards, _REPEAT_SCHEMA
    )
    if skewed_keys.isEmpty():
        return repeats
    return repeats.union(
        _shard_by_window(
            salted_join(fragments, skewed_keys, "minimizer"), length, workspace
        )
    )


def _sort_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Group fragments into shards and suffix-sort each shard to find its repeats.

    The input must be sorted by minimizer. A minimizer is never split across shards.
    """
    pending_batches = []
    for batch in batches:
        fragments = pa.Table.from_batches([*pending_batches, batch])
        group_bounds = arrays.equal_run_bounds(fragments["minimizer"].to_numpy())
        group_sizes = arrays.segment_sums(text_sizes(fragments["piece"]), group_bounds)
        *complete_ranges, (pending_start, _) = arrays.chunk_ranges(
            group_sizes, SHARD_BYTES
        )
        for start, end in complete_ranges:
            yield _repeats_in_shard(
                fragments[group_bounds[start] : group_bounds[end]], length
            )
        pending_batches = fragments[group_bounds[pending_start] :].to_batches()
    if pending_batches:
        yield _repeats_in_shard(pa.Table.from_batches(pending_batches), length)


def _repeats_in_shard(shard: pa.Table, length: int) -> pa.RecordBatch:
    fragments = TextBatch(shard["piece"])
    symbols = fragments.data.astype(np.int64) + 1
    symbols[fragments.ends] = 257 + np.arange(len(fragments))
    suffixes = suffix_array(symbols)
    is_window = arrays.spans_to_mask(
        fragments.starts, fragments.ends - length + 1, len(symbols)
    )
    suffixes = np.compress(is_window[suffixes], suffixes)

    is_repeated = is_window & np.repeat(
        shard["copies"].to_numpy() > 1, np.diff(fragments.bounds)
    )
    prefixes = np.ndarray(
        len(symbols) - length, f"S{length}", fragments.data, strides=(1,)
    )[suffixes]
    same_as_next = np.flatnonzero(prefixes[:-1] == prefixes[1:])
    is_repeated[suffixes[same_as_next]] = is_repeated[suffixes[same_as_next + 1]] = True

    windows = np.flatnonzero(is_repeated)
    bounds = np.searchsorted(windows, fragments.bounds)
    matched_rows = np.flatnonzero(np.diff(bounds))
    starts = fragments.starts[matched_rows]
    return pa.record_batch(
        {
            "digest": arrays.digests(
                arrays.slices(fragments.data, starts, fragments.ends[matched_rows])
            ),
            "first": windows[bounds[matched_rows]] - starts,
            "last": windows[bounds[matched_rows + 1] - 1] - starts,
        }
    )


def _shard_by_window(
    fragments: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Shard suffixes by full window. All suffixes in a shard match, so no sort is needed."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in iter_text_chunks(batch["piece"]):
                starts = arrays.concat_ranges(
                    texts.starts, texts.ends - texts.starts - length + 1
                )
                fragment_indices = texts.text_at(starts)
                window_bytes = arrays.slices(texts.data, starts, starts + length)
                yield pa.record_batch(
                    {
                        "window": arrays.digests(window_bytes),
                        "digest": arrays.digests(texts.column.to_pylist()).take(
                            fragment_indices
                        ),
                        "offset": starts - texts.starts[fragment_indices],
                        "copies": batch["copies"].take(first_row + fragment_indices),
                    }
                )

    schema = "window binary, digest binary, offset long, copies long"
    windows = workspace.store(fragments.mapInArrow(explode_windows, schema))
    repeated_windows = (
        windows.groupBy("window").agg(F.sum("copies").alias("total")).where("total > 1")
    )
    offset_aggs = F.min("offset").alias("first"), F.max("offset").alias("last")
    return (
        salted_join(windows, repeated_windows, "window")
        .groupBy("digest")
        .agg(*offset_aggs)
    )


def _remove_spans(block: dict, received: pa.Table) -> Iterator[dict]:
    for first_row, texts in iter_text_chunks(
        deserialize_table(block["inputs"])["text"]
    ):
        spans = Spans(received, first_row, len(texts))
        sizes = texts.ends - texts.starts
        drop_mask = spans.mask(texts.bounds)
        drop_mask[texts.ends] = True
        yield {
            "kept": arrays.to_binary(
                texts.data[~drop_mask],
                arrays.lengths_to_bounds(sizes - spans.lengths()),
            ),
            "removed": spans.to_arrow(),
            "n_bytes": sizes,
            "n_removed": spans.lengths(),
        }

"""Remove passages duplicated from earlier documents, using a compacted de Bruijn graph.

Each window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, and each document is a walk in that graph.

1. A duplicate hash filter selects the edges that may occur in more than one document.
2. Walks over those edges are split into *segments* at nodes selected by hash. Copies of a passage
   split identically, so each distinct segment is added to the graph once, however frequent it is.
3. A *junction* is a node at which walks branch, merge, start or stop. Joining the junctions to the
   segments compacts their edges into nonbranching *paths*: a walk that traverses one edge of a
   path traverses the entire path.
4. Edge and node hashes only determine the graph structure. The words of each path are read from
   its source offsets, and a span is removed only if an earlier document contains the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tideline.functions.columns import column
from tideline.llm import arrays
from tideline.llm.blocks import SPANS_SCHEMA, Blocks, Spans, deserialize_table
from tideline.llm.frames import Workspace, salted_join, store
from tideline.llm.sieve import DuplicateHashFilter
from tideline.llm.texts import TextBatch, Words, iter_text_chunks
from tideline.sources.tables import to_struct_type

_MEAN_SEGMENT_EDGES = 64
_BYTES_PER_WORD = 5

_RESULT_SCHEMA = f"kept string, removed {SPANS_SCHEMA}, n_words long, n_removed long"
_OCCURRENCE_SCHEMA = "row int, doc_id long, start long, words binary, digest binary"
_NODE_SCHEMA = "segment long, offset long, inside boolean, node long, passage long"
_PATH_SCHEMA = "digest binary, doc_id long, offset long, n_words long, path binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace, and windows are matched against the original input.
    The text column is replaced by ``kept`` (the remaining words joined by single spaces),
    ``removed`` (the maximal spans of word indices, end exclusive), ``n_words`` and ``n_removed``.
    Existing columns with those names are overwritten.

    Returns one row per input row, treating null text as empty. Rows with the same id are not
    deduplicated against each other. Rows with a null id are excluded from matching: they have no
    words removed and cause no removals from other rows.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    inputs = {
        "doc_id": column(doc_id).cast("long"),
        "text": column(text).cast("binary"),
    }
    blocks = Blocks.store(
        docs, inputs, dropped=[text, *to_struct_type(_RESULT_SCHEMA).names]
    )
    hash_filter = DuplicateHashFilter(blocks.total_size() // _BYTES_PER_WORD)
    shared_edges = hash_filter.repeats(
        blocks, partial(_distinct_edge_hashes_per_document, k=window)
    )

    with Workspace(docs.sparkSession) as workspace:
        split_block = partial(_split_into_segments, sieve=hash_filter, k=window)
        occurrences = workspace.store(
            blocks.visit(shared_edges, split_block, _OCCURRENCE_SCHEMA)
        )
        segments = occurrences.groupBy("digest", "words").agg(
            F.min("doc_id").alias("doc_id")
        )
        segments = workspace.store(
            segments.withColumn("segment", monotonically_increasing_id())
        )
        paths = workspace.store(_compact_paths(segments, window))
        spans = store(_find_duplicate_spans(occurrences.drop("words"), paths))
    return blocks.restore(spans, _remove_spans, _RESULT_SCHEMA)


def _distinct_edge_hashes_per_document(texts: TextBatch, k: int) -> np.ndarray:
    """Return the edge hashes. A hash repeats only if it occurs in more than one document."""
    words = Words(texts)
    edges, is_complete = words.windows(k)
    order = np.flatnonzero(is_complete)[np.argsort(edges[is_complete])]
    edges = edges[order]
    doc_indices = words.text[order]
    duplicates = np.flatnonzero(
        (edges[1:] == edges[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    )
    return np.delete(edges, duplicates)


def _split_into_segments(
    block: dict, repeats: pa.Table, sieve: DuplicateHashFilter, k: int
) -> Iterator[dict]:
    is_shared = sieve.lookup(repeats)
    inputs = deserialize_table(block["inputs"])
    doc_ids = inputs["doc_id"].combine_chunks()
    for first_row, texts in iter_text_chunks(inputs["text"]):
        words = Words(texts)
        edges, is_complete = words.windows(k)
        is_boundary = words.windows(k - 1)[0] % np.uint64(_MEAN_SEGMENT_EDGES) == 0
        starts, ends = arrays.true_runs(is_complete & is_shared(edges), is_boundary)
        sizes = ends - starts + k - 1
        rows = words.text[starts]
        data, word_bounds = words.spaced(arrays.concat_ranges(starts, sizes))
        segments = arrays.to_binary(data, word_bounds[arrays.lengths_to_bounds(sizes)])
        yield {
            "row": first_row + rows,
            "doc_id": doc_ids.take(first_row + rows),
            "start": starts - words.bounds[rows],
            "words": segments,
            "digest": arrays.digests(segments.to_pylist()),
        }


def _compact_paths(segments: DataFrame, k: int) -> DataFrame:
    """Return the nonbranching paths that make up each segment."""
    nodes = segments.select("segment", "words").mapInArrow(
        partial(_list_nodes, k=k), _NODE_SCHEMA
    )
    is_junction = (F.min("passage") != F.max("passage")).alias("branches")
    junctions = nodes.groupBy("node").agg(is_junction).where("branches").select("node")
    # High-degree nodes are skewed join keys. Giving this side its own shuffle lets
    # adaptive query execution split the skewed partitions.
    junctions = junctions.hint("rebalance")
    splits = nodes.where("inside").join(junctions, "node").groupBy("segment")
    splits = splits.agg(sort_array(collect_list("offset")).alias("cuts"))
    return segments.join(splits, "segment", "left").mapInArrow(
        partial(_extract_paths, k=k), _PATH_SCHEMA
    )


def _list_nodes(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment node. ``passage`` is a hash of its incoming and outgoing edges."""
    for batch in batches:
        for first_row, texts in iter_text_chunks(batch["words"]):
            words = Words(texts)
            nodes, is_node = words.windows(k - 1)
            edges, has_outgoing = words.windows(k)
            outgoing = edges * has_outgoing
            edge_pair_hashes = arrays.mix64(np.roll(outgoing, 1)) + outgoing
            positions = np.flatnonzero(is_node)
            segment_indices = words.text[is_node]
            yield pa.record_batch(
                {
                    "segment": batch["segment"].take(first_row + segment_indices),
                    "offset": positions - words.bounds[segment_indices],
                    "inside": (has_outgoing & np.roll(has_outgoing, 1))[positions],
                    "node": nodes[positions].view(np.int64),
                    "passage": edge_pair_hashes[positions].view(np.int64),
                }
            )


def _extract_paths(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Split segments at their junctions and key each path by the digest of its actual words."""
    for batch in batches:
        segment_indices = []
        offsets = []
        sizes = []
        path_texts = []
        for row_index, row in enumerate(batch.select(["words", "cuts"]).to_pylist()):
            words = row["words"].split()
            bounds = [0, *(row["cuts"] or []), len(words) - k + 1]
            for start, stop in zip(bounds, bounds[1:]):
                segment_indices.append(row_index)
                offsets.append(start)
                sizes.append(stop - start + k - 1)
                path_texts.append(b" ".join(words[start : stop + k - 1]))
        source_columns = (
            batch.select(["digest", "doc_id"]).take(segment_indices).columns
        )
        columns = [
            *source_columns,
            pa.array(offsets),
            pa.array(sizes),
            arrays.digests(path_texts),
        ]
        yield pa.record_batch(
            columns, names=["digest", "doc_id", "offset", "n_words", "path"]
        )


def _find_duplicate_spans(occurrences: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the word spans whose path also occurs in an earlier document."""
    sources = paths.groupBy("path").agg(F.min("doc_id").alias("source_id"))
    grouped_paths = salted_join(paths.drop("doc_id"), sources, "path").groupBy("digest")
    segment_paths = grouped_paths.agg(
        collect_list(struct("offset", "n_words", "source_id")).alias("paths")
    )
    seen_paths = F.filter("paths", lambda path: path["source_id"] < col("doc_id"))
    duplicates = salted_join(occurrences, segment_paths, "digest").select(
        "block", "row", "start", inline(seen_paths)
    )
    start = col("start") + col("offset")
    end = start + col("n_words")
    return duplicates.select("block", "row", start.alias("start"), end.alias("end"))


def _remove_spans(block: dict, received: pa.Table) -> Iterator[dict]:
    for first_row, texts in iter_text_chunks(
        deserialize_table(block["inputs"])["text"]
    ):
        words = Words(texts)
        spans = Spans(received, first_row, len(texts))
        word_counts = np.diff(words.bounds)
        data, word_bounds = words.spaced(~spans.mask(words.bounds))
        deduplicated = arrays.to_binary(
            data, word_bounds[arrays.lengths_to_bounds(word_counts - spans.lengths())]
        )
        yield {
            "kept": pc.binary_slice(deduplicated, 0, -1).view(pa.string()),
            "removed": spans.to_arrow(),
            "n_words": word_counts,
            "n_removed": spans.lengths(),
        }

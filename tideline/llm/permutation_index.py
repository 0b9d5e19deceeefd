"""Approximate maximum inner product search using a permutation index.

Each vector is represented by a ranked list of its nearest *pivots*, and is added to each pivot's
posting list along with that pivot's rank (Amato and Savino, 2008). A query reads the posting lists
of its own nearest pivots, orders the vectors by Spearman's footrule distance between the two
rankings, and reranks them by exact score.

The index is sharded by a hash of the id rather than by pivot, so dense clusters of similar vectors
do not skew shard sizes. Within a shard, identical vectors are deduplicated into one entry holding
all their ids, so that duplicates do not displace other candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tideline.llm import arrays
from tideline.llm.blocks import serialize_table, deserialize_table
from tideline.llm.frames import bounded_sample, store

_SMALLEST_BLOCK, _LARGEST_BLOCK = 512, 16_384
_LEAST_TASKS_PER_CORE = 2
_MOST_TASKS_PER_CORE = 100
_VECTORS_PER_PRODUCT = 1024
_CELL_PLANES = 32


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index that represents each vector by its ``depth`` nearest unit-norm pivots."""

    pivots: np.ndarray
    depth: int
    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        depth: int = 64,
        shard_size: int = 16_384,
    ) -> PermutationIndex:
        """Index ``(vec_id, embedding)`` rows, sampling ``pivots`` distinct vectors as pivots.

        Rows are skipped if the id is null, or if the vector is null, zero, has a null or non-finite
        component, or does not have the most common dimension. Other columns are ignored.
        """
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        length, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors).where(
            size("embedding") == length
        )
        distinct_vectors = valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id")
        )
        sample = _to_matrix(
            bounded_sample(
                distinct_vectors.select(valid_vectors.columns), pivots
            ).toArrow(),
            length,
        )
        sample = sample / np.abs(sample).max(axis=1, keepdims=True)
        unit_pivots = sample / np.linalg.norm(sample, axis=1, keepdims=True)

        depth = min(depth, len(sample))
        n_shards = max(math.ceil(count / shard_size), 1)
        build_shard = partial(_build_shard, pivots=unit_pivots, depth=depth)
        sharded = valid_vectors.withColumn("shard", _hash_bucket(n_shards)).groupBy(
            "shard"
        )
        schema = "shard long, vectors binary, files binary"
        shards = store(sharded.applyInArrow(lambda rows: build_shard(rows), schema))
        return cls(unit_pivots, depth, shards, n_shards)

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the approximate top ``k`` for each query as ``(query_id, rank, vec_id, score)``.

        The score is the exact inner product in double precision. Ranks start at 1, with ties broken
        by smaller id. Rows with the query's own id are excluded, while other duplicate rows count
        as separate candidates. Queries are deduplicated, and those invalid for indexing are skipped.

        The number of candidates is adaptive. Each shard doubles the number of distinct vectors it
        reranks, in footrule order, until no new vector enters its top ``k`` or none remain. Every
        near-duplicate is scored, but a cluster of them counts as one vector towards that number.
        """
        valid_queries = _filter_valid_vectors(queries).where(
            size("embedding") == self.pivots.shape[1]
        )
        distinct_queries = store(valid_queries.distinct())
        cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = count_query_blocks(distinct_queries.count(), self.n_shards, cores)
        distinct_queries = distinct_queries.withColumns(
            {"block": _hash_bucket(n_blocks), "query": xxhash64("embedding")}
        )
        # Search is expensive relative to its input size, so prevent partition coalescing.
        n_partitions = min(n_blocks * self.n_shards, _MOST_TASKS_PER_CORE * cores)

        def replicate_and_group(
            rows: DataFrame, col_name: str, n_replicas: int
        ) -> GroupedData:
            replica_ids = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
            replicated = rows.withColumn(col_name, replica_ids).repartition(
                n_partitions, "shard", "block"
            )
            return replicated.groupBy("shard", "block")

        shards = replicate_and_group(self.shards, "block", n_blocks)
        cogrouped = shards.cogroup(
            replicate_and_group(distinct_queries, "shard", self.n_shards)
        )
        search_shard = partial(_search_shard, pivots=self.pivots, depth=self.depth, k=k)
        schema = "query_id long, query long, vec_id long, score double"
        shard_results = cogrouped.applyInArrow(
            lambda shard, block: search_shard(shard, block), schema
        )
        rank_window = Window.partitionBy("query_id", "query").orderBy(
            desc("score"), "vec_id"
        )
        ranked = shard_results.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def count_query_blocks(queries: int, shards: int, cores: int) -> int:
    """Return the block count. Each block replicates the index, so use few unless cores would idle."""
    blocks_to_fill_cores = min(
        _LEAST_TASKS_PER_CORE * cores / shards, queries / _SMALLEST_BLOCK
    )
    return math.ceil(max(queries / _LARGEST_BLOCK, blocks_to_fill_cores, 1))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_buckets))


def _to_matrix(
    rows: pa.Table, length: int, dtype: type | None = np.float64
) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return np.asarray(values, dtype).reshape(-1, length)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    rankings = [
        np.argsort(-vectors[start : start + _VECTORS_PER_PRODUCT] @ pivots.T)[
            :, :depth
        ].copy()
        for start in range(0, len(vectors), _VECTORS_PER_PRODUCT)
    ]
    return np.concatenate(rankings)


def _deduplicate_vectors(rows: pa.Table, length: int) -> pa.Table:
    """Return each distinct vector with its sorted row ids, ordered by smallest id."""
    rows = rows.sort_by("vec_id")
    _, first_indices, inverse = np.unique(
        _to_matrix(rows, length), return_index=True, return_inverse=True, axis=0
    )
    row_order = np.argsort(first_indices[inverse], kind="stable")
    bounds = arrays.equal_run_bounds(inverse[row_order])
    ids = arrays.to_lists(rows["vec_id"].to_numpy()[row_order], bounds)
    return pa.table(
        {"vec_ids": ids, "embedding": rows["embedding"].take(row_order[bounds[:-1]])}
    )


def _build_shard(rows: pa.Table, pivots: np.ndarray, depth: int) -> pa.Table:
    """Build a shard of distinct vectors, with a ``(row, position)`` posting list per pivot."""
    vectors = _deduplicate_vectors(rows, pivots.shape[1])
    nearest = _nearest_pivots(
        _to_matrix(vectors, pivots.shape[1]), pivots, depth
    ).ravel()
    postings = np.argsort(nearest, kind="stable").astype(np.int32)
    bounds = arrays.lengths_to_bounds(np.bincount(nearest, minlength=len(pivots)))
    row, position = (
        arrays.to_lists(values, bounds) for values in np.divmod(postings, depth)
    )
    inverted_index = serialize_table(pa.table({"row": row, "position": position}))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "vectors": [serialize_table(vectors)],
            "files": [inverted_index],
        }
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, pivots: np.ndarray, depth: int, k: int
) -> pa.Table:
    query_indices = [np.zeros(0, np.int64)]
    result_ids = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    if len(shard) and len(queries):
        rows, inverted_index = (
            deserialize_table(shard[name][0].as_py()) for name in ("vectors", "files")
        )
        posting_lists = [
            (row.values.to_numpy(), position.values.to_numpy())
            for row, position in zip(*inverted_index.columns)
        ]
        id_lists = rows["vec_ids"].combine_chunks()
        ids = id_lists.values.to_numpy()
        bounds = id_lists.offsets.to_numpy()
        min_ids = ids[bounds[:-1]]
        max_ids = ids[bounds[1:] - 1]
        vectors = _to_matrix(rows, pivots.shape[1], dtype=None)
        norms = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1).astype(
            np.float32
        )
        weights = _inverse_density_weights(vectors)
        query_vectors = _to_matrix(queries, pivots.shape[1])
        query_pivots = _nearest_pivots(query_vectors, pivots, depth)
        for i, query_vec_id in enumerate(queries["vec_id"].to_numpy()):
            distances = _footrule_distances(
                [posting_lists[pivot] for pivot in query_pivots[i]], len(vectors)
            )
            candidates = _rank_candidates(distances, depth, norms)
            has_other_id = (min_ids != query_vec_id) | (max_ids != query_vec_id)
            candidates = candidates[has_other_id[candidates]]
            top_indices, top_scores = _rerank(
                vectors,
                query_vectors[i],
                _candidate_batches(candidates, weights, 16 * k),
                k,
            )
            top_ids, top_scores = _expand_to_top_k_rows(
                top_indices, top_scores, ids, bounds, query_vec_id, k
            )
            query_indices.append(np.full(len(top_ids), i))
            result_ids.append(top_ids)
            scores.append(top_scores)
    query_ids, query_hashes = (
        queries.select(["vec_id", "query"]).take(np.concatenate(query_indices)).columns
    )
    columns = [
        query_ids,
        query_hashes,
        np.concatenate(result_ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, ["query_id", "query", "vec_id", "score"])


def _footrule_distances(
    posting_lists: list[tuple[np.ndarray, np.ndarray]], n_vectors: int
) -> np.ndarray:
    """Return each row's footrule distance to a query, given posting lists in its pivot order.

    A pivot missing from a ranking is treated as ranked one past the end.
    """
    depth = len(posting_lists)
    rows = np.concatenate([row_indices for row_indices, _ in posting_lists])
    max_positions = np.concatenate(
        [
            np.maximum(positions, rank)
            for rank, (_, positions) in enumerate(posting_lists)
        ]
    )
    return depth * (depth + 1) - 2 * np.bincount(rows, depth - max_positions, n_vectors)


def _rank_candidates(
    distances: np.ndarray, depth: int, norms: np.ndarray
) -> np.ndarray:
    """Rank rows by a score estimated from footrule distance (a proxy for angle) and norm."""
    similarities = 1 - distances.astype(np.float32) / (depth * (depth + 1))
    estimated_scores = (np.sqrt(similarities) + 0.01) * norms
    # The leading bits of a positive float preserve its order, and 16-bit keys sort in linear time.
    return np.argsort(
        ~(estimated_scores.view(np.uint32) >> 15).astype(np.uint16), kind="stable"
    )


def _inverse_density_weights(vectors: np.ndarray) -> np.ndarray:
    """Weight each vector by the inverse size of its random-hyperplane LSH bucket.

    Near-duplicates fall in the same bucket and share a total weight of 1. The hyperplanes are not
    derived from the pivots, because most pivots may lie in a single dense cluster.
    """
    normals = np.random.default_rng(0).normal(size=(vectors.shape[1], _CELL_PLANES))
    buckets = (vectors @ normals > 0) @ (1 << np.arange(_CELL_PLANES))
    _, bucket_indices, bucket_sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    return 1 / bucket_sizes[bucket_indices]


def _candidate_batches(
    candidates: np.ndarray, weights: np.ndarray, initial_weight: int
) -> Iterator[np.ndarray]:
    """Yield all candidates in batches that each double the cumulative weight.

    A single cluster of near-duplicates cannot fill a batch's weight budget.
    """
    cumulative_weights = np.cumsum(weights[candidates])
    target_weight = initial_weight
    start = 0
    while len(
        batch := candidates[
            start : np.searchsorted(cumulative_weights, target_weight, side="right")
        ]
    ):
        yield batch
        target_weight = 2 * target_weight
        start = start + len(batch)


def _rerank(
    vectors: np.ndarray, query: np.ndarray, batches: Iterator[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` indices and scores, with ties, stopping once a batch adds nothing."""
    top_indices = np.zeros(0, np.int64)
    scores = np.zeros(0)
    threshold = -np.inf
    for batch in batches:
        batch_scores = np.einsum("ij,j->i", vectors.take(batch, 0), query)
        qualifying = np.flatnonzero(batch_scores >= threshold)
        if not len(qualifying):
            break
        top_indices = np.append(top_indices, batch[qualifying])
        scores = np.append(scores, batch_scores[qualifying])
        if len(top_indices) >= k:
            threshold = np.partition(scores, -k)[-k]
            top_indices = top_indices[scores >= threshold]
            scores = scores[scores >= threshold]
    return top_indices, scores


def _expand_to_top_k_rows(
    top_indices: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    query_vec_id: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand deduplicated vectors to the top ``k`` ids and scores, excluding ``query_vec_id``."""
    max_ids_per_vector = k + np.count_nonzero(ids == query_vec_id)
    counts = np.minimum(
        bounds[top_indices + 1] - bounds[top_indices],
        max_ids_per_vector,
        dtype=np.int64,
    )
    candidate_ids = ids[arrays.concat_ranges(bounds[top_indices], counts)]
    scores = np.repeat(scores, counts)
    ranked = np.lexsort((candidate_ids, -scores))
    top_k = ranked[candidate_ids[ranked] != query_vec_id][:k]
    return candidate_ids[top_k], scores[top_k]

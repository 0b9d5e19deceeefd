"""Test permutation index recall and scores against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tideline.llm import queries
from tideline.llm.permutation_index import PermutationIndex, count_query_blocks

SCHEMA = "vec_id long, embedding array<float>"


def recall(rows, vectors: np.ndarray, k: int = 20) -> float:
    """Validate ranks and scores and return recall@k. Ids are row indices; every 20th row is a query."""
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors.astype(np.float64) @ vectors[query_id].astype(np.float64)
        scores[query_id] = -np.inf
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: -row.score,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[r.vec_id for r in neighbours]], 1e-12
        )
        hits += np.isin(
            np.argsort(-scores)[:k], [row.vec_id for row in neighbours]
        ).tolist()
    return np.mean(hits)


@pytest.mark.parametrize("length_spread", [0, 0.5])
def test_recall_across_multiple_shards(spark, length_spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 64)) * rng.lognormal(0, length_spread, (6000, 1))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(vectors)})
    )
    result_df = PermutationIndex.build(vectors_df, shard_size=3000).search(
        vectors_df.where("vec_id % 20 = 0")
    )
    assert recall(result_df.collect(), vectors) > 0.95


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(4, [-1.0, 0.0])] * 2 + list(enumerate(invalid_vectors, 10))
    vectors_df = corpora.with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "shard", "score"
    )
    queries_df = vectors_df.where("vec_id NOT IN (2, 3, 4)")
    result_df = PermutationIndex.build(vectors_df, shard_size=1).search(queries_df)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 4, -1),
        (0, 4, 4, -1),
    ]


def test_ties_among_many_duplicates_are_broken_by_smallest_id(spark):
    rows = [(n, [1.0, 2.0] if n % 3 else [-1.0, float(n)]) for n in range(3000)]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    queries_df = spark.createDataFrame([(1, [1.0, 0.0])], SCHEMA)
    result_df = PermutationIndex.build(vectors_df).search(queries_df, k=3)
    assert [row.vec_id for row in sorted(result_df.collect())] == [2, 4, 5]


@pytest.mark.parametrize("noise", [0, 1e-4])
def test_recall_with_large_duplicate_cluster(spark, noise):
    rng = np.random.default_rng(0)
    ids = np.arange(6000)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # The duplicates are close enough to every query to be early candidates, but are not in its top k.
    duplicate_mask = (ids % 3 == 1) & (ids % 20 != 0)
    vectors[duplicate_mask] = np.eye(64)[0] + rng.normal(
        0, noise, (duplicate_mask.sum(), 64)
    )
    vectors[::20, 0] = 0.25
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 20 = 0")
    )
    assert recall(result_df.collect(), vectors) > 0.98


def test_finds_low_norm_neighbour_among_high_norm_near_duplicates(spark):
    rng, basis = np.random.default_rng(0), np.eye(16)
    high_norm_vectors = rng.normal(0, 100, (100, 16))
    high_norm_vectors[:, 0] = rng.uniform(0.25, 0.5, 100)
    near_duplicates = 10 * basis[1] + rng.normal(0, 1e-3, (1000, 16))
    rows = list(
        enumerate(
            np.vstack([basis[0], basis[0], high_norm_vectors, near_duplicates]).tolist()
        )
    )
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    result_df = PermutationIndex.build(vectors_df, pivots=64).search(
        vectors_df.where("vec_id = 0")
    )
    assert min(result_df.collect()) == (0, 1, 1, 1)


def test_pivots_are_deduplicated(spark):
    rows = [(n, [1.0, 0.0] if n % 100 else [-1.0, float(n)]) for n in range(1000)]
    index = PermutationIndex.build(spark.createDataFrame(rows, SCHEMA), pivots=8)
    assert len(np.unique(index.pivots, axis=0)) == 8


def test_finds_neighbour_among_many_tied_scores(spark):
    tied_vectors = np.random.default_rng(0).normal(size=(1000, 16))
    tied_vectors[:, 0] = 0.125
    rows = list(
        enumerate(
            tied_vectors[np.argsort(-np.linalg.norm(tied_vectors, axis=1))].tolist()
        )
    )
    low_norm_vector = [0.25] + [0.0] * 15
    vectors_df = spark.createDataFrame([*rows, (1000, low_norm_vector)], SCHEMA)
    result_df = PermutationIndex.build(vectors_df).search(
        spark.createDataFrame([(0, low_norm_vector)], SCHEMA), k=3
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [1000, 1, 2]


def test_tied_duplicates_are_ordered_by_id_and_exclude_query(spark):
    rows = [(0, [1.0, 0.0])] * 9 + [
        (n, [1.0, float(n % 2)]) for n in (1, 2, 2, 3, 4, 5, 6)
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0"), k=5
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [1, 2, 2, 3, 4]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert PermutationIndex.build(vectors_df).search(vectors_df).collect() == []


@pytest.mark.parametrize(
    ("n_queries", "shards", "blocks"),
    [(0, 1, 1), (1024, 1, 2), (8192, 4, 4), (1 << 20, 1280, 64)],
)
def test_query_block_count_minimizes_index_replication(n_queries, shards, blocks):
    assert count_query_blocks(n_queries, shards, cores=8) == blocks


def test_nearest_neighbours_query(spark, recorded_dir):
    table = pq.read_table(f"{recorded_dir}/embeddings.parquet").sort_by("vec_id")
    rows = queries.nearest_neighbours(spark, recorded_dir).collect()
    assert recall(rows, np.array(table["embedding"].to_pylist())) > 0.95

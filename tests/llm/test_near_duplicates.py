"""Test that MinHash estimates are unbiased and duplicate classes match an all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset, create_docs_df, generate_prose
from tideline.llm import queries
from tideline.llm.bag_minhash import ShingleBags, compute_signatures
from tideline.llm.components import connected_components
from tideline.llm.frames import Workspace
from tideline.llm.near_duplicates import NearDuplicateDetector
from tideline.llm.texts import TextBatch


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ["a " * 3, "a " * 4],
        ["a " * 1000 + "b " * 37, "a " * 700 + "b " * 90 + "c"],
        [generate_prose(1, 4000), generate_prose(2, 3000)],
    ],
    ids=["few", "heavy", "many"],
)
def test_signature_match_rate_estimates_weighted_jaccard(texts):
    signature_a, signature_b = compute_signatures(
        ShingleBags(TextBatch(texts), 1), 20_000
    )
    expected = brute_force.weighted_jaccard(
        *(brute_force.count_shingles(text, 1) for text in texts)
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.012)


@pytest.mark.parametrize("links_per_block", [1, 10_000])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr("tideline.llm.components.LINKS_PER_BLOCK", links_per_block)
    path_nodes = random.Random(0).sample(range(16), 16)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 999)),
    ]
    with Workspace(spark) as workspace:
        edges_df = spark.createDataFrame(edges, "node long, other long").repartition(8)
        labels_df = connected_components(edges_df, workspace)
        expected = [
            *((n, 0) for n in range(1, 16)),
            *((n, 100) for n in range(101, 1000)),
        ]
        assert to_multiset(labels_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize("crowded", [2, 1000])
def test_near_threshold_duplicates_and_shared_passages(spark, crowded):
    base_text = generate_prose(0, 150)
    unique_words = [f"w{n}" for n in range(104)]
    texts = [apply_random_edits(base_text, 1 + seed % 4, seed) for seed in range(60)]
    texts += [f"{base_text} {generate_prose(seed, 25)}" for seed in range(1, 40)]
    texts += [" ".join(unique_words[:size]) for size in (104, 84, 67)] + [
        "ha " * 50,
        "ha " * 500,
    ]
    docs = [*enumerate(texts, 100), *corpora.edge_case_documents()]
    result_df = (
        NearDuplicateDetector(crowded=crowded)
        .classes(create_docs_df(spark, docs))
        .select("doc_id", "class_id")
    )
    expected = zip(
        (doc_id for doc_id, _ in docs), brute_force.near_duplicate_classes(docs)
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_class(spark):
    a, b, c = (generate_prose(seed, 200) for seed in range(3))
    docs = [
        (5, a),
        (5, a),
        (None, a),
        (9, apply_random_edits(a, 1, 0)),
        (5, b),
        (None, c),
        (1, None),
        (2, " "),
    ]
    input_df = corpora.with_clashing_columns(
        create_docs_df(spark, docs), "identity", "doc", "n"
    )
    deduplicated_df = NearDuplicateDetector().keep_one(input_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [(5, a), (5, b), (None, c), (1, None)]
    )
    corpora.assert_clashing_columns_survive(rows)


def test_empty_table(spark):
    assert NearDuplicateDetector().classes(create_docs_df(spark, [])).collect() == []


def test_near_duplicate_classes_query(spark, recorded_dir):
    docs = corpora.read_documents(recorded_dir)
    expected = zip(
        (doc_id for doc_id, _ in docs), brute_force.near_duplicate_classes(docs)
    )
    assert to_multiset(
        queries.near_duplicate_classes(spark, recorded_dir).collect()
    ) == to_multiset(expected)

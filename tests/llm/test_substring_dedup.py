"""Test removal of passages seen in earlier documents against a brute-force reference."""

import random

import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset, create_docs_df, generate_prose
from tideline.llm import queries
from tideline.llm.substring_dedup import remove_repeated_passages


def assert_matches_brute_force(spark, docs, window):
    input_df = corpora.with_clashing_columns(
        create_docs_df(spark, docs), "kept", "N_WORDS"
    )
    rows = remove_repeated_passages(input_df, window).collect()
    expected = brute_force.remove_duplicate_passages(docs, window)
    assert to_multiset(
        (row.doc_id, row.kept, row.removed) for row in rows
    ) == to_multiset((doc_id, *result) for (doc_id, _), result in zip(docs, expected))
    assert all(
        row.n_words - row.n_removed == len(brute_force.split_words(row.kept))
        for row in rows
    )
    corpora.assert_clashing_columns_survive(rows)


def test_handles_edge_case_documents(spark):
    assert_matches_brute_force(spark, corpora.edge_case_documents(), 13)


def test_keeps_each_passage_segment_in_its_earliest_document(spark):
    docs = [
        (1, "c d e"),
        (2, "a b c d e f g"),
        (3, "x a b\nc d  e f g y"),
        (4, "p q r p q r"),
    ]
    rows = (
        remove_repeated_passages(create_docs_df(spark, docs), 3)
        .select("doc_id", "kept")
        .collect()
    )
    assert dict(rows) == {1: "c d e", 2: "a b f g", 3: "x y", 4: "p q r p q r"}


@pytest.mark.parametrize(("window", "words"), [(2, 70), (13, 2)])
def test_handles_ngram_graphs_with_branches_and_cycles(spark, window, words):
    rng = random.Random(window)
    token_lists = (rng.choices(range(words), k=rng.randrange(150)) for _ in range(60))
    docs = [
        (doc_id, " ".join(map(str, tokens)))
        for doc_id, tokens in enumerate(token_lists)
    ]
    assert_matches_brute_force(spark, docs, window)


def test_deduplicates_passage_shared_by_many_documents(spark):
    docs = [
        (
            n,
            f"{generate_prose(n, 5)} {generate_prose(0, 15)} {generate_prose(-n - 900, 5)}",
        )
        for n in range(1, 900)
    ]
    assert_matches_brute_force(spark, docs, 13)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, recorded_dir):
    docs = corpora.read_documents(recorded_dir)
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(brute_force.split_words(deduped_text)),
            brute_force.sha256(deduped_text),
        )
        for (doc_id, text), (deduped_text, _) in zip(
            docs, brute_force.remove_duplicate_passages(docs, 13)
        )
        for n_words in [len(brute_force.split_words(text))]
    ]
    assert to_multiset(
        queries.substring_dedup(spark, recorded_dir).collect()
    ) == to_multiset(expected)

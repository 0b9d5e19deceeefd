"""Test suffix sorting and byte-level deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from tests.llm.corpora import to_multiset, create_docs_df, generate_prose
from tideline.llm import queries
from tideline.llm.suffix_array import suffix_array
from tideline.llm.suffix_dedup import remove_repeated_bytes


@given(st.lists(st.sampled_from([1, 2, 2**31]), max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def assert_matches_brute_force(spark, docs, length, **options):
    input_df = corpora.with_clashing_columns(
        create_docs_df(spark, docs), "kept", "N_BYTES"
    )
    rows = remove_repeated_bytes(input_df, length, **options).collect()
    expected = brute_force.without_repeated_bytes([text for _, text in docs], length)
    assert to_multiset(
        (row.doc_id, row.kept, row.removed) for row in rows
    ) == to_multiset((doc_id, *result) for (doc_id, _), result in zip(docs, expected))
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
    corpora.assert_clashing_columns_survive(rows)


def test_handles_edge_case_documents(spark):
    assert_matches_brute_force(spark, corpora.edge_case_documents(), 200)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=600))
    docs = [(1, text), (2, text[:199]), (3, text[199:398]), (4, f"<{text[400:]}>")]
    rows = (
        remove_repeated_bytes(create_docs_df(spark, docs, 1))
        .select("doc_id", "removed")
        .collect()
    )
    assert to_multiset(rows) == to_multiset(
        [(1, [(400, 600)]), (2, []), (3, []), (4, [(1, 201)])]
    )


@pytest.mark.parametrize("length", [8, 21])
def test_handles_dense_overlaps_with_small_alphabet(spark, length):
    rng = random.Random(length)
    alphabet = "ab\0\n" if length == 8 else "a\0"
    docs = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(400)))) for n in range(80)
    ]
    assert_matches_brute_force(spark, docs, length)


def test_handles_minimizer_overflow_from_passage_in_many_contexts(spark):
    passage = generate_prose(0, 60)
    docs = [
        (
            n,
            generate_prose(n, 30)
            + passage[n % 40 :]
            + generate_prose(n % 50 + 500, 30),
        )
        for n in range(1, 90)
    ]
    assert_matches_brute_force(spark, docs, 200, pieces_per_minimizer=3)


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(create_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, recorded_dir):
    docs = corpora.read_documents(recorded_dir)
    results = brute_force.without_repeated_bytes([text for _, text in docs], 200)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            brute_force.sha256(deduped_bytes),
        )
        for (doc_id, text), (deduped_bytes, spans) in zip(docs, results)
        for n_bytes in [len(text.encode())]
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, recorded_dir).collect()
    ) == to_multiset(expected)

"""Test that BPE encoding matches tiktoken and that decoding is lossless."""

import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import current_timestamp, expr

from tests.llm import corpora
from tests.llm.brute_force import sha256
from tests.llm.corpora import to_multiset, create_docs_df
from tideline.llm import bpe, queries
from tideline.llm.vocabulary import Vocabulary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@given(
    text=st.text(
        st.characters(max_codepoint=0x7FF) | st.sampled_from(" \n'sa1\u3000😀")
    )
)
def test_bpe_merges_match_tiktoken(vocabulary, expected_ids, text):
    words = vocabulary.splitter()(text)
    ids = [token for word in words for token in vocabulary.encode_word(word.encode())]
    assert ids == expected_ids(text)


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary, expected_ids):
    # An apostrophe starts a new word after a letter or digit, but attaches to a preceding symbol.
    text = "".join(
        f"{chr(code)}'s" for code in range(0x40000) if not 0xD800 <= code < 0xE000
    )
    words = map(str.encode, vocabulary.splitter()(text))
    assert [
        token for word in words for token in vocabulary.encode_word(word)
    ] == expected_ids(text)


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    docs = [*corpora.edge_case_documents(), (12, "ab" * 20_000), (13, " " * 5000 + "x")]
    input_df = corpora.with_clashing_columns(
        create_docs_df(spark, docs), "token_ids", "decoded"
    )
    input_df = input_df.withColumns(
        {"seen": current_timestamp(), "tags": expr("map('a', 1)")}
    )
    rows = bpe.decode(bpe.encode(input_df, vocabulary), vocabulary).collect()
    assert to_multiset(
        (row.doc_id, row.token_ids, row.decoded) for row in rows
    ) == to_multiset(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in docs
    )
    assert all(row.seen and row.tags == {"a": 1} for row in rows)
    corpora.assert_clashing_columns_survive(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_tokens(spark, vocabulary, texts):
    docs_df = create_docs_df(spark, list(enumerate(texts))).select("text")
    assert [row.token_ids for row in bpe.encode(docs_df, vocabulary).collect()] == [
        []
    ] * len(texts)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64], [64, None], [-1], [vocabulary.size]]
    input_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(input_df, vocabulary).collect()]
    assert decoded == [None, b"", b"a", None, None, None]


def test_only_words_and_their_ids_are_shuffled(spark, vocabulary, capsys):
    bpe.encode(create_docs_df(spark, [(1, "a b")]), vocabulary).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("blocks")
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_bpe_round_trip_query(spark, recorded_dir, expected_ids):
    expected = [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, text in corpora.read_documents(recorded_dir)
        for ids in [expected_ids(text)]
    ]
    assert to_multiset(
        queries.bpe_round_trip(spark, recorded_dir).collect()
    ) == to_multiset(expected)

"""Tests for tokenization, word operators and message serialization."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, emitted
from tideline.functions.text import NON_WORD, SPACE, UNICODE_WORD, split_on
from tideline.jobs.words import query_tokens
from tideline.operators.counts import count_by
from tideline.operators.messages import from_messages, to_messages
from tideline.operators.words import (
    reverse_words,
    tokenize,
    word_count,
    build_word_edges,
)


def lines(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "value STRING")


def split_texts(spark, texts, pattern):
    return [
        row[0]
        for row in lines(spark, *texts).select(split_on("value", pattern)).collect()
    ]


def test_split_drops_only_trailing_empty_tokens(spark):
    cases = [
        ("a b.", ["a", "b"], ["a", "b."]),
        (" a  b ", ["", "a", "b"], ["", "a", "", "b"]),
        ("", [""], [""]),
        (" ", [], []),
        ("...", [], ["..."]),
        ("café x", ["caf", "x"], ["café", "x"]),
        ("你好 a", ["", "a"], ["你好", "a"]),
        ("a b a  \n", ["a", "b", "a"], ["a", "b", "a", "", "\n"]),
        (None, None, None),
    ]
    texts, words, tokens = map(list, zip(*cases))
    assert split_texts(spark, texts, NON_WORD) == words
    assert split_texts(spark, texts, SPACE) == tokens


@pytest.mark.parametrize("pattern", [NON_WORD, SPACE, "a|,"])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(st.lists(st.text("ab_1 ,.é\n", max_size=8), min_size=100, max_size=100))
def test_split_matches_python_reference(spark, pattern, texts):
    def reference_split(text):
        parts = re.split(pattern, text, flags=re.ASCII)
        while text and parts and not parts[-1]:
            parts.pop()
        return parts

    assert split_texts(spark, texts, pattern) == [
        reference_split(text) for text in texts
    ]


def test_word_count_does_not_truncate_long_text(spark):
    text = "start" + "." * 500_000 + "word " * 50_000 + "end" + "." * 500_000
    assert to_multiset(word_count(lines(spark, text))) == to_multiset(
        [("start", 1), ("word", 50_000), ("end", 1)]
    )


def test_tokenize_preserves_other_columns(spark):
    df = spark.createDataFrame(
        [(1, "a b"), (2, None), (3, "!")], "id INT, `the.text` STRING"
    )
    assert to_multiset(tokenize(df, "the.text")) == to_multiset([(1, "a"), (1, "b")])


def test_word_count_is_case_sensitive_and_counts_empty_tokens(spark):
    counts = word_count(lines(spark, "Tide tide, tide", "(tide)", "", None))
    assert to_multiset(counts) == to_multiset([("Tide", 1), ("tide", 3), ("", 2)])


def test_word_count_accepts_custom_token_pattern(spark):
    counts = word_count(
        lines(spark, " café cafe\u0301, 你好"), pattern=UNICODE_WORD, gaps=False
    )
    assert to_multiset(counts) == to_multiset(
        [("café", 1), ("cafe\u0301", 1), ("你好", 1)]
    )


def test_reverse_words_keeps_duplicates_and_accepts_any_column_names(spark):
    reversed_df = reverse_words(lines(spark, "ebb, ebb flow"), names=("词", "a.b"))
    assert reversed_df.columns == ["词", "a.b"]
    assert to_multiset(reversed_df) == Counter({("ebb", "bbe"): 2, ("flow", "wolf"): 1})


def test_word_edges_are_undirected_and_do_not_span_lines(spark):
    edges = build_word_edges(lines(spark, "b a b b c", "d", "c, b", None))
    assert to_multiset(edges) == to_multiset([("a", "b", 2), ("b", "c", 2)])


def test_line_counts_round_trip_through_messages(spark):
    messages = to_messages(
        count_by(lines(spark, "a, b", "a, b", "", "x,1", None), "value")
    )
    assert to_multiset(messages) == to_multiset(
        [("a, b,2",), (",1",), ("x,1,1",), ("null,1",)]
    )
    assert to_multiset(from_messages(messages)) == to_multiset(
        [("a, b", 2), ("", 1), ("x,1", 1), ("null", 1)]
    )


def test_malformed_messages_are_skipped(spark):
    malformed = [None, "", "7", "a,", "a,-1", "a,1 ", "a,1\n", "a," + "1" * 19]
    assert to_multiset(from_messages(lines(spark, "a,007", *malformed))) == to_multiset(
        [("a", 7)]
    )


def test_streaming_sql_supports_aggregation(inbox, output, checkpoint):
    sql = "SELECT length(value) AS letters, count(*) AS tokens FROM w GROUP BY 1"
    job = query_tokens(inbox.stream, output, checkpoint, sql, mode="update")
    inbox.send("to be,")
    assert emitted(job) == to_multiset([(2, 1), (3, 1)])
    inbox.send("or")
    assert emitted(job) == to_multiset([(2, 2)])

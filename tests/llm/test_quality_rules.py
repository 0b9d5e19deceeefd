"""Test base statistics against a brute-force reference and line classification on synthetic pages."""

import pytest

from tests.llm import corpora
from tests.llm.brute_force import base_statistics
from tests.llm.corpora import to_multiset, create_docs_df, generate_prose
from tideline.llm import queries
from tideline.llm.labels import is_held_out
from tideline.llm.quality_rules import QualityRules, fit_line_model

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module")
def unlabelled_rules(spark):
    labels_df = spark.createDataFrame(
        [(1, None), (None, 1)], "doc_id long, quality int"
    )
    return QualityRules(fit_line_model(create_docs_df(spark, [(1, "text")]), labels_df))


def assert_counts_match(rows, docs):
    actual = [(row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in rows]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *base_statistics(text)) for doc_id, text in docs
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_handles_edge_case_documents(spark, unlabelled_rules):
    extra_docs = [(20, "a\n\n \na\na \n \na\r\na"), (21, "a b"), (22, "c a b c")]
    docs = corpora.edge_case_documents() + extra_docs
    input_df = corpora.with_clashing_columns(
        create_docs_df(spark, docs, 1), "kept", "N_WORDS"
    )
    rows = unlabelled_rules.judge(input_df).collect()
    assert_counts_match(rows, docs)
    corpora.assert_clashing_columns_survive(rows)
    filtered_rows = (
        unlabelled_rules.filter(input_df).select("doc_id", "text", "kept").collect()
    )
    assert to_multiset(filtered_rows) == to_multiset(
        (row.doc_id, row.text, "mine") for row in rows if row.kept
    )


def test_filters_on_content_line_ratio(spark, unlabelled_rules):
    body = generate_prose(1, 80).replace("\n", " ")
    menu = "Home | Gardens | Tickets | Contact | Login"
    links = "\n".join(
        " | ".join(generate_prose(seed, 8).split()) + " |" for seed in range(30)
    )
    docs = [
        (1, f"{menu}\n{body}\nCopyright 2019 Gardens Ltd."),
        (2, f"{links}\n{body}"),
    ]
    article, index_page = (
        unlabelled_rules.judge(create_docs_df(spark, docs)).orderBy("doc_id").collect()
    )
    assert (article.line_is_content, article.kept) == ([False, True, False], True)
    assert index_page.line_is_content == [False] * 30 + [True]
    assert not index_page.base_failed and not index_page.kept


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_no_rows(spark, unlabelled_rules, docs):
    assert unlabelled_rules.filter(create_docs_df(spark, docs)).collect() == []


def test_accuracy_on_held_out_documents(spark, recorded_dir):
    docs_df, labels_df = (
        queries.read_table(spark, recorded_dir, name)
        for name in ("documents", "labels")
    )
    evaluated_df = QualityRules(
        fit_line_model(docs_df, labels_df.where(~is_held_out()))
    ).judge(docs_df)
    rows = (
        evaluated_df.join(labels_df.where(is_held_out()), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == row.quality for row in rows) >= 0.98 * len(rows) > 0


def test_query_matches_brute_force(spark, recorded_dir):
    rows = queries.quality_verdicts(spark, recorded_dir).collect()
    assert_counts_match(rows, corpora.read_documents(recorded_dir))

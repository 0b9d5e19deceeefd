"""Test that the rule ensemble is sparse, accurate and never trained on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, struct

from tests.llm import corpora
from tests.llm.corpora import to_multiset, create_docs_df, generate_prose
from tideline.llm import queries
from tideline.llm.quality_classifier import fit_quality_model, score_quality
from tideline.llm.rule_ensemble import fit_rule_ensemble

LABELS_SCHEMA = "doc_id long, quality int"


def test_compiled_rules_recover_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )
    labels = ((train_features["a"] > 0.5) & (train_features["b"] <= 0.6)) ^ (
        rng.random(3000) < 0.05
    )
    model = fit_rule_ensemble(train_features, labels.astype(int))
    test_df = spark.createDataFrame(pa.table(test_features))
    is_correct = (model.probability(struct("*")) > 0.5) == expr("a > 0.5 AND b <= 0.6")
    assert test_df.where(is_correct).count() > 0.98 * 3000
    assert len(model.weights) < 25
    assert all(
        condition in str(model).splitlines()[1] for condition in ("a > 0.", "b <= 0.")
    )


def test_scores_edge_case_documents(spark):
    good_docs = [(n, generate_prose(n, 90)) for n in range(100, 130)]
    bad_docs = [(n, "$$ " * n) for n in range(30, 60)]
    docs = [*corpora.edge_case_documents(), *good_docs, *bad_docs]
    labels = (
        [(n, 1) for n, _ in good_docs]
        + [(n, 0) for n, _ in bad_docs]
        + [(None, 1), (1, 0), (4, None)]
    )
    input_df = corpora.with_clashing_columns(
        create_docs_df(spark, docs), "score", "statistics", "quality"
    )
    model = fit_quality_model(
        input_df, spark.createDataFrame(labels + labels[:3], LABELS_SCHEMA)
    )
    rows = score_quality(input_df, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert to_multiset(row[:2] for row in rows) == to_multiset(docs)
    assert all(0 < row.score < 1 for row in rows)
    assert scores[1] == scores[2] and scores[30] < 0.1 and scores[100] > 0.9
    corpora.assert_clashing_columns_survive(rows)


def test_handles_empty_input(spark):
    model = fit_quality_model(
        create_docs_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(create_docs_df(spark, []), model).collect() == []
    assert score_quality(create_docs_df(spark, [(1, None)]), model).first().score == 0.5


def test_query_is_accurate_without_label_leakage(spark, recorded_dir, tmp_path):
    labels = pq.read_table(f"{recorded_dir}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["quality"] for row in labels}
    rows = queries.quality_scores(spark, recorded_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_preds = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, predicted in held_out_preds.items()
            ]
        )
        > 0.95
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_preds)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{recorded_dir}/documents.parquet")
    assert to_multiset(
        queries.quality_scores(spark, str(tmp_path)).collect()
    ) == to_multiset(rows)

"""Test source mixing: per-source targets, epoch counts and weighted sampling."""

from collections import defaultdict

import pytest

from tests.llm import corpora
from tests.llm.brute_force import split_words
from tests.llm.corpora import to_multiset
from tests.support import get_physical_plan
from tideline.llm import queries
from tideline.llm.mixing import SourceMixer, cyclic_weights

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return targets


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        epochs = source_rows[0].target // sizes[source] if sizes[source] else 0
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_rows_and_sources(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("tideline.llm.mixing.MAX_BROADCAST_BYTES", broadcast_bytes)
    sources = [None, "", "Z", "a", "\uffff", "😀"]
    docs = [
        (*doc, sources[i % 6]) for i, doc in enumerate(corpora.edge_case_documents())
    ]
    docs += [(20, None, "wordless"), *[(21, "two words", "same")] * 30]
    input_df = corpora.with_clashing_columns(
        spark.createDataFrame(docs, SCHEMA), "size", "doc"
    )
    mixer = SourceMixer(cyclic_weights(input_df))
    rows = mixer.plan(input_df).collect()
    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in docs]
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        expected_sizes
    )
    assert_meets_targets(rows)
    corpora.assert_clashing_columns_survive(rows)

    mixed_df = mixer.apply(input_df.repartition(5))
    assert mixed_df.columns == input_df.columns
    expected = [
        (row.doc_id, row.text, "mine") for row in rows for _ in range(row.copies)
    ]
    assert to_multiset(
        mixed_df.select("doc_id", "text", "size").collect()
    ) == to_multiset(expected)


def test_sampling_is_weighted_by_quality(spark):
    quality_expr = "array(1, 9, NULL, double('NaN'))[int(id % 4)] AS quality"
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source", quality_expr
    )
    mixed_df = SourceMixer(
        cyclic_weights(docs_df), share=0.05, quality="quality"
    ).apply(docs_df)
    buckets = [row.doc_id % 4 for row in mixed_df.collect()]
    assert len(buckets) == 400
    assert (
        6 < buckets.count(1) / buckets.count(0) < 12
        and buckets.count(2) + buckets.count(3) < 3
    )


def test_documents_are_not_shuffled(spark, recorded_dir):
    docs_df = queries.read_table(spark, recorded_dir, "documents")
    plan = get_physical_plan(SourceMixer(cyclic_weights(docs_df)).apply(docs_df))
    assert "BroadcastHashJoin" in plan and "partitioning(" not in plan


def test_sampling_cutoff_splits_identical_rows(spark):
    docs_df = spark.range(9000).selectExpr(
        "1L AS doc_id", "'two words' AS text", "'a' AS source"
    )
    plan_df = SourceMixer(cyclic_weights(docs_df), share=1.375).plan(docs_df)
    assert dict(plan_df.groupBy("copies").count().collect()) == {2: 3375, 1: 5625}


def test_empty_table(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    assert SourceMixer(cyclic_weights(docs_df)).plan(docs_df).collect() == []


def test_source_mix_query(spark, recorded_dir):
    rows = queries.source_mix(spark, recorded_dir).collect()
    docs = corpora.read_documents(recorded_dir)
    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, text in docs]
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        expected_sizes
    )
    assert_meets_targets(rows)

"""Test that fitted models are unchanged by a save/load round trip."""

import numpy as np
import pytest

from tests.llm.corpora import to_multiset, create_docs_df
from tideline.llm import model_files
from tideline.llm.permutation_index import PermutationIndex
from tideline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tideline.llm.secret_scan import fit_secret_tagger


def test_chain_model_round_trip(spark, output):
    fitted = fit_secret_tagger(create_docs_df(spark, []))
    model_files.save_chain_model(spark, fitted, output)
    loaded = model_files.load_chain_model(spark, output)
    np.testing.assert_array_equal(loaded.weights, fitted.weights, strict=True)
    np.testing.assert_array_equal(loaded.transitions, fitted.transitions, strict=True)


def test_rule_ensemble_round_trip(spark, output):
    words, symbols = np.random.default_rng(0).random((2, 400))
    labels = ((words > 0.4) & (symbols < 0.7)).astype(int)
    fitted = fit_rule_ensemble({"words": words, "symbols": symbols}, labels)
    model_files.save_rule_ensemble(spark, fitted, output)
    assert fitted.weights and model_files.load_rule_ensemble(spark, output) == fitted


@pytest.mark.parametrize("count", [0, 40])
def test_index_round_trip(spark, output, count):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(count, 4)).tolist()))
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    index = PermutationIndex.build(vectors_df, shard_size=15)
    model_files.save_index(spark, index, output)
    actual = model_files.load_index(spark, output).search(vectors_df, k=3).collect()
    assert len(actual) == 3 * count and to_multiset(actual) == to_multiset(
        index.search(vectors_df, k=3).collect()
    )


def test_save_does_not_overwrite_existing_model(spark, output):
    model_files.save_rule_ensemble(spark, RuleEnsemble(1.0, {}), output)
    with pytest.raises(FileExistsError):
        model_files.save_rule_ensemble(spark, RuleEnsemble(2.0, {}), output)
    assert model_files.load_rule_ensemble(spark, output).intercept == 1.0

"""Test that CRF decoding finds the optimal path and that training learns label transitions."""

import itertools

import numpy as np
import pytest

from tideline.llm.arrays import lengths_to_bounds
from tideline.llm.crf import FEATURE_VALUES, ChainModel, fit_chain_model


@pytest.mark.parametrize("spread", [0.5, 3, 10])
def test_viterbi_matches_exhaustive_search(spread):
    rng = np.random.default_rng(0)
    model = ChainModel(
        spread * rng.normal(size=(2, FEATURE_VALUES, 3)), rng.normal(size=(4, 3))
    )
    bounds = lengths_to_bounds(rng.integers(0, 6, 150))
    features = list(rng.integers(0, FEATURE_VALUES, (2, bounds[-1])))

    def find_best_path(emissions):
        def score_path(path):
            steps = zip(emissions, (-1, *path), path)
            return sum(
                emission[curr] + model.transitions[prev, curr]
                for emission, prev, curr in steps
            )

        return max(itertools.product(range(3), repeat=len(emissions)), key=score_path)

    sequence_emissions = np.split(model.emissions(features), bounds[1:-1])
    expected = [
        label for emissions in sequence_emissions for label in find_best_path(emissions)
    ]
    assert model.decode(features, bounds).tolist() == expected


def test_transitions_propagate_labels_across_identical_features():
    features = np.tile([1, 0, 0, 0, 2, 0, 0, 0], 30)
    labels = np.tile([0] * 4 + [1] * 4, 30)
    bounds = lengths_to_bounds([4] * 60)
    model = fit_chain_model([features], labels, bounds, n_labels=2)
    assert model.decode([features], bounds).tolist() == labels.tolist()

import random

import numpy as np
import pytest

from freshjoin.llm.ordinal import SparseRows, fit_ordinal_model
from tests.llm.corpora import (
    generate_repetitive_text,
    generate_unique_text,
)

NON_TOXIC_WORDS = generate_unique_text(0, 60).split()


def generate_text_with_insults(num_insults, seed, num_words=40):
    """Generate non-toxic text followed by synthetic insults (words prefixed with `zorblat`)."""
    insults = (
        f"Zorblat{suffix}!"
        for suffix in generate_unique_text(seed, num_insults).split()
    )
    return " ".join(
        [
            generate_repetitive_text(random.Random(seed), num_words, NON_TOXIC_WORDS),
            *insults,
        ]
    )


def test_ordinal_model_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((6_000, 30)) < 0.2
    weights = np.append([3.0, 1.5, -2.0], np.zeros(27))
    thresholds = np.array([-0.5, 1.0, 3.0])
    labels = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=6_000)
    )
    features = SparseRows(*np.nonzero(feature_mask), np.ones(feature_mask.sum()), 6_000)
    model = fit_ordinal_model(features, 30, labels, np.ones(6_000), penalty=1.0)
    assert model.weights == pytest.approx(weights, abs=0.25)
    assert model.thresholds == pytest.approx(thresholds, abs=0.25)
    assert model.exceedance(features).sum(axis=1).mean() == pytest.approx(
        labels.mean(), abs=0.02
    )

import numpy as np
import pytest

from freshjoin.llm.additive_model import BoostingConfig, fit_additive_model
from freshjoin.llm.quality import FEATURES, text_features
from tests.llm.corpora import (
    generate_unique_text,
    to_string_array,
)


def generate_text(doc_id):
    """Generate synthetic text, corrupting every third document in one of three ways."""
    clean = generate_unique_text(doc_id, 30 + doc_id % 50)
    corrupted = [
        clean.upper(),
        clean.replace(" ", "## "),
        clean.split()[0].ljust(10) * 40,
    ]
    return clean if doc_id % 3 else corrupted[doc_id // 3 % 3]


def test_learning_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:2_000],
            labels[:2_000],
            np.ones(2_000),
            BoostingConfig(pairs=pairs),
        )
        return (
            model,
            ((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:]).mean(),
        )

    assert fit_and_evaluate(pairs=0)[1] < 0.6
    model, accuracy = fit_and_evaluate(pairs=1)
    assert (1, 3) in model.tables and accuracy > 0.95


def test_text_features_match_hand_computed_values():
    features = text_features(to_string_array("", "Go go go 12#\nend.\nend.", " \n"))
    assert set(features) == set(FEATURES)
    assert all(values[0] == 0 for values in features.values())
    expected = {
        "words": 6,
        "doubled_words": 2 / 6,
        "repeated_lines": 1 / 3,
        "digits": 2 / 22,
    }
    expected |= {
        "symbols": 1 / 22,
        "finished_lines": 2 / 3,
        "words_without_letter": 1 / 6,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)

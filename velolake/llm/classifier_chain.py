"""A chain of logistic classifiers, each using the preceding ones' probabilities as extra features.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2011). Later classifiers
are trained on out-of-fold predictions to avoid leakage: both true labels and in-sample
probabilities are more accurate than the inputs available at inference time.
"""

from typing import NamedTuple

import numpy as np

from velolake.llm.learning import Adam, sigmoid

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.4
# Penalty per unit of weight, relative to the log loss of one example.
_REGULARIZATION = 0.05


class SparseFeatures(NamedTuple):
    """A sparse matrix of shape (examples, terms) in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class CategoryClassifier(NamedTuple):
    """One category's model: term weights, weights for earlier probabilities, and a bias."""

    terms: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    def predict(self, features: SparseFeatures, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(features.times(self.terms) + earlier @ self.earlier + self.bias)


def _fit_classifier(
    features: SparseFeatures,
    earlier: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float,
) -> CategoryClassifier:
    """Fit a logistic regression on the examples whose label is not NaN.

    Term weights are constrained to be non-negative, so benign terms cannot offset toxic ones.
    """
    masked_weights = ~np.isnan(labels) * sample_weights
    targets = np.nan_to_num(labels)
    positives = (masked_weights * targets).sum()
    prior_odds = (positives + 0.01) / (masked_weights.sum() - positives + 1)
    model = CategoryClassifier(
        np.zeros(features.shape[1]), np.zeros(earlier.shape[1]), np.log([prior_odds])
    )
    optimizer = Adam(model._asdict())
    for step in range(_TRAINING_STEPS):
        errors = (model.predict(features, earlier) - targets) * masked_weights
        gradients = {
            "terms": features.transposed_times(errors)
            + _REGULARIZATION * (1 + model.terms / 4),
            "earlier": errors @ earlier + model.earlier,
            "bias": errors.sum(),
        }
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        np.maximum(model.terms, 0, out=model.terms)
    return model


def out_of_fold(
    features: SparseFeatures,
    earlier: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Predict each example's probability using a model fitted with its fold held out."""
    predictions = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = _fit_classifier(
            features, earlier, np.where(held_out, np.nan, labels), sample_weights
        )
        predictions[held_out] = model.predict(features, earlier)[held_out]
    return predictions


def fit_chain(
    features: SparseFeatures,
    labels: np.ndarray,
    folds: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> list[CategoryClassifier]:
    """Fit one classifier per column of `labels`, whose values are 1, 0 or NaN (unlabelled).

    `sample_weights` scales each row's contribution to the loss.
    """
    models, earlier = [], np.empty((len(labels), 0))
    for category_labels in labels.T:
        models.append(
            _fit_classifier(features, earlier, category_labels, sample_weights)
        )
        if len(models) < labels.shape[1]:
            predictions = out_of_fold(
                features, earlier, category_labels, folds, sample_weights
            )
            earlier = np.column_stack([earlier, predictions])
    return models


def predict_chain(
    models: list[CategoryClassifier], features: SparseFeatures
) -> np.ndarray:
    """Return predicted probabilities with shape (examples, categories)."""
    predictions = np.empty((features.shape[0], 0))
    for model in models:
        predictions = np.column_stack(
            [predictions, model.predict(features, predictions)]
        )
    return predictions

"""Logistic regression that is fitted on a bounded sample and applied as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, zip_with

_NEWTON_STEPS = 50
_MIN_STDDEV = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """A linear model that predicts log-odds from a feature array."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offset: ArrayLike = 0,
        penalty: float = 1.0,
    ) -> LogisticModel:
        """Fit with Newton's method on standardised features, adding ``offset`` to the log-odds.

        A ridge penalty keeps the weights finite if the classes are separable or one is missing.
        """
        mean = features.mean(axis=0)
        stddev = np.maximum(features.std(axis=0), _MIN_STDDEV)
        design = np.column_stack([(features - mean) / stddev, np.ones(len(labels))])
        ridge = penalty * np.eye(design.shape[1])

        def loss(params: np.ndarray) -> float:
            logits = offset + design @ params
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + params @ ridge @ params / 2
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh((offset + design @ coefs) / 2)) / 2
            gradient = design.T @ (probs - labels) + ridge @ coefs
            step = np.linalg.solve(
                (design.T * (probs * (1 - probs))) @ design + ridge, gradient
            )
            while np.abs(step).max() > 1e-6 and loss(coefs - step) > loss(coefs):
                step /= 2
            if np.abs(step).max() <= 1e-6:
                break
            coefs -= step
        weights = coefs[:-1] / stddev
        return cls(weights, float(coefs[-1] - weights @ mean))

    def calibrated(self, logits: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return a copy calibrated on held-out log-odds with Platt scaling (Platt, 1999).

        The fit is regularised towards no rescaling, so a few rows cannot degrade a good model.
        """
        correction = LogisticModel.fit(
            logits[:, None], labels, offset=logits, penalty=0.1
        )
        scale = 1 + float(correction.weights[0])
        return LogisticModel(self.weights * scale, self.bias * scale + correction.bias)

    def log_odds(self, features: Column) -> Column:
        terms = zip_with(
            features, lit(self.weights.tolist()), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(self.bias), lambda acc, x: acc + x)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))

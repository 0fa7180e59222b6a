"""Platt scaling: convert a classifier's raw margin to a probability (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100
_STEP_HALVINGS = 30
_RIDGE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """A linear mapping from the margin to the log odds of the positive class."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on the margins and boolean labels of held-out examples.

        Labels are smoothed with one pseudo-count per class, so the fit stays finite for separable,
        single-class or empty input. With no examples, every probability is 0.5.
        """
        if not len(margins):
            return cls(0.0, 0.0)
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean = margins.mean()
        scale = margins.std() if np.ptp(margins) else 1.0
        design = np.column_stack([(margins - mean) / scale, np.ones(len(margins))])

        def loss(coefs: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0.0, design @ coefs) - targets * (design @ coefs)
            )

        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ coefs)
            hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (probs - targets))
            candidates = (
                coefs - step / 2**halvings for halvings in range(_STEP_HALVINGS)
            )
            next_coefs = next(
                (
                    candidate
                    for candidate in candidates
                    if loss(candidate) < loss(coefs)
                ),
                None,
            )
            if next_coefs is None:
                break
            coefs = next_coefs
        return cls(float(coefs[0] / scale), float(coefs[1] - coefs[0] * mean / scale))

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each margin."""
        return sigmoid(self.slope * margins + self.intercept)

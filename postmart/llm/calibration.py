"""Platt scaling to convert classifier margins into calibrated probabilities."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    """Parameters that map a margin to the probability ``sigmoid(slope * margin + intercept)``."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out data. Margins are left unscaled if either class is missing.

    Label smoothing keeps the slope finite even when the classes are separable.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not n_positive or not n_negative:
        return Calibration()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    params = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ params)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (predicted - targets))
        params = min(
            (params - step * step_size for step_size in (0, 1, 0.5, 0.1, 0.01)),
            key=log_loss,
        )
    return Calibration(*params.tolist())

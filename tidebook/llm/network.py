"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tidebook.llm.learning import Adam, sigmoid

_HIDDEN_UNITS = 32
_STEPS = 3000
_BATCH_ROWS = 128
_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 4.0, 81)
_SEED = 42


@dataclass(frozen=True)
class Network:
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike a BLAS matmul, einsum sums in the same order in every batch, so identical inputs get identical scores.
        return np.maximum(
            np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias, 0.0
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return (self.hidden(inputs) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Train on a stratified 80% split and calibrate the temperature on the held-out 20%.

    With fewer than two classes, the network predicts the smoothed positive rate for every input.
    """
    positives = np.flatnonzero(labels)
    negatives = np.flatnonzero(np.logical_not(labels))
    if not (len(positives) and len(negatives)):
        log_odds = np.log([(len(positives) + 1) / (len(negatives) + 1)])
        return Network(
            np.zeros((inputs.shape[1], 1)), np.zeros(1), np.zeros(1), log_odds
        )
    is_holdout = np.zeros(len(labels), dtype=bool)
    for class_indices in (positives, negatives):
        is_holdout[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    network = _train(inputs[~is_holdout], labels[~is_holdout])
    return replace(
        network,
        temperature=calibrate_temperature(
            network.logits(inputs[is_holdout]), labels[is_holdout]
        ),
    )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no labels.

    Targets are Laplace-smoothed so that a small, perfectly separated sample does not cause overconfidence.
    """
    if not len(labels):
        return 1.0
    num_positives = np.count_nonzero(labels)
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0.0, scaled_logits) - targets * scaled_logits).sum(axis=1)
            )
        ]
    )


def _train(inputs: np.ndarray, labels: np.ndarray) -> Network:
    rng = np.random.default_rng(_SEED)
    hidden_weights = rng.normal(
        0.0, np.sqrt(2 / inputs.shape[1]), (inputs.shape[1], _HIDDEN_UNITS)
    )
    output_weights = rng.normal(0.0, np.sqrt(1 / _HIDDEN_UNITS), _HIDDEN_UNITS)
    network = Network(
        hidden_weights, np.zeros(_HIDDEN_UNITS), output_weights, np.zeros(1)
    )
    optimizer = Adam(
        [hidden_weights, network.hidden_bias, output_weights, network.output_bias],
        _RATE,
    )
    for batch in rng.integers(len(labels), size=(_STEPS, _BATCH_ROWS)):
        hidden = network.hidden(inputs[batch])
        errors = (
            sigmoid(hidden @ output_weights + network.output_bias) - labels[batch]
        ) / _BATCH_ROWS
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        hidden_gradient = (
            inputs[batch].T @ hidden_errors + _WEIGHT_DECAY * hidden_weights
        )
        output_gradient = hidden.T @ errors + _WEIGHT_DECAY * output_weights
        optimizer.step(
            [
                hidden_gradient,
                hidden_errors.sum(axis=0),
                output_gradient,
                errors.sum(keepdims=True),
            ]
        )
    return network

"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from closebook.llm.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 128
LEARNING_RATE = 0.003
WEIGHT_PENALTY = 0.001
TEMPERATURES = np.geomspace(1 / 16, 16, 201)


class Network(NamedTuple):
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def train(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Minimise L2-regularised log loss with Adam. With no rows, the model always predicts 0.5."""
    rng = np.random.RandomState(seed)
    n_samples, n_features = features.shape
    mean = features.sum(axis=0) / max(n_samples, 1)
    scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(n_samples, 1)) + 1e-3
    inputs = (features - mean) / scale
    hidden_weights = rng.normal(0, np.sqrt(2 / n_features), (n_features, HIDDEN_UNITS))
    weights = (
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(()),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, STEPS + 1 if n_samples else 0):
        batch_indices = rng.randint(n_samples, size=BATCH_ROWS)
        gradients = _gradients(weights, inputs[batch_indices], labels[batch_indices])
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(mean, scale, weights)


def calibrate(network: Network, features: np.ndarray, labels: np.ndarray) -> Network:
    """Calibrate the network with temperature scaling on held-out data (Guo et al., 2017).

    A log-normal prior keeps the temperature near 1 when there are few samples or all of them are
    classified correctly.
    """
    scaled_logits = network.logits(features) / TEMPERATURES[:, None]
    loss = (np.logaddexp(0, scaled_logits) - labels * scaled_logits).sum(
        axis=1
    ) + np.log(TEMPERATURES) ** 2
    return network._replace(temperature=float(TEMPERATURES[loss.argmin()]))


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
    return (
        inputs.T @ grad_hidden + WEIGHT_PENALTY * hidden_weights,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + WEIGHT_PENALTY * output_weights,
        grad_logits.sum(),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Clip standardised inputs to this many standard deviations so out-of-distribution texts cannot saturate the network.
INPUT_LIMIT = 8.0

TEMPERATURES = np.geomspace(1 / 16, 16, 401)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = np.clip(
            (features - self.centre) / self.scale, -INPUT_LIMIT, INPUT_LIMIT
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. Rows are multiplied separately, so results are bit-exact in any batch."""
        return sigmoid(self.layers(features[:, None, :])[2][:, 0] / self.temperature)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Network:
        """Return a copy with the temperature that minimises log loss on held-out rows, or ``self`` if there are none.

        Labels are smoothed as in Platt scaling; otherwise a perfectly classified set drives the temperature to zero.
        """
        if not len(labels):
            return self
        num_positive = labels.sum()
        num_negative = (1 - labels).sum()
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        logits = self.layers(features)[2]
        losses = [
            np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
            for t in TEMPERATURES
        ]
        return replace(self, temperature=float(TEMPERATURES[np.argmin(losses)]))


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 2000,
    batch_size: int = 256,
    learning_rate: float = 0.01,
    weight_decay: float = 0.003,
    seed: int = 0,
) -> Network:
    """Minimise L2-regularised log loss with Adam. If a class is missing, always predict the smoothed positive rate."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    prior_logit = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
    if len(np.unique(labels)) < 2:
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            prior_logit,
        )

    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
    output_weights = rng.normal(0, hidden_units**-0.5, hidden_units)
    parameters = [hidden_weights, np.zeros(hidden_units), output_weights, prior_logit]
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-9, *parameters)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        inputs, hidden, logits = network.layers(features[batch_indices])
        error = (sigmoid(logits) - labels[batch_indices]) / batch_size
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_error + weight_decay * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + weight_decay * output_weights,
            error.sum(keepdims=True),
        ]
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network

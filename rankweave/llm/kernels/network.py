"""A two-layer neural network for binary classification, with calibrated probabilities."""

from typing import NamedTuple

import numpy as np

BATCH_ROWS = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.001
# Every Nth row of each class is held out from training and used for temperature scaling.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


class Network(NamedTuple):
    """An MLP with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and uncalibrated logit of each row."""
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.layers(features)[-1] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, n_steps: int, seed: int
) -> Network:
    """Train on random mini-batches, then calibrate on a stratified 20% holdout set.

    Unless both classes are present, the network predicts the Laplace-smoothed positive rate for
    every row, which is 0.5 for an empty dataset.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    n_positive = labels.sum()
    network = Network(
        center=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        hidden_bias=np.zeros(n_hidden),
        output_weights=np.zeros(n_hidden),
        output_bias=np.log([(n_positive + 1) / (len(labels) - n_positive + 1)]),
    )
    if n_positive in (0, len(labels)):
        return network
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        rows = np.flatnonzero(labels == label)
        is_holdout[rows[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True
    network = network._replace(
        center=features.mean(axis=0), scale=features.std(axis=0) + 1e-3
    )
    _train(network, features[~is_holdout], labels[~is_holdout], n_steps, rng)
    logits = network.layers(features[is_holdout])[-1]
    return network._replace(temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss (Guo, Pleiss, Sun and Weinberger, ICML 2017).

    Weak regularization towards 1 prevents overconfidence on a small, perfectly classified sample.
    """
    margins = np.where(labels == 1, logits, -logits)
    losses = np.logaddexp(0, -margins / TEMPERATURES[:, None]).sum(axis=1)
    return float(TEMPERATURES[np.argmin(losses + np.log(TEMPERATURES) ** 2)])


def _train(
    network: Network, features, labels, n_steps: int, rng: np.random.Generator
) -> None:
    """Train in place, minimizing log loss with Adam and linear learning rate decay to zero."""
    parameters = network[2:6]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
        inputs, hidden, logits = network.layers(features[batch_idx])
        d_logits = (_sigmoid(logits) - labels[batch_idx]) / BATCH_ROWS
        d_hidden = np.outer(d_logits, network.output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(),
        )
        lr = (
            LEARNING_RATE
            * (1 - step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            gradient = gradient + WEIGHT_DECAY * param
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

"""A two-layer MLP for binary classification, with temperature scaling (Guo, Pleiss, Sun and Weinberger, 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

TEMPERATURES = np.geomspace(0.1, 20, 400)

# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Hidden layer size and hyperparameters for mini-batch Adam with weight decay."""

    hidden_units: int = 32
    steps: int = 1500
    batch_size: int = 128
    learning_rate: float = 0.003
    weight_decay: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer, and a logit divided by ``temperature``."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def train(
        cls, features: np.ndarray, labels: np.ndarray, config: TrainingConfig
    ) -> MLPClassifier:
        """Fit a classifier by minimising log loss. With no training examples, it always predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        n_examples, n_features = features.shape
        network = cls(
            centre=features.mean(axis=0) if n_examples else np.zeros(n_features),
            spread=features.std(axis=0) + 1e-4 if n_examples else np.ones(n_features),
            hidden_weights=rng.normal(
                0, n_features**-0.5, (n_features, config.hidden_units)
            ),
            hidden_bias=np.zeros(config.hidden_units),
            output_weights=np.zeros(config.hidden_units),
            output_bias=np.zeros(1),
        )
        parameters = (
            network.hidden_weights,
            network.hidden_bias,
            network.output_weights,
            network.output_bias,
        )
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        for step in range(1, config.steps + 1 if n_examples else 0):
            batch_indices = rng.integers(n_examples, size=config.batch_size)
            step_size = config.learning_rate * (1 - (step - 1) / config.steps)
            step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
            gradients = network.gradients(
                features[batch_indices], labels[batch_indices]
            )
            for parameter, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                gradient = gradient + config.weight_decay * parameter
                first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return the classifier with the temperature that minimises log loss on the given held-out examples."""
        if not len(labels):
            return self
        return replace(
            self, temperature=fit_temperature(self._layers(features)[2], labels)
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self._layers(features)[2] / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean log loss gradients for the hidden weights, hidden bias, output weights and output bias."""
        inputs, hidden, logits = self._layers(features)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        return (
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the value in :data:`TEMPERATURES` that minimises log loss.

    Labels are smoothed as in Platt scaling, so a small, perfectly classified sample does not cause overconfidence.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t) for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))

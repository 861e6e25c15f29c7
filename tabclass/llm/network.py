"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001
# Every nth example is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.2, 20, 200)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a single output."""

    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        target_std: np.ndarray | float = 1.0,
        n_hidden: int = 32,
        n_steps: int = 2000,
    ) -> MLPClassifier:
        """Train with Adam on random mini-batches, then calibrate on the holdout set.

        ``target_std`` is the standard deviation that each feature is scaled to. Unless both classes are
        present, the model always predicts the positive rate with add-one smoothing.
        """
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        prior_log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, n_hidden))
        layers = (
            hidden_weights,
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            prior_log_odds,
        )
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), layers)

        model = cls(
            features.mean(axis=0), (features.std(axis=0) + 1e-6) / target_std, layers
        )
        is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
        model._train(features[~is_holdout], labels[~is_holdout], n_steps, rng)
        temperature = _fit_temperature(
            model.logits(features[is_holdout]), labels[is_holdout]
        )
        return replace(model, temperature=temperature)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward((features - self.center) / self.scale)[1]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        # Unlike matmul, einsum sums each row in the same order regardless of the other rows in the batch.
        hidden = np.maximum(
            np.einsum("ij,jk->ik", inputs, hidden_weights) + hidden_bias, 0
        )
        return hidden, (hidden * output_weights).sum(axis=1) + output_bias

    def _train(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        inputs = (features - self.center) / self.scale
        hidden_weights, _, output_weights, _ = self.layers
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.layers] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            hidden, logits = self._forward(inputs[batch_indices])
            logit_grads = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
            gradients = (
                np.einsum("ij,ik->jk", inputs[batch_indices], hidden_grads)
                + _WEIGHT_DECAY * hidden_weights,
                hidden_grads.sum(axis=0),
                logit_grads @ hidden + _WEIGHT_DECAY * output_weights,
                logit_grads.sum(keepdims=True),
            )
            learning_rate = _LEARNING_RATE * (1 - step / (n_steps + 1))
            for param, gradient, m, v in zip(
                self.layers, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class has no examples."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not (n_positive and n_negative):
        return 1.0
    # Smoothed targets (Platt, 1999) prevent overconfidence on a small, perfectly separable sample.
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = (logits / temperature for temperature in _TEMPERATURES)
    losses = [
        (np.logaddexp(0, scaled) - targets * scaled).sum() for scaled in scaled_logits
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

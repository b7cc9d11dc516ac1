"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 97)


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with standardized inputs, a ReLU hidden layer and one output logit.

    Biases are stored in the last row of each weight array.
    """

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Self:
        """Train on pre-shuffled rows, holding out every fifth row of each class for calibration.

        If either class is missing, the model always predicts the smoothed positive rate, which is
        0.5 for an empty training set.
        """
        n_features = inputs.shape[1]
        n_positive = np.count_nonzero(labels)
        if n_positive in (0, len(labels)):
            log_odds = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
            return cls(
                np.zeros(n_features),
                np.ones(n_features),
                np.zeros((n_features + 1, 0)),
                log_odds,
            )

        rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        holdout_mask = rank_in_class % _CALIBRATE_EVERY == 0
        rng = np.random.default_rng(seed)
        network = cls(
            mean=inputs[~holdout_mask].mean(axis=0),
            scale=np.maximum(inputs[~holdout_mask].std(axis=0), 1e-3),
            hidden=rng.normal(
                0, 0.1 / np.sqrt(n_features), (n_features + 1, _HIDDEN_UNITS)
            ),
            output=rng.normal(0, 0.1, _HIDDEN_UNITS + 1),
        )
        network._descend(inputs[~holdout_mask], labels[~holdout_mask], rng)
        return network._calibrated(inputs[holdout_mask], labels[holdout_mask])

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self._layers(inputs)[-1] / self.temperature)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardized = _with_bias((inputs - self.mean) / self.scale)
        activations = _with_bias(np.maximum(standardized @ self.hidden, 0))
        return standardized, activations, activations @ self.output

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize log loss with Adam, decaying the learning rate linearly to zero."""
        layers = (self.hidden, self.output)
        moments = [np.zeros((2, *weights.shape)) for weights in layers]
        for step in range(1, _TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            standardized, activations, logits = self._layers(inputs[batch_indices])
            errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            hidden_errors = np.outer(errors, self.output[:-1]) * (
                activations[:, :-1] > 0
            )
            gradients = (standardized.T @ hidden_errors, activations.T @ errors)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                layers, gradients, moments, strict=True
            ):
                gradient += _WEIGHT_DECAY * weights
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> Self:
        """Return the network with the temperature that minimizes log loss.

        Label smoothing prevents overconfidence when the calibration set is small.
        """
        if not len(labels):
            return self
        targets = (labels * len(labels) + 1) / (len(labels) + 2)
        logits = self._layers(inputs)[-1] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).mean(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

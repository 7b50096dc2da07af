"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag has one label and any number of instances. With `x` an instance's features:

    h = tanh(E x)                                    instance encoding
    a = softmax(w . (tanh(V h) * sigmoid(U h)))      attention weight within the bag
    p = sigmoid(c . sum(a h))                        probability that the bag's label is 1

Bags are passed as a single instance matrix plus the row `offsets` that delimit each bag.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from letwatch.llm.batches import sizes_to_offsets, owners, concat_ranges

type Weights = dict[str, np.ndarray]

# Keeps standardisation from amplifying features that are nearly constant in the training data.
_MIN_FEATURE_SCALE = 0.1


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class GatedAttention:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        *,
        width: int = 24,
        steps: int = 1_200,
        batch_size: int = 64,
        weight_decay: float = 1e-3,
        seed: int = 0,
    ) -> GatedAttention:
        """Minimise bag-level log loss with Adam. With no bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = instances.shape[1]
        weights = {
            "encode": rng.normal(0, 0.5 * num_features**-0.5, (num_features, width)),
            "encode_bias": np.zeros(width),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "gate": rng.normal(0, width**-0.5, (width, width)),
            "attend": rng.normal(0, width**-0.5, width),
            "classify": np.zeros(width),
            "classify_bias": np.zeros(1),
        }
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        scale = np.maximum(instances.std(axis=0), _MIN_FEATURE_SCALE)
        model = cls(instances.mean(axis=0), scale, weights)

        first_moments, second_moments = (
            {name: 0.0 for name in weights} for _ in range(2)
        )
        for step in range(1, steps + 1):
            bag_ids = rng.integers(len(labels), size=batch_size)
            sizes = offsets[bag_ids + 1] - offsets[bag_ids]
            batch = instances[concat_ranges(offsets[bag_ids], sizes)]
            lr = (
                0.01
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                batch, sizes_to_offsets(sizes), labels[bag_ids]
            ).items():
                gradient = gradient + weight_decay * weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bag probabilities and instance attention weights. Bags must be non-empty."""
        activations = self._forward(instances, offsets)
        return activations.probability, activations.attention

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean bag-level log loss."""
        weights = self.weights
        activations = self._forward(instances, offsets)
        bag_ids = owners(offsets)
        error = (activations.probability - labels) / len(labels)
        instance_error = error[bag_ids] * activations.attention
        grad_logits = instance_error * (
            (activations.encoded - activations.pooled[bag_ids]) @ weights["classify"]
        )
        grad_gated = np.outer(grad_logits, weights["attend"])
        grad_value = grad_gated * activations.gate * (1 - activations.value**2)
        grad_gate = (
            grad_gated * activations.value * activations.gate * (1 - activations.gate)
        )
        grad_encoded = (
            np.outer(instance_error, weights["classify"])
            + grad_value @ weights["value"].T
            + grad_gate @ weights["gate"].T
        ) * (1 - activations.encoded**2)
        return {
            "encode": activations.scaled.T @ grad_encoded,
            "encode_bias": grad_encoded.sum(axis=0),
            "value": activations.encoded.T @ grad_value,
            "gate": activations.encoded.T @ grad_gate,
            "attend": (activations.value * activations.gate).T @ grad_logits,
            "classify": activations.pooled.T @ error,
            "classify_bias": error.sum(keepdims=True),
        }

    def _forward(self, instances: np.ndarray, offsets: np.ndarray) -> SimpleNamespace:
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_ids = owners(offsets)
        scaled = (instances - self.centre) / self.spread
        encoded = np.tanh(scaled @ weights["encode"] + weights["encode_bias"])
        value = np.tanh(encoded @ weights["value"])
        gate = sigmoid(encoded @ weights["gate"])
        logits = (value * gate) @ weights["attend"]
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return SimpleNamespace(
            scaled=scaled,
            encoded=encoded,
            value=value,
            gate=gate,
            attention=attention,
            pooled=pooled,
            probability=sigmoid(
                pooled @ weights["classify"] + weights["classify_bias"]
            ),
        )

"""NumPy routines that run within each task: a ReLU network, backpropagation and AdamW."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Rows are multiplied in blocks that fit in the CPU cache.
BLOCK_ROWS = 512
# Standard AdamW hyperparameters.
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8
# The moments of an inactive unit decay into subnormal floats, which CPUs process several times
# slower. Moments too small to affect any weight are therefore periodically flushed to zero.
FLUSH_STEPS, FLUSH_BELOW = 64, 1e-28


def compute_loss_and_gradient(
    loss: str, errors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total loss and its gradient with respect to each error."""
    if loss == "mse":
        losses, grads = errors * errors, 2 * errors
    elif loss == "mae":
        losses, grads = np.abs(errors), np.sign(errors)
    else:
        grads = np.clip(errors, -1, 1)
        losses = grads * (errors - grads / 2)
    return float(losses.sum(dtype=np.float64)), grads


def _relu(units: np.ndarray) -> np.ndarray:
    return np.maximum(units, 0, out=units)


def _relu_dropout_mask(
    units: np.ndarray, dropout: float, rng: np.random.Generator | None
) -> np.ndarray:
    """Return the combined ReLU and inverted-dropout mask, which scales activations and gradients."""
    is_active = units > 0
    if dropout:
        # 16 random bits per unit give enough resolution at a third of the cost of random floats.
        random_bits = rng.bit_generator.random_raw(math.ceil(units.size / 4)).view(
            np.uint16
        )
        is_active &= random_bits[: units.size].reshape(units.shape) >= int(
            dropout * 2**16
        )
    mask = is_active.astype(units.dtype)
    mask *= 1 / (1 - dropout)
    return mask


class Vectors(NamedTuple):
    """A block of input vectors that omits one-hot features that are zero in every row.

    ``values[row, n]`` is the input at index ``places[n]``. The first layer gathers only the weights
    for these inputs, so its cost does not grow with the number of categories.
    """

    values: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, features: "Vectors | np.ndarray") -> "Vectors":
        is_dense = isinstance(features, np.ndarray)
        return cls(features, np.arange(features.shape[1])) if is_dense else features

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sums of the inputs, with shape (units, rows)."""
        return weights.take(self.places, axis=1) @ self.values.T

    def weight_slopes(self, output_grads: np.ndarray, out: np.ndarray) -> None:
        """Write the weight gradients to ``out``, given output gradients of shape (units, rows)."""
        out[:] = 0
        out[:, self.places] = output_grads @ self.values


@dataclass(frozen=True, eq=False)
class Network:
    """Fully connected layers of the given ``widths``, from the input to a single output.

    ``parameters`` is a flat vector holding each layer's weights, unit by unit, followed by its
    biases, so that whole networks can be summed and averaged.
    """

    widths: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def random(cls, widths: Sequence[int], seed: int) -> "Network":
        """Initialize each layer's parameters uniformly within +/- 1 / sqrt(fan-in)."""
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) / math.sqrt(n_in)
            for n_in, n_out in pairwise(widths)
        ]
        return cls(tuple(widths), np.concatenate(layers, dtype=np.float32))

    def astype(self, dtype) -> "Network":
        """Return a copy with the parameters cast to ``dtype``."""
        return Network(self.widths, self.parameters.astype(dtype))

    def layers(
        self, vector: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-layer (weights, bias) views of the parameters or of a same-shaped vector."""
        remaining = self.parameters if vector is None else vector
        views = []
        for n_in, n_out in pairwise(self.widths):
            size = n_in * n_out
            views.append(
                (remaining[:size].reshape(n_out, n_in), remaining[size : size + n_out])
            )
            remaining = remaining[size + n_out :]
        return views

    def predict(
        self, rows: np.ndarray, unpack: Callable[[np.ndarray], Vectors]
    ) -> np.ndarray:
        """Return one prediction per row, without dropout; ``unpack`` maps rows to input vectors."""
        # Pad to a fixed block shape so that rounding does not depend on how rows were batched.
        padded = np.pad(rows, [(0, -len(rows) % BLOCK_ROWS), (0, 0)])
        blocks = padded.reshape(-1, BLOCK_ROWS, rows.shape[1])
        return np.ravel([self._forward(unpack(block), _relu)[-1] for block in blocks])[
            : len(rows)
        ]

    def gradient(
        self,
        features: Vectors | np.ndarray,
        labels: np.ndarray,
        loss: str,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return the total loss over the rows and the gradient of the mean loss."""
        masks = []

        def apply_relu_dropout(units: np.ndarray) -> np.ndarray:
            masks.append(_relu_dropout_mask(units, dropout, rng))
            return np.multiply(units, masks[-1], out=units)

        *hidden, predictions = self._forward(features, apply_relu_dropout)
        total_loss, output_grads = compute_loss_and_gradient(loss, predictions - labels)
        output_grads /= len(labels)
        gradient = np.empty_like(self.parameters)
        layers = self.layers()
        layer_grads = self.layers(gradient)
        for layer_idx in reversed(range(1, len(layers))):
            np.matmul(
                output_grads, hidden[layer_idx - 1].T, out=layer_grads[layer_idx][0]
            )
            output_grads.sum(axis=1, out=layer_grads[layer_idx][1])
            output_grads = np.dot(layers[layer_idx][0].T, output_grads)
            output_grads *= masks[layer_idx - 1]
        Vectors.of(features).weight_slopes(output_grads, out=layer_grads[0][0])
        output_grads.sum(axis=1, out=layer_grads[0][1])
        return total_loss, gradient

    def _forward(
        self,
        features: Vectors | np.ndarray,
        activation: Callable[[np.ndarray], np.ndarray],
    ) -> list[np.ndarray]:
        """Return each layer's output with shape (units, rows), the fastest layout to multiply."""
        layers, outputs = self.layers(), []
        for weights, bias in layers:
            units = (
                weights @ outputs[-1]
                if outputs
                else Vectors.of(features).weighted(weights)
            )
            units += bias[:, None]
            outputs.append(
                activation(units) if len(outputs) < len(layers) - 1 else units
            )
        return outputs


@dataclass(eq=False)
class AdamW:
    """AdamW optimizer (Loshchilov and Hutter, 2019); ``step`` updates the network in place.

    ``moments`` holds exponentially decayed sums of the gradients and the squared gradients.
    """

    network: Network
    moments: np.ndarray
    steps: float = 0.0

    @classmethod
    def fresh(cls, network: Network, dtype=np.float32) -> "AdamW":
        """Create an optimizer with zeroed moments for a copy of ``network``."""
        return cls(network.astype(dtype), np.zeros((2, network.parameters.size), dtype))

    def step(self, gradient: np.ndarray, rate: float, decay: float) -> None:
        self.steps += 1
        parameters, (first_moment, second_moment) = (
            self.network.parameters,
            self.moments,
        )
        if int(self.steps) % FLUSH_STEPS == 0:
            self.moments *= np.abs(self.moments) >= FLUSH_BELOW
        first_moment *= BETA1
        first_moment += gradient
        second_moment *= BETA2
        buffer = np.square(gradient)
        second_moment += buffer
        # Normalization and bias correction are folded into scalars to save passes over memory.
        mean_correction = (1 - BETA1) / (1 - BETA1**self.steps)
        rms_correction = math.sqrt((1 - BETA2) / (1 - BETA2**self.steps))
        np.sqrt(second_moment, out=buffer)
        buffer += EPSILON / rms_correction
        np.divide(first_moment, buffer, out=buffer)
        buffer *= rate * mean_correction / rms_correction
        if decay:
            parameters *= 1 - rate * decay
        parameters -= buffer

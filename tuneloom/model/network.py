"""Task-local NumPy implementation of NeuMF (He et al., "Neural Collaborative Filtering", 2017).

Each user or track is one vector: its GMF embedding concatenated with its MLP embedding.

    g     = user.gmf * track.gmf
    z     = relu(W z + b) for each hidden layer, starting from concat(user.mlp, track.mlp)
    score = sigmoid(w . concat(g, z) + b)

Spark handles partitioning the vectors across tasks; this module only does the numerical work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
# Clamp each log term in the cross-entropy at -100 so that the loss is always finite.
MAX_LOG_LOSS = 100.0
# Rows per forward pass, sized to keep the activations in the CPU cache.
FORWARD_BATCH_ROWS = 512


@dataclass(frozen=True)
class Architecture:
    """Sizes of the GMF and MLP embeddings and of the hidden layers."""

    gmf_size: int = 32
    mlp_size: int = 32
    hidden: tuple[int, ...] = (128, 64, 32)

    @property
    def width(self) -> int:
        """Length of a concatenated user or track embedding."""
        return self.gmf_size + self.mlp_size

    @property
    def layer_shapes(self) -> list[tuple[int, int]]:
        """Weight shape (units, inputs) of each layer, ending with the output layer."""
        input_sizes = (2 * self.mlp_size, *self.hidden)
        return [*zip(self.hidden, input_sizes), (1, self.gmf_size + input_sizes[-1])]

    @property
    def dense_size(self) -> int:
        """Number of weights and biases in all layers."""
        return sum(units * (fan_in + 1) for units, fan_in in self.layer_shapes)


class Network:
    """The dense layers, as views into one flat vector so that an optimizer updates them at once."""

    def __init__(self, architecture: Architecture, flat_params: np.ndarray):
        self.architecture = architecture
        self.flat = flat_params
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        start = 0
        for units, fan_in in architecture.layer_shapes:
            end = start + units * fan_in
            self.layers.append(
                (
                    flat_params[start:end].reshape(units, fan_in),
                    flat_params[end : end + units],
                )
            )
            start = end + units

    def __reduce__(self):
        return Network, (self.architecture, self.flat)

    def terms(
        self, users: np.ndarray, tracks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the GMF and MLP contributions to the logit of each user-track pair."""
        gmf_size = self.architecture.gmf_size
        output_weights = self.layers[-1][0][0]
        mlp_output = self._activations(users, tracks)[-1]
        gmf_output = users[:, :gmf_size] * tracks[:, :gmf_size]
        return np.einsum("ij,j", gmf_output, output_weights[:gmf_size]), np.einsum(
            "ij,j", mlp_output, output_weights[gmf_size:]
        )

    def logits(self, users: np.ndarray, tracks: np.ndarray) -> np.ndarray:
        """Return the logit of each user-track pair."""
        gmf_term, mlp_term = self.terms(users, tracks)
        return gmf_term + mlp_term + self.layers[-1][1]

    def indexed_logits(
        self, embeddings: np.ndarray, user_rows: np.ndarray, track_rows: np.ndarray
    ) -> np.ndarray:
        """Compute logits in chunks for pairs given as row indices into `embeddings`."""
        logits = np.empty(len(user_rows), embeddings.dtype)
        for start in range(0, len(user_rows), FORWARD_BATCH_ROWS):
            chunk = slice(start, start + FORWARD_BATCH_ROWS)
            logits[chunk] = self.logits(
                embeddings.take(user_rows[chunk], 0),
                embeddings.take(track_rows[chunk], 0),
            )
        return logits

    def gradients(
        self,
        users: np.ndarray,
        tracks: np.ndarray,
        labels: np.ndarray,
        scale: float,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate `scale` times the summed cross-entropy of a batch.

        Returns the logits and the gradients with respect to `users`, `tracks` and `self.flat`.
        """
        gmf_size = self.architecture.gmf_size
        mlp_size = self.architecture.mlp_size
        output_weights = self.layers[-1][0][0]
        output_bias = self.layers[-1][1]
        activations = self._activations(users, tracks, dropout, rng)
        fused = np.concatenate(
            [users[:, :gmf_size] * tracks[:, :gmf_size], activations[-1]], axis=1
        )
        logits = fused @ output_weights + output_bias
        logit_grad = (sigmoid(logits) - labels) * scale

        dense_grads = [logit_grad @ fused, logit_grad.sum(keepdims=True)]
        mlp_grad = logit_grad[:, None] * output_weights[gmf_size:]
        for layer in reversed(range(len(activations) - 1)):
            mlp_grad *= activations[layer + 1] > 0
            mlp_grad *= 1 / (1 - dropout)
            dense_grads[:0] = (mlp_grad.T @ activations[layer]).ravel(), mlp_grad.sum(
                axis=0
            )
            mlp_grad = mlp_grad @ self.layers[layer][0]

        gmf_grad = logit_grad[:, None] * output_weights[:gmf_size]
        return (
            logits,
            np.concatenate(
                [gmf_grad * tracks[:, :gmf_size], mlp_grad[:, :mlp_size]], axis=1
            ),
            np.concatenate(
                [gmf_grad * users[:, :gmf_size], mlp_grad[:, mlp_size:]], axis=1
            ),
            np.concatenate(dense_grads),
        )

    def tangent(
        self, user: np.ndarray, tracks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each track's logit for one user and its gradient with respect to the user vector."""
        users = np.broadcast_to(user, tracks.shape)
        logits = self.logits(users, tracks)
        # Setting label = score - 1 makes d(loss)/d(logit) = 1, which yields the logit's gradient.
        user_grads = self.gradients(users, tracks, sigmoid(logits) - 1, 1.0)[1]
        return logits, user_grads.astype(np.float32)

    def _activations(
        self,
        users: np.ndarray,
        tracks: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> list[np.ndarray]:
        gmf_size = self.architecture.gmf_size
        activations = [
            np.concatenate([users[:, gmf_size:], tracks[:, gmf_size:]], axis=1)
        ]
        for weight, bias in self.layers[:-1]:
            z = activations[-1] @ weight.T
            z += bias
            np.maximum(z, 0, out=z)
            if dropout:
                z *= rng.random(z.shape, dtype=np.float32) >= dropout
                z *= 1 / (1 - dropout)
            activations.append(z)
        return activations


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to scores between 0 and 1."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the binary cross-entropy of each sample against its soft label."""
    positive_loss = np.minimum(np.logaddexp(0, -logits), MAX_LOG_LOSS)
    negative_loss = np.minimum(np.logaddexp(0, logits), MAX_LOG_LOSS)
    return labels * positive_loss + (1 - labels) * negative_loss


def adam_step(
    state: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
    weight_decay: float,
) -> None:
    """Apply Adam update number `step` in place; `state` stacks the weights and both moments."""
    weights, first_moment, second_moment = state
    beta1, beta2 = ADAM_BETAS
    gradient = gradient + weight_decay * weights
    first_moment += (1 - beta1) * (gradient - first_moment)
    second_moment += (1 - beta2) * (gradient * gradient - second_moment)
    denominator = np.sqrt(second_moment * (1 / (1 - beta2**step))) + ADAM_EPSILON
    weights -= learning_rate / (1 - beta1**step) * first_moment / denominator

"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is a hierarchical softmax over
frequency bands, groups within a band, and ids within a group. A prediction therefore costs three small softmaxes
instead of one over the vocabulary, and is still exactly normalised. An id's group is its integer square root, as is
a group's band. Ids are assigned by descending frequency, so the most frequent tokens have the fewest siblings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyward.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: ``radius`` context tokens per side, embedding size ``width``, ``branching`` squared ids."""

    radius: int = 2
    width: int = 16
    hidden: int = 32
    branching: int = 64

    @property
    def ids(self) -> int:
        """The vocabulary size, which is also the padding id for positions outside a text."""
        return self.branching**2

    @property
    def shapes(self) -> tuple[tuple[int, ...], ...]:
        """The shapes of the embeddings, hidden layer, and band, group and id outputs. Biases are the last column."""
        output_shapes = (
            (num_nodes, self.hidden + 1)
            for num_nodes in (
                math.isqrt(self.branching - 1) + 1,
                self.branching,
                self.ids,
            )
        )
        return (
            (self.ids + 1, self.width),
            (self.hidden, 2 * self.radius * self.width + 1),
            *output_shapes,
        )

    def neighbours(
        self, ids: np.ndarray, offsets: np.ndarray, selected: np.ndarray | slice
    ) -> np.ndarray:
        """Return the context ids of each ``selected`` token in concatenated texts, excluding the token itself."""
        starts = offsets + self.radius * np.arange(1, len(offsets) + 1)
        positions = concat_ranges(starts[:-1], np.diff(offsets))
        padded = np.full(starts[-1], self.ids, np.int32)
        padded[positions] = ids
        shifts = [shift for shift in range(-self.radius, self.radius + 1) if shift]
        return np.column_stack(
            [padded.take(positions[selected] + shift) for shift in shifts]
        )


class _RootSoftmax:
    """A softmax over all rows of ``weights`` for each column of ``hidden``, with ``targets`` as the true classes."""

    def __init__(
        self, weights: np.ndarray, hidden: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights = weights
        self._hidden = hidden
        self._right = targets * len(targets) + np.arange(len(targets))
        logits = weights @ hidden
        logits -= logits.max(axis=0)
        self._odds = np.exp(logits)
        self._totals = self._odds.sum(axis=0)
        self.log_probabilities = logits.take(self._right) - np.log(self._totals)

    def backward(self, grad_weights: np.ndarray) -> np.ndarray:
        """Write the loss gradient for the weights to ``grad_weights`` and return the gradient for the hidden units."""
        grad_logits = self._odds / self._totals
        grad_logits.flat[self._right] -= 1
        np.matmul(grad_logits, self._hidden.T, out=grad_weights)
        return self._weights.T @ grad_logits


class _SiblingSoftmax:
    """A softmax over each target's siblings only, stored in one flat array. The ``targets`` must be sorted."""

    def __init__(
        self, weights: np.ndarray, hidden: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights = weights
        self._hidden = hidden
        self.parents = _get_parent_nodes(targets)
        first_sibling = self.parents**2
        self._sizes = np.minimum(2 * self.parents + 1, len(weights) - first_sibling)
        offsets = lengths_to_offsets(self._sizes)
        self._right = offsets[:-1] + targets - first_sibling
        starts = np.flatnonzero(mark_run_starts(first_sibling))
        ends = np.append(starts[1:], len(targets))
        bounds = (
            starts,
            ends,
            first_sibling[starts],
            first_sibling[starts] + self._sizes[starts],
            offsets[starts],
            offsets[ends],
        )
        self._runs = np.column_stack(bounds).tolist()

        logits = np.empty(offsets[-1], hidden.dtype)
        for tokens, siblings, values in self._families(logits):
            np.matmul(hidden[:, tokens].T, weights[siblings].T, out=values)
        logits -= np.maximum.reduceat(logits, offsets[:-1]).repeat(self._sizes)
        self._odds = np.exp(logits)
        self._totals = np.add.reduceat(self._odds, offsets[:-1])
        self.log_probabilities = logits.take(self._right) - np.log(self._totals)

    def backward(self, grad_weights: np.ndarray) -> np.ndarray:
        grad_logits = self._odds / self._totals.repeat(self._sizes)
        grad_logits[self._right] -= 1
        grad_hidden = np.empty(self._hidden.shape[::-1], grad_logits.dtype)
        for tokens, siblings, values in self._families(grad_logits):
            np.matmul(values.T, self._hidden[:, tokens].T, out=grad_weights[siblings])
            np.matmul(values, self._weights[siblings], out=grad_hidden[tokens])
        return grad_hidden.T

    def _families(self, flat: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the token slice, child slice and (token, child) view of ``flat`` for each parent in the batch."""
        for (
            token_start,
            token_end,
            child_start,
            child_end,
            flat_start,
            flat_end,
        ) in self._runs:
            yield slice(token_start, token_end), slice(child_start, child_end), flat[
                flat_start:flat_end
            ].reshape(token_end - token_start, -1)


def _get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    return np.sqrt(nodes, dtype=np.float64).astype(np.int64)


class WindowNetwork:
    """A context-window network backed by a flat ``parameters`` vector, which training updates in place."""

    def __init__(self, architecture: NetworkConfig, parameters: np.ndarray) -> None:
        self.architecture = architecture
        self.parameters = parameters
        self._embeddings, self._layer, *self._outputs = self._split(parameters)

    @classmethod
    def untrained(
        cls, architecture: NetworkConfig, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the unigram distribution of ``counts``, regardless of context."""
        network = cls(
            architecture, np.zeros(sum(map(math.prod, architecture.shapes)), np.float32)
        )
        rng = np.random.default_rng(seed)
        counts = counts + 1e-3
        network._embeddings[:] = rng.normal(0, 0.3, network._embeddings.shape)
        network._layer[:] = rng.normal(
            0, network._layer.shape[1] ** -0.5, network._layer.shape
        )
        band_weights, *lower_levels = network._outputs
        for weights in reversed(lower_levels):
            parents = _get_parent_nodes(np.arange(len(weights)))
            totals = np.bincount(parents, counts)
            weights[:, -1], counts = np.log(counts / totals[parents]), totals
        band_weights[:, -1] = np.log(counts / counts.sum())
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability given its context. Input of any size is sorted by id and batched."""
        order = self._order(targets)
        result = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch = order[start : start + _SCORING_BATCH_SIZE]
            *_, softmaxes = self._forward(contexts.take(batch, axis=0), targets[batch])
            result[batch] = sum(softmax.log_probabilities for softmax in softmaxes)
        return result

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood with respect to the parameters."""
        order = self._order(targets)
        contexts = contexts.take(order, axis=0)
        inputs, hidden, softmaxes = self._forward(contexts, targets[order])
        gradient = np.zeros_like(self.parameters)
        grad_embeddings, grad_layer, *grad_outputs = self._split(gradient)
        grad_hidden = sum(
            softmax.backward(grad_weights)
            for softmax, grad_weights in zip(softmaxes, grad_outputs)
        )
        grad_preactivations = grad_hidden[:-1] * (1 - hidden[:-1] ** 2)
        grad_layer[:, :-1], grad_layer[:, -1] = (
            grad_preactivations @ inputs,
            grad_preactivations.sum(axis=1),
        )
        grad_inputs = (grad_preactivations.T @ self._layer[:, :-1]).ravel()
        width = self.architecture.width
        flat_indices = (
            contexts.reshape(-1, 1).astype(np.int64) * width + np.arange(width)
        ).ravel()
        # Unlike add.at, bincount does not slow down on parameters that were pickled and sent to the task.
        grad_embeddings[:] = np.bincount(
            flat_indices, grad_inputs, grad_embeddings.size
        ).reshape(grad_embeddings.shape)
        return gradient

    def _split(self, vector: np.ndarray) -> list[np.ndarray]:
        shapes = self.architecture.shapes
        parts = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def _order(self, ids: np.ndarray) -> np.ndarray:
        # NumPy uses a linear-time radix sort for integers of up to 16 bits.
        return np.argsort(
            ids.astype(np.min_scalar_type(self.architecture.ids)), kind="stable"
        )

    def _forward(
        self, contexts: np.ndarray, sorted_targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the inputs (one row per token), hidden units (one column per token) and softmaxes (root first)."""
        batch_size = len(sorted_targets)
        inputs = self._embeddings.take(contexts.ravel(), axis=0).reshape(batch_size, -1)
        hidden = np.empty(
            (self.architecture.hidden + 1, batch_size), self.parameters.dtype
        )
        preactivations, hidden[-1] = (
            np.matmul(self._layer[:, :-1], inputs.T, out=hidden[:-1]),
            1,
        )
        preactivations += self._layer[:, -1:]
        np.tanh(preactivations, out=preactivations)
        band_weights, group_weights, id_weights = self._outputs
        id_softmax = _SiblingSoftmax(id_weights, hidden, sorted_targets)
        group_softmax = _SiblingSoftmax(group_weights, hidden, id_softmax.parents)
        return (
            inputs,
            hidden,
            (
                _RootSoftmax(band_weights, hidden, group_softmax.parents),
                group_softmax,
                id_softmax,
            ),
        )

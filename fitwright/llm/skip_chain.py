"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation for inference.

Chain edges connect adjacent tokens, and skip edges connect similar tokens anywhere in a document. Label 0 means "no
entity". Only evidence features can raise an entity's score; context features and edges can only lower it. A document
without evidence therefore yields no entities, however repetitive it is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_ITERATIONS = 12
DAMPING = 0.25
FORBIDDEN_LOG_POTENTIAL = -60.0
WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class TokenGraph:
    """A graph over the tokens of any number of documents, with no edges between documents.

    ``allowed[label, token]`` masks the valid labels. ``features`` and ``values`` have one row per feature template,
    holding each token's feature index and value. ``edges`` holds the endpoints of the chain edges and the skip edges.
    """

    allowed: np.ndarray
    features: np.ndarray
    values: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class SkipChain:
    """Log potentials: ``weights[label, feature]`` and ``couplings[edge type, source label, target label]``."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's label probabilities and the expected count of each label pair per edge type."""
        scores = sum(
            self.weights.take(ids, axis=1) * values
            for ids, values in zip(graph.features, graph.values)
        )
        unary = np.where(graph.allowed, scores, FORBIDDEN_LOG_POTENTIAL)
        factors = np.exp(
            np.stack([self.couplings, self.couplings.transpose(0, 2, 1)], axis=1)
        )
        # messages[edge type][endpoint, label, edge] is the incoming message at that endpoint of the edge.
        beliefs = unary
        messages = [np.zeros((2, len(unary), edges.shape[1])) for edges in graph.edges]
        for _ in range(NUM_ITERATIONS):
            for edges, factor, incoming in zip(graph.edges, factors, messages):
                incoming += (1 - DAMPING) * (
                    np.log(factor @ _cavity_beliefs(beliefs, edges, incoming)[::-1])
                    - incoming
                )
            beliefs = unary + sum(
                _scatter_add(edges, incoming, unary.shape[1])
                for edges, incoming in zip(graph.edges, messages)
            )
        pair_counts = []
        for edges, (factor, _), incoming in zip(graph.edges, factors, messages):
            src, dst = _cavity_beliefs(beliefs, edges, incoming)
            pair_counts.append(
                factor * ((src / (src * (factor @ dst)).sum(axis=0)) @ dst.T)
            )
        unnormalized = np.exp(beliefs - beliefs.max(axis=0))
        return unnormalized / unnormalized.sum(axis=0), np.array(pair_counts)


def fit_skip_chain(
    batches: Sequence[tuple[TokenGraph, np.ndarray]],
    is_evidence: np.ndarray,
    steps: int,
    learning_rate: float,
) -> SkipChain:
    """Maximize the likelihood of the true labels with projected AdaGrad, using belief propagation for expectations.

    Each step uses one ``(graph, labels)`` pair from ``batches``. ``is_evidence`` has one entry per feature.
    """
    num_labels = len(batches[0][0].allowed)
    num_edge_types = len(batches[0][0].edges)
    is_entity = (np.arange(num_labels) > 0)[:, None]
    upper_bounds = np.where(is_entity & is_evidence, np.inf, 0.0), 0.0
    is_trainable = is_entity, ~np.eye(num_labels, dtype=bool)
    params = [
        -1.0 * (is_entity & ~is_evidence),
        np.tile(np.eye(num_labels) - 1, (num_edge_types, 1, 1)),
    ]
    accumulators = [np.ones_like(param) for param in params]
    for step in range(steps):
        grads = _gradients(SkipChain(*params), *batches[step % len(batches)])
        for param, grad, accumulator, mask, upper_bound in zip(
            params, grads, accumulators, is_trainable, upper_bounds
        ):
            grad = (grad - WEIGHT_DECAY / len(batches) * param) * mask
            accumulator += grad**2
            np.minimum(
                param + learning_rate * grad / np.sqrt(accumulator),
                upper_bound,
                out=param,
            )
    return SkipChain(*params)


def _gradients(
    model: SkipChain, graph: TokenGraph, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected counts for the features and for the label pairs."""
    expected, expected_pairs = model.marginals(graph)
    observed = np.eye(len(expected))[:, labels]
    errors = graph.values[:, None, :] * (observed - expected)
    observed_pairs = np.array(
        [observed[:, src] @ observed[:, dst].T for src, dst in graph.edges]
    )
    return (
        _scatter_add(graph.features, errors, model.weights.shape[1]),
        observed_pairs - expected_pairs,
    )


def _cavity_beliefs(
    beliefs: np.ndarray, edges: np.ndarray, incoming: np.ndarray
) -> np.ndarray:
    """Return unnormalized beliefs excluding each edge's own message, indexed by ``[endpoint, label, edge]``."""
    log_beliefs = beliefs.take(edges, axis=1).transpose(1, 0, 2) - incoming
    return np.exp(
        np.maximum(
            log_beliefs - log_beliefs.max(axis=1, keepdims=True),
            FORBIDDEN_LOG_POTENTIAL,
        )
    )


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values[row, label, item]`` into ``result[label, indices[row, item]]``."""
    flat_indices = indices.ravel()
    return np.array(
        [
            np.bincount(flat_indices, values[:, label].ravel(), size)
            for label in range(values.shape[1])
        ]
    )

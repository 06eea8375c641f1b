"""A conditional random field (CRF) over a graph with multiple edge types, using loopy belief propagation.

A node's unary log potential is the sum of its feature weights, and all edges of one type share a matrix of
pairwise potentials. Documents are batched into one graph, in which all messages are updated synchronously.
"""

from dataclasses import dataclass

import numpy as np

UNLABELED = -1

_ITERATIONS = 12
_DAMPING = 0.3


@dataclass(frozen=True)
class Graph:
    """A CRF input graph, with a row of feature indices per node and an array of node pairs per edge type."""

    features: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class Field:
    """CRF log potentials, with a row of label weights per feature and a label-by-label matrix per edge type."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def as_vector(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([self.feature_weights.ravel(), self.edge_weights.ravel()])

    def with_vector(self, weights: np.ndarray) -> "Field":
        """Build a CRF of the same shape from a flat weight vector."""
        feature_weights, edge_weights = np.split(weights, [self.feature_weights.size])
        return Field(
            feature_weights.reshape(self.feature_weights.shape),
            edge_weights.reshape(self.edge_weights.shape),
        )

    def marginals(self, graph: Graph, observed: np.ndarray) -> np.ndarray:
        """Return each node's label probabilities, conditioned on the `observed` labels that are not UNLABELED."""
        beliefs, _ = self._propagate(graph, observed)
        return _softmax(beliefs)

    def gradient(
        self, graph: Graph, observed: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood of `labels`: expected minus empirical counts."""
        beliefs, messages = self._propagate(graph, observed)
        one_hot = np.eye(beliefs.shape[1])[labels]
        grad = self.with_vector(np.zeros_like(self.as_vector()))
        np.add.at(
            grad.feature_weights, graph.features, (_softmax(beliefs) - one_hot)[:, None]
        )
        for edge_type, edges in enumerate(graph.edges):
            potentials = np.exp(self.edge_weights[edge_type])
            src_probs, dst_probs = _softmax(beliefs[edges.T] - messages[edge_type])
            normalizers = (src_probs @ potentials * dst_probs).sum(
                axis=1, keepdims=True
            )
            expected_counts = potentials * (src_probs.T @ (dst_probs / normalizers))
            grad.edge_weights[edge_type] = (
                expected_counts - one_hot[edges[:, 0]].T @ one_hot[edges[:, 1]]
            )
        return grad.as_vector()

    def _propagate(
        self, graph: Graph, observed: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the nodes' log beliefs and, per edge type, the log messages to the source and destination nodes."""
        num_labels = self.feature_weights.shape[1]
        unary_scores = sum(self.feature_weights[column] for column in graph.features.T)
        unary_scores[
            (observed != UNLABELED)[:, None]
            & (observed[:, None] != np.arange(num_labels))
        ] = -np.inf

        beliefs = unary_scores
        messages = [np.zeros((2, len(edges), num_labels)) for edges in graph.edges]
        for _ in range(_ITERATIONS):
            new_beliefs = unary_scores.copy()
            for edges, potentials, incoming in zip(
                graph.edges, np.exp(self.edge_weights), messages
            ):
                src_probs, dst_probs = _softmax(beliefs[edges.T] - incoming)
                new_messages = np.log(
                    [dst_probs @ potentials.T, src_probs @ potentials]
                )
                incoming += (1 - _DAMPING) * (
                    new_messages - new_messages.max(axis=2, keepdims=True) - incoming
                )
                np.add.at(new_beliefs, edges.T, incoming)
            beliefs = new_beliefs
        return beliefs, messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)

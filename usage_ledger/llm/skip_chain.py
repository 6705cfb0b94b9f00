"""A skip-chain conditional random field (Sutton and McCallum, 2004), with inference by loopy belief propagation.

Tokens from many documents are batched into one disconnected graph, so each round of message passing takes
only a few vectorized operations. Label 0 marks tokens outside any entity.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NEXT, SAME, SIMILAR, SPELLS = EDGE_KINDS = range(4)
UNKNOWN_LABEL = -1
_KNOWN_LABEL_SCORE = 60.0


class Graph(NamedTuple):
    """A document's token graph: per-token features, labels where known, and (source, target, kind) edges."""

    features: list[list[str]]
    labels: list[int]
    edges: list[tuple[int, int, int]]


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF weights: ``unary`` has one row of label weights per feature, ``pairwise`` one label-pair matrix per edge kind."""

    feature_rows: Mapping[str, int]
    unary: np.ndarray
    pairwise: np.ndarray
    rounds: int = 8

    def marginals(self, graphs: Sequence[Graph]) -> np.ndarray:
        """Return the marginal label probabilities of all tokens in input order, conditioned on the known labels."""
        batch = _GraphBatch(graphs, self.feature_rows)
        scores = batch.scores(self.unary)
        known = np.flatnonzero(batch.labels != UNKNOWN_LABEL)
        scores[known, batch.labels[known]] += _KNOWN_LABEL_SCORE
        return _propagate_beliefs(scores, batch.edges, self.pairwise, self.rounds)[0]

    def fitted(
        self, graphs: Sequence[Graph], steps: int = 60, variance: float = 1.0
    ) -> "SkipChainCrf":
        """Return a model fitted to fully labelled graphs with AdaGrad, using a Gaussian prior centred on the current weights.

        The weights of existing features are frozen, to preserve behaviour on inputs not seen in training.
        """
        new_features = sorted(
            {name for graph in graphs for names in graph.features for name in names}
            - set(self.feature_rows)
        )
        feature_rows = {
            **self.feature_rows,
            **{name: len(self.feature_rows) + i for i, name in enumerate(new_features)},
        }
        batch = _GraphBatch(graphs, feature_rows)
        n_labels = self.unary.shape[1]
        priors = [
            np.vstack([self.unary, np.zeros((len(new_features), n_labels))]),
            self.pairwise,
        ]
        one_hot = np.eye(n_labels)[batch.labels]
        observed = np.stack([one_hot[a].T @ one_hot[b] for a, b in batch.edges])

        weights = [prior.copy() for prior in priors]
        grad_sq_sums = [np.full(prior.shape, 1.0) for prior in priors]
        for _ in range(steps):
            beliefs, expected = _propagate_beliefs(
                batch.scores(weights[0]), batch.edges, weights[1], self.rounds
            )
            gradients = (
                _sum_rows_by_group(
                    (one_hot - beliefs)[batch.tokens], batch.rows, len(feature_rows)
                ),
                observed - expected,
            )
            gradients[0][: len(self.unary)] = 0
            for weight, prior, grad_sq_sum, gradient in zip(
                weights, priors, grad_sq_sums, gradients, strict=True
            ):
                gradient = gradient - (weight - prior) / variance
                grad_sq_sum += gradient**2
                weight += 0.5 * gradient / np.sqrt(grad_sq_sum)
        return SkipChainCrf(feature_rows, *weights, self.rounds)


class _GraphBatch:
    """A batch of graphs flattened into arrays. Features unknown to the model are dropped."""

    def __init__(self, graphs: Sequence[Graph], feature_rows: Mapping[str, int]):
        features, labels, edges = [], [], []
        for graph in graphs:
            offset = len(labels)
            for token, names in enumerate(graph.features, offset):
                features += [
                    (token, feature_rows[name])
                    for name in names
                    if name in feature_rows
                ]
            edges += [(offset + a, offset + b, kind) for a, b, kind in graph.edges]
            labels += graph.labels
        self.tokens, self.rows = np.array(features, np.intp).reshape(-1, 2).T
        self.labels = np.array(labels, np.intp)
        a, b, kinds = np.array(edges, np.intp).reshape(-1, 3).T
        self.edges = [(a[kinds == kind], b[kinds == kind]) for kind in EDGE_KINDS]

    def scores(self, unary: np.ndarray) -> np.ndarray:
        return _sum_rows_by_group(unary[self.rows], self.tokens, len(self.labels))


def _sum_rows_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T], axis=1
    ).astype(float)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _propagate_beliefs(
    scores: np.ndarray, edges: list, pairwise: np.ndarray, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run synchronous sum-product message passing. Return the beliefs and the expected label-pair counts per edge kind."""
    potentials, log_beliefs = np.exp(pairwise), scores
    messages = [(np.zeros((len(a), scores.shape[1])),) * 2 for a, _ in edges]
    pair_counts = np.zeros_like(pairwise)
    for _ in range(rounds):
        next_log_beliefs = scores.copy()
        for kind, (a, b) in enumerate(edges):
            to_a, to_b = messages[kind]
            from_a = _softmax(log_beliefs[a] - to_a)
            from_b = _softmax(log_beliefs[b] - to_b)
            forward = from_a @ potentials[kind]
            messages[kind] = to_a, to_b = np.log(from_b @ potentials[kind].T), np.log(
                forward
            )
            next_log_beliefs += _sum_rows_by_group(
                to_a, a, len(scores)
            ) + _sum_rows_by_group(to_b, b, len(scores))
            pair_counts[kind] = potentials[kind] * (
                (from_a / (forward * from_b).sum(axis=1, keepdims=True)).T @ from_b
            )
        log_beliefs = next_log_beliefs
    return _softmax(log_beliefs), pair_counts

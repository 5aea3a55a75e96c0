"""Sum-product message passing for a conditional random field on a forest of trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreePosterior:
    marginals: np.ndarray
    """Marginal probability of each state, per node."""
    edge_counts: np.ndarray
    """Expected count of each (parent state, child state) pair, per edge kind."""
    log_partition: float
    """Log partition function, summed over all trees."""


def _normalize_log_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``scores`` along the last axis."""
    max_score = scores.max(axis=-1, keepdims=True)
    exp_scores = np.exp(scores - max_score)
    total = exp_scores.sum(axis=-1, keepdims=True)
    return exp_scores / total, (np.log(total) + max_score)[..., 0]


@dataclass(frozen=True)
class Trees:
    """A forest stored as per-node arrays: parent index, depth (0 at roots) and parent edge kind."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray

    def sum_product(
        self, node_scores: np.ndarray, edge_scores: np.ndarray
    ) -> TreePosterior:
        """Compute the exact posterior from node and edge log potentials.

        ``edge_scores`` is indexed by edge kind, parent state and child state. The upward and
        downward passes process one level at a time, vectorized across all trees.
        """
        by_depth = np.argsort(self.depths, kind="stable")
        roots, *levels = np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])

        subtree_scores = node_scores.astype(np.float64)
        conditionals = np.zeros((len(subtree_scores), *edge_scores.shape[1:]))
        for nodes in reversed(levels):
            joint = edge_scores[self.edge_kinds[nodes]] + subtree_scores[nodes, None, :]
            conditionals[nodes], messages = _normalize_log_scores(joint)
            np.add.at(subtree_scores, self.parents[nodes], messages)

        marginals = np.empty_like(subtree_scores)
        pairwise = np.zeros_like(conditionals)
        marginals[roots], log_partitions = _normalize_log_scores(subtree_scores[roots])
        for nodes in levels:
            pairwise[nodes] = (
                marginals[self.parents[nodes], :, None] * conditionals[nodes]
            )
            marginals[nodes] = pairwise[nodes].sum(axis=1)
        counts = [
            pairwise[self.edge_kinds == kind].sum(axis=0)
            for kind in range(len(edge_scores))
        ]
        return TreePosterior(marginals, np.stack(counts), float(log_partitions.sum()))

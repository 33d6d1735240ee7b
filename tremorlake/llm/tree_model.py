"""Tree-structured conditional random field with exact sum-product marginals and maximum likelihood training.

Trees are batched into a single forest and processed level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Forest:
    """Nodes in document order, each with the number of its `parent`. A root is its own parent."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        self.root = self.roots[np.cumsum(depth == 0) - 1]
        # Siblings are contiguous within a level, so each sibling group is a single slice.
        self._families = [
            np.flatnonzero(np.diff(parent[level], prepend=-1)) for level in self.levels
        ]

    def gather(
        self, values: np.ndarray, combine: np.ufunc = np.add, send=lambda values: values
    ) -> np.ndarray:
        """Aggregate bottom-up, combining each node's value with `send` applied to its children's aggregated values."""
        values = values.copy()
        for level, group_starts in zip(
            self.levels[::-1], self._families[::-1], strict=True
        ):
            parents = self.parent[level[group_starts]]
            values[parents] = combine(
                values[parents], combine.reduceat(send(values[level]), group_starts)
            )
        return values

    def inherit(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Propagate top-down, combining each node's value with those of all its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: `weights` indexed by (feature, state), and `transitions` by (parent state, child state)."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state probabilities and the expected count of each (parent state, child state) pair.

        `features` holds feature indices, with one row per feature group and one column per node.
        """
        pairwise = np.exp(self.transitions)
        unary_scores = sum(self.weights.take(group, axis=0) for group in features)
        upward = _softmax(
            forest.gather(
                unary_scores, send=lambda scores: np.log(_softmax(scores) @ pairwise.T)
            )
        )

        beliefs = upward.copy()
        expected_pairs = np.zeros_like(pairwise)
        for level in forest.levels:
            # Cavity distribution: the parent's belief with this child's upward message divided out.
            cavity = beliefs[forest.parent[level]] / (upward[level] @ pairwise.T)
            beliefs[level] = upward[level] * (cavity @ pairwise)
            expected_pairs += pairwise * (cavity.T @ upward[level])
        return beliefs, expected_pairs


def fit_tree_model(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
    n_steps: int,
) -> TreeModel:
    """Maximise the log-likelihood of the nodes' `states`, minus `penalty` times half the parameters' squared L2 norm.

    `shape` is (n_features, n_states). The problem is convex, and the likelihood gradient is the observed
    counts minus the expected counts. Uses Rprop: each parameter follows the sign of its gradient, with
    a step size that grows while the sign is unchanged.
    """
    n_features, n_states = shape
    one_hot = np.eye(n_states)[states]
    children = np.flatnonzero(forest.parent != np.arange(len(states)))
    observed_pairs = one_hot[forest.parent[children]].T @ one_hot[children]

    params = np.zeros((n_features + n_states, n_states))
    steps = np.full_like(params, 0.1)
    direction = np.zeros_like(params)
    for _ in range(n_steps):
        beliefs, expected_pairs = TreeModel(*np.split(params, [n_features])).marginals(
            forest, features
        )
        residuals = np.ascontiguousarray((one_hot - beliefs).T)
        weight_grads = [
            sum(np.bincount(group, residual, n_features) for group in features)
            for residual in residuals
        ]
        grad_sign = np.sign(
            np.vstack([np.column_stack(weight_grads), observed_pairs - expected_pairs])
            - penalty * params
        )
        steps = np.minimum(
            steps
            * np.select(
                [grad_sign * direction > 0, grad_sign * direction < 0], [1.2, 0.5], 1.0
            ),
            0.5,
        )
        direction = np.where(grad_sign * direction < 0, 0, grad_sign)
        params += direction * steps
    return TreeModel(*np.split(params, [n_features]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)

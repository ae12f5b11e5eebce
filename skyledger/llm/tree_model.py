"""A tree-structured conditional random field (CRF) that labels nodes as content (1) or not (0).

Each node has a pairwise potential over its parent's state and its own, log-linear in its features.
Sum-product message passing is exact on trees: an upward and a downward pass yield all marginals.
Both passes are vectorized across trees and process one level at a time.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-6


class Forest:
    """A collection of trees sharing one node index space. Roots have parent index -1."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        nodes_by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(nodes_by_depth, np.cumsum(np.bincount(depths))[:-1])

    def summed_upward(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for level in self.levels[1:]:
            flags[level] |= flags[self.parents[level]]
        return flags


@dataclass(frozen=True)
class TreeModel:
    """A CRF with weights indexed by (feature, parent state, node state). Roots use parent state 0."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.3,
        max_iter: int = 150,
    ) -> "TreeModel":
        """Fit the weights by maximum likelihood with L2 regularization."""
        shape = (features.shape[1], 2, 2)
        states = np.append(labels, 0).astype(int)
        observed = features.T @ np.eye(4)[2 * states[forest.parents] + states[:-1]]

        def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
            pair_marginals, log_partition = cls(params.reshape(shape)).sum_product(
                forest, features
            )
            expected = features.T @ pair_marginals.reshape(-1, 4)
            loss = (
                log_partition
                - observed.ravel() @ params
                + l2_penalty * params @ params / 2
            )
            return loss, (expected - observed).ravel() + l2_penalty * params

        return cls(
            _minimize_lbfgs(loss_fn, np.zeros(observed.size), max_iter).reshape(shape)
        )

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        return self.sum_product(forest, features)[0][:, :, 1].sum(axis=1)

    def sum_product(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the pairwise (parent, node) marginals and the log partition function."""
        potentials = (features @ self.weights.reshape(-1, 4)).reshape(-1, 2, 2)
        # The extra row at index -1 is a virtual parent of all roots.
        child_messages = np.zeros((len(potentials) + 1, 2))
        pair_marginals = np.empty_like(potentials)
        for level in reversed(forest.levels):
            log_joint = potentials[level] + child_messages[level, None, :]
            upward_messages = np.logaddexp(log_joint[:, :, 0], log_joint[:, :, 1])
            np.add.at(child_messages, forest.parents[level], upward_messages)
            pair_marginals[level] = np.exp(log_joint - upward_messages[:, :, None])
        beliefs = np.tile([1.0, 0.0], (len(child_messages), 1))
        for level in forest.levels:
            pair_marginals[level] *= beliefs[forest.parents[level], :, None]
            beliefs[level] = pair_marginals[level, 0] + pair_marginals[level, 1]
        return pair_marginals, child_messages[-1, 0]


def _minimize_lbfgs(loss_fn: Callable, params: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimize a strictly convex loss with L-BFGS. ``loss_fn`` returns the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = _quasi_newton_step(gradient, history)
        while (trial := loss_fn(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step + _CONVERGENCE_TOLERANCE:
            step /= 2
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * max(1.0, abs(loss)):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / (1 + np.linalg.norm(gradient))
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step = step + param_delta * (
            alpha - grad_delta @ step / (param_delta @ grad_delta)
        )
    return step

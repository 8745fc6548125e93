"""A tree-structured conditional random field (CRF), vectorised across pages.

Each node is labelled FRAME (wraps the article), CONTENT (part of the article) or CLUTTER
(boilerplate). The potential between a node and its parent is log-linear in the node's features,
with weights for each state pair. Sum-product message passing runs over all trees at once, one depth
level at a time.
"""

from typing import NamedTuple

import numpy as np

FRAME, CONTENT, CLUTTER = STATES = range(3)

# Indexed by [parent state, child state]. The parent of a FRAME must be a FRAME, and the children of
# CLUTTER must be CLUTTER.
_ALLOWED_TRANSITIONS = np.array([[1, 1, 1], [0, 1, 1], [0, 0, 1]], bool)

# Transitions to the same child state mostly share weights, so what is learned about CLUTTER under
# a FRAME also applies under CONTENT. Transition-specific weights matter only where an article
# starts (FRAME to CONTENT).
_TRANSITION_WEIGHT_SCALES = np.diag([0.1, 0.5, 0.1, 0.1, 0.1, 0.1])
_WEIGHT_SHARING_MATRIX = np.vstack(
    [
        _TRANSITION_WEIGHT_SCALES,
        np.equal.outer(STATES, np.nonzero(_ALLOWED_TRANSITIONS)[1]),
    ]
)


class Forest(NamedTuple):
    """A batch of trees as per-node arrays: parent index (-1 for a root), depth and features."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray


def pair_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return marginals indexed by [parent state, node state, node]. A root's parent is a FRAME."""
    num_nodes = len(forest.parents)
    scores = np.full((len(STATES), len(STATES), num_nodes), -np.inf)
    scores[_ALLOWED_TRANSITIONS] = (
        forest.features @ weights.astype(forest.features.dtype)
    ).T
    order = np.argsort(forest.depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(forest.depths[order])) + 1)

    # Upward pass: a node's message is its subtree's log-weight for each parent state. The extra
    # last column represents a virtual parent of the roots.
    incoming = np.zeros((len(STATES), num_nodes + 1))
    conditionals = []
    for nodes in reversed(levels):
        log_joint = scores.take(nodes, axis=2) + incoming.take(nodes, axis=1)
        log_max = log_joint.max(axis=1, keepdims=True)
        unnormalized = np.exp(log_joint - log_max)
        normalizer = unnormalized.sum(axis=1, keepdims=True)
        conditionals.append(unnormalized / normalizer)
        for state, message in enumerate((log_max + np.log(normalizer))[:, 0]):
            np.add.at(incoming[state], forest.parents[nodes], message)

    # Downward pass: multiply the parent's belief by P(child state | parent state).
    beliefs = np.zeros_like(incoming)
    marginals = np.empty_like(scores)
    beliefs[FRAME, -1] = 1
    for nodes, conditional in zip(levels, reversed(conditionals)):
        level_marginals = (
            beliefs.take(forest.parents[nodes], axis=1)[:, None] * conditional
        )
        marginals[:, :, nodes], beliefs[:, nodes] = (
            level_marginals,
            level_marginals.sum(axis=0),
        )
    return marginals


def fit_weights(
    forest: Forest, states: np.ndarray, num_steps: int = 120, l2_penalty: float = 0.3
) -> np.ndarray:
    """Fit the weights with Adam, maximising the L2-regularised likelihood of the node `states`.

    The log-likelihood gradient is the observed feature totals minus the expected totals under the
    marginals.
    """
    observed = np.zeros((len(STATES), len(STATES), len(states)))
    observed[
        np.append(states, FRAME)[forest.parents], states, np.arange(len(states))
    ] = 1
    weights, moment1, moment2 = np.zeros(
        (3, forest.features.shape[1], len(_WEIGHT_SHARING_MATRIX))
    )
    for step in range(1, num_steps + 1):
        residuals = (
            observed - pair_marginals(forest, weights @ _WEIGHT_SHARING_MATRIX)
        )[_ALLOWED_TRANSITIONS]
        transition_gradient = residuals.astype(forest.features.dtype) @ forest.features
        gradient = (
            _WEIGHT_SHARING_MATRIX @ transition_gradient
        ).T - l2_penalty * weights
        moment1 += 0.2 * (gradient - moment1)
        moment2 += 0.1 * (gradient**2 - moment2)
        step_size = (
            0.3
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.9**step)
            / (1 - 0.8**step)
        )
        weights += step_size * moment1 / (np.sqrt(moment2) + 1e-9)
    return weights @ _WEIGHT_SHARING_MATRIX

"""A tree-structured conditional random field that labels each node as content (1) or not (0).

A node's features determine its unary log-potential for the content label. Each edge type has a
2 x 2 table of pairwise log-potentials between parent and child. On a tree, one upward and one
downward pass of sum-product message passing give exact marginals. All trees in a batch are
processed together, level by level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.batches import lengths_to_starts


class Forest(NamedTuple):
    """Per-node arrays: ``parent`` index (-1 for a root), ``depth``, ``edge`` type, ``features``."""

    parent: np.ndarray
    depth: np.ndarray
    edge: np.ndarray
    features: np.ndarray

    @classmethod
    def joined(cls, trees: Sequence["Forest"]) -> "Forest":
        """Concatenate trees into one forest, renumbering the nodes consecutively."""
        parent, *others = map(np.concatenate, zip(*trees))
        sizes = [len(tree.parent) for tree in trees]
        return cls(
            np.where(
                parent < 0, -1, parent + np.repeat(lengths_to_starts(sizes), sizes)
            ),
            *others
        )


class Potentials(NamedTuple):
    """Feature weights, and pairwise log-potentials by edge type, parent label and child label."""

    node: np.ndarray
    edge: np.ndarray


def compute_marginals(
    forest: Forest, potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's content probability and its joint marginal over (parent, node) labels.

    Labels are binary, so each message is represented by a single log-odds value.
    """
    pairwise = potentials.edge[forest.edge]
    by_depth = np.argsort(forest.depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(forest.depth[by_depth])) + 1)[1:]
    subtree_logits = np.einsum("nf,f->n", forest.features, potentials.node)
    up_msgs, down_msgs, cavity_logits = np.zeros((3, len(subtree_logits)))
    for nodes in reversed(levels):
        up_msgs[nodes] = _compute_message(pairwise[nodes], subtree_logits[nodes])
        np.add.at(subtree_logits, forest.parent[nodes], up_msgs[nodes])
    for nodes in levels:
        parents = forest.parent[nodes]
        cavity_logits[nodes] = (
            subtree_logits[parents] + down_msgs[parents] - up_msgs[nodes]
        )
        down_msgs[nodes] = _compute_message(
            pairwise[nodes].swapaxes(1, 2), cavity_logits[nodes]
        )
    pairwise[:, 1, :] += cavity_logits[:, None]
    pairwise[:, :, 1] += subtree_logits[:, None]
    joint = np.exp(pairwise - pairwise.max(axis=(1, 2), keepdims=True))
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    return 0.5 + 0.5 * np.tanh((subtree_logits + down_msgs) / 2), joint


def fit(
    forest: Forest,
    labels: np.ndarray,
    initial: Potentials,
    *,
    penalty: float,
    steps: int
) -> Potentials:
    """Maximise the mean log-likelihood of the trees' labels with resilient propagation (Rprop).

    A Gaussian prior with precision ``penalty`` regularises the potentials towards ``initial``, so
    features that are absent from the training data keep their initial weights.
    """
    children = np.flatnonzero(forest.parent >= 0)
    edge_types = forest.edge[children]
    n_trees = len(labels) - len(children)
    observed = np.zeros_like(initial.edge)
    np.add.at(
        observed, (edge_types, labels[forest.parent[children]], labels[children]), 1
    )

    def apply_delta(delta: np.ndarray) -> Potentials:
        node, edge = np.split(delta, [len(initial.node)])
        return Potentials(
            initial.node + node, initial.edge + edge.reshape(initial.edge.shape)
        )

    delta = np.zeros(initial.node.size + initial.edge.size)
    step_size = np.full_like(delta, 0.05)
    grad_sign = np.zeros_like(delta)
    for _ in range(steps):
        content_probs, joint = compute_marginals(forest, apply_delta(delta))
        expected = [
            joint[children[edge_types == i]].sum(axis=0) for i in range(len(observed))
        ]
        feature_grad = np.einsum("n,nf->f", labels - content_probs, forest.features)
        gradient = np.append(feature_grad, observed - expected)
        prev_sign = grad_sign
        grad_sign = np.sign(gradient / n_trees - penalty * delta)
        step_size *= np.where(grad_sign * prev_sign < 0, 0.5, 1.2)
        delta += step_size * grad_sign
    return apply_delta(delta)


def _compute_message(pairwise: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Compute log-odds messages from sender ``logits`` and (receiver, sender) log-potentials."""
    log_message = np.logaddexp(pairwise[:, :, 0], pairwise[:, :, 1] + logits[:, None])
    return log_message[:, 1] - log_message[:, 0]

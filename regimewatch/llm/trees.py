"""Aggregation and sum-product message passing (Pearl, 1982) over a batch of trees, vectorized by depth level."""

import numpy as np

from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class TreeBatch:
    """A batch of trees defined by each node's parent index and depth. A root has depth 0 and is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's direct children."""
        is_child = self.parents != np.arange(len(self.parents))
        return np.bincount(self.parents, values * is_child, len(self.parents))

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags

    def marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute the exact pairwise marginals over (parent state, node state) for each node.

        ``log_potentials[node, p, s]`` scores the node in state ``s`` given a parent in state ``p``. Roots are scored
        as if their parent were in the first state. The first state marks a path: a node in that state has exactly one
        child that is not in the last state. The last state must be feasible for every node.
        """
        joint = log_potentials.copy()
        child_messages, upward_messages = np.zeros((2, *joint.shape[::2]))
        path_log_odds = np.full(len(joint), -np.inf)
        for level in reversed(self.levels):
            child_messages[level, 0] += path_log_odds[level]
            joint[level] += child_messages[level, None, :]
            upward_messages[level] = np.logaddexp.reduce(joint[level], axis=2)
            # For a parent on the path, assume all children are in the last state, then sum each one's odds of not being.
            upward_messages[level, 0] = joint[level, 0, -1]
            log_odds = (
                np.logaddexp.reduce(joint[level, 0, :-1], axis=1)
                - upward_messages[level, 0]
            )
            np.logaddexp.at(path_log_odds, self.parents[level], log_odds)
            np.add.at(child_messages, self.parents[level], upward_messages[level])
        child_messages[self.roots, 0] += path_log_odds[self.roots]
        root_scores = (child_messages + log_potentials[:, 0])[self.roots]
        pair_marginals = np.zeros_like(joint)
        pair_marginals[self.roots, 0] = np.exp(
            root_scores - np.logaddexp.reduce(root_scores, axis=1, keepdims=True)
        )
        for level in self.levels:
            conditional = joint[level] - upward_messages[level, :, None]
            conditional[:, 0, :-1] -= np.nan_to_num(
                path_log_odds[self.parents[level], None], neginf=0
            )
            conditional = np.exp(conditional)
            conditional[:, 0, -1] = 1 - conditional[:, 0, :-1].sum(axis=1)
            pair_marginals[level] = (
                pair_marginals[self.parents[level]].sum(axis=1)[:, :, None]
                * conditional
            )
        return pair_marginals
